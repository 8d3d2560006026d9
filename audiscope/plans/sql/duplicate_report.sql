WITH kept AS (
    SELECT * FROM video_comments WHERE userid IS NOT NULL AND comment IS NOT NULL
)
SELECT CAST((SELECT count(*) FROM kept) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM kept)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM kept) AS d) AS BIGINT) AS n_exact_extra,
       CAST((SELECT count(*) FROM kept)
            - (SELECT count(*) FROM (SELECT DISTINCT creator_name, userid, comment FROM kept) AS d) AS BIGINT)
         AS n_triple_extra,
       CAST((SELECT count(*) FROM (SELECT DISTINCT creator_name, userid, comment FROM kept) AS d)
            - (SELECT count(*) FROM (SELECT DISTINCT creator_name, userid, lower(comment) FROM kept) AS d) AS BIGINT)
         AS n_case_extra
