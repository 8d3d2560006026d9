SELECT CAST(count(*) AS BIGINT) AS n_raw,
       CAST(count_if(userid IS NOT NULL AND comment IS NOT NULL) AS BIGINT) AS n_non_null,
       (SELECT CAST(count(*) AS BIGINT)
        FROM (SELECT DISTINCT creator_name, userid, comment
              FROM video_comments
              WHERE userid IS NOT NULL AND comment IS NOT NULL) AS kept) AS n_clean
FROM video_comments
