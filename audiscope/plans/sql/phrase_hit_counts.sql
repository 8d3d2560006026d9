WITH cleaned AS (
    SELECT creator_name, userid, lower(comment) AS comment
    FROM (SELECT DISTINCT creator_name, userid, comment
          FROM video_comments
          WHERE userid IS NOT NULL AND comment IS NOT NULL) AS kept
),
owner_phrases AS (
    SELECT DISTINCT phrase FROM audience_rules WHERE rule_set = 'pets' AND kind = 'owner'
),
hits AS (
    SELECT p.phrase, c.userid,
           (SELECT count(*) FROM owner_phrases AS q WHERE contains(c.comment, q.phrase)) AS n_matched
    FROM cleaned AS c JOIN owner_phrases AS p ON contains(c.comment, p.phrase)
)
SELECT p.phrase,
       CAST(count(h.userid) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT h.userid) AS BIGINT) AS n_users,
       CAST(count(CASE WHEN h.n_matched = 1 THEN 1 END) AS BIGINT) AS n_only
FROM owner_phrases AS p LEFT JOIN hits AS h ON h.phrase = p.phrase
GROUP BY p.phrase
