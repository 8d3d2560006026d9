WITH cleaned AS (
    SELECT creator_name, userid, lower(comment) AS comment
    FROM (SELECT DISTINCT creator_name, userid, comment
          FROM video_comments
          WHERE userid IS NOT NULL AND comment IS NOT NULL) AS kept
),
rules AS (SELECT DISTINCT rule_set, kind, phrase FROM audience_rules),
sets AS (SELECT DISTINCT rule_set FROM rules),
labelled AS (
    SELECT s.rule_set, c.userid,
           CASE WHEN EXISTS (SELECT 1 FROM rules AS r
                             WHERE r.rule_set = s.rule_set AND r.kind = 'owner' AND contains(c.comment, r.phrase))
                THEN 'positive'
                WHEN NOT EXISTS (SELECT 1 FROM rules AS r
                                 WHERE r.rule_set = s.rule_set AND r.kind = 'exclude'
                                   AND contains(c.comment, r.phrase))
                THEN 'negative'
                ELSE 'unknown' END AS cohort
    FROM cleaned AS c CROSS JOIN sets AS s
),
grid AS (
    SELECT s.rule_set, n.cohort
    FROM sets AS s CROSS JOIN (VALUES ('positive'), ('negative'), ('unknown')) AS n(cohort)
)
SELECT g.rule_set, g.cohort,
       CAST(count(l.userid) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT l.userid) AS BIGINT) AS n_users
FROM grid AS g LEFT JOIN labelled AS l ON l.rule_set = g.rule_set AND l.cohort = g.cohort
GROUP BY g.rule_set, g.cohort
