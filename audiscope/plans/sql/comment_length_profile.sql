WITH cleaned AS (
    SELECT creator_name, userid, lower(comment) AS comment
    FROM (SELECT DISTINCT creator_name, userid, comment
          FROM video_comments
          WHERE userid IS NOT NULL AND comment IS NOT NULL) AS kept
),
owner_phrases AS (
    SELECT DISTINCT phrase FROM audience_rules WHERE rule_set = 'pets' AND kind = 'owner'
),
exclude_phrases AS (
    SELECT DISTINCT phrase FROM audience_rules WHERE rule_set = 'pets' AND kind = 'exclude'
),
labelled AS (
    SELECT c.creator_name, c.userid, c.comment,
           EXISTS (SELECT 1 FROM owner_phrases AS o WHERE contains(c.comment, o.phrase)) AS is_positive,
           NOT EXISTS (SELECT 1 FROM owner_phrases AS o WHERE contains(c.comment, o.phrase))
             AND NOT EXISTS (SELECT 1 FROM exclude_phrases AS e WHERE contains(c.comment, e.phrase)) AS is_negative
    FROM cleaned AS c
),
cohorts AS (
    SELECT *, CASE WHEN is_positive THEN 'positive' WHEN is_negative THEN 'negative' ELSE 'unknown' END AS cohort
    FROM labelled
),
lengths AS (
    SELECT cohort, len(regexp_extract_all(comment, '[A-Za-z0-9_]+')) AS n_tok FROM cohorts
),
names(pos, cohort) AS (VALUES (0, 'positive'), (1, 'negative'), (2, 'unknown'))
SELECT n.cohort,
       CAST(count(l.cohort) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(l.n_tok), 0) AS BIGINT) AS n_tokens,
       CAST(count(CASE WHEN l.n_tok = 0 THEN 1 END) AS BIGINT) AS n_empty,
       CAST(coalesce(max(l.n_tok), 0) AS BIGINT) AS max_tokens,
       CASE WHEN count(l.cohort) > 0 THEN coalesce(sum(l.n_tok), 0) / count(l.cohort) END AS avg_tokens
FROM names AS n LEFT JOIN lengths AS l ON l.cohort = n.cohort
GROUP BY n.pos, n.cohort
ORDER BY n.pos
