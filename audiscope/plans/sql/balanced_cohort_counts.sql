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
sizes AS (
    SELECT count_if(cohort = 'positive') AS p, count_if(cohort = 'negative') AS n FROM cohorts
)
SELECT 1 AS label, CAST(p AS BIGINT) AS n_before, CAST(p AS BIGINT) AS n_after FROM sizes
UNION ALL
SELECT 0, CAST(n AS BIGINT), CAST(least(2 * p, n) AS BIGINT) FROM sizes
