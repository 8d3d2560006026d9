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
overall AS (
    SELECT count(DISTINCT CASE WHEN is_positive THEN userid END) / count(DISTINCT userid) AS share FROM cohorts
),
per_creator AS (
    SELECT creator_name,
           count(DISTINCT userid) AS n_users,
           count(DISTINCT CASE WHEN is_positive THEN userid END) AS n_positive_users
    FROM cohorts
    GROUP BY creator_name
),
lifted AS (
    SELECT p.*, p.n_positive_users / p.n_users AS share,
           CASE WHEN o.share > 0 THEN (p.n_positive_users / p.n_users) / o.share END AS lift
    FROM per_creator AS p CROSS JOIN overall AS o
)
SELECT CAST(row_number() OVER (ORDER BY lift DESC NULLS LAST, n_users DESC, creator_name ASC NULLS LAST) AS INTEGER)
         AS rank,
       creator_name, CAST(n_users AS BIGINT) AS n_users, CAST(n_positive_users AS BIGINT) AS n_positive_users,
       share, lift
FROM lifted
