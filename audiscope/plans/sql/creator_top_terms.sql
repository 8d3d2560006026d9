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
terms AS (
    SELECT *, list_filter(regexp_extract_all(comment, '[A-Za-z0-9_]+'),
                          lambda t: NOT list_contains({{STOP_WORDS}}, lower(t))) AS terms
    FROM cohorts
),
counts AS (
    SELECT creator_name, term, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT creator_name, unnest(terms) AS term FROM terms WHERE cohort = 'positive') AS t
    GROUP BY creator_name, term
),
ranked AS (
    SELECT creator_name, term, n,
           row_number() OVER (PARTITION BY creator_name ORDER BY n DESC, term) AS rank
    FROM counts
)
SELECT creator_name, CAST(rank AS INTEGER) AS rank, term, n FROM ranked WHERE rank <= 10
