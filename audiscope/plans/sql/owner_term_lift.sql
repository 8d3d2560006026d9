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
occurrences AS (
    SELECT cohort, unnest(terms) AS term FROM terms WHERE cohort IN ('positive', 'negative')
),
counts AS (
    SELECT term,
           CAST(count_if(cohort = 'positive') AS BIGINT) AS n_positive,
           CAST(count_if(cohort = 'negative') AS BIGINT) AS n_negative
    FROM occurrences
    GROUP BY term
),
totals AS (SELECT sum(n_positive) AS t_pos, sum(n_negative) AS t_neg FROM counts)
SELECT c.term, c.n_positive, c.n_negative,
       CASE WHEN c.n_negative > 0 AND t.t_pos > 0
            THEN (c.n_positive / t.t_pos) / (c.n_negative / t.t_neg) END AS lift
FROM counts AS c CROSS JOIN totals AS t
