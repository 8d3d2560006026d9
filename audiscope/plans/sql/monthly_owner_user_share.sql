WITH owner_phrases AS (
    SELECT DISTINCT phrase FROM audience_rules WHERE rule_set = 'pets' AND kind = 'owner'
),
flagged AS (
    SELECT CAST(date_trunc('month', CAST(timezone('UTC', v.posted_at) AS DATE)) AS DATE) AS month, v.userid,
           EXISTS (SELECT 1 FROM owner_phrases AS o WHERE contains(lower(v.comment), o.phrase)) AS is_positive
    FROM video_comments AS v
    WHERE v.userid IS NOT NULL AND v.comment IS NOT NULL AND v.posted_at IS NOT NULL
)
SELECT month,
       CAST(count(DISTINCT userid) AS BIGINT) AS n_users,
       CAST(count(DISTINCT CASE WHEN is_positive THEN userid END) AS BIGINT) AS n_positive_users,
       count(DISTINCT CASE WHEN is_positive THEN userid END) / count(DISTINCT userid) AS share
FROM flagged
GROUP BY month
