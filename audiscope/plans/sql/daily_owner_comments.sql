WITH owner_phrases AS (
    SELECT DISTINCT phrase FROM audience_rules WHERE rule_set = 'pets' AND kind = 'owner'
),
kept AS (
    SELECT DISTINCT creator_name, userid, comment, posted_at
    FROM video_comments
    WHERE userid IS NOT NULL AND comment IS NOT NULL AND posted_at IS NOT NULL
),
flagged AS (
    SELECT CAST(timezone('UTC', k.posted_at) AS DATE) AS day, k.userid,
           EXISTS (SELECT 1 FROM owner_phrases AS o WHERE contains(lower(k.comment), o.phrase)) AS is_positive
    FROM kept AS k
)
SELECT day,
       CAST(count(*) AS BIGINT) AS n_comments,
       CAST(count_if(is_positive) AS BIGINT) AS n_positive,
       CAST(count(DISTINCT CASE WHEN is_positive THEN userid END) AS BIGINT) AS n_positive_users
FROM flagged
GROUP BY day
