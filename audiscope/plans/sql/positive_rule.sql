WITH owner_phrases AS (
    SELECT DISTINCT phrase FROM audience_rules WHERE rule_set = 'pets' AND kind = 'owner'
)
SELECT v.creator_name, v.userid, lower(v.comment) AS comment,
       CASE WHEN v.comment IS NOT NULL
            THEN EXISTS (SELECT 1 FROM owner_phrases AS o WHERE contains(lower(v.comment), o.phrase)) END
         AS is_positive
FROM video_comments AS v
