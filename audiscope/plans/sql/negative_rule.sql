WITH marker_phrases AS (
    SELECT DISTINCT phrase FROM audience_rules WHERE rule_set = 'pets' AND kind IN ('owner', 'exclude')
)
SELECT v.creator_name, v.userid, lower(v.comment) AS comment,
       CASE WHEN v.comment IS NOT NULL
            THEN NOT EXISTS (SELECT 1 FROM marker_phrases AS m WHERE contains(lower(v.comment), m.phrase)) END
         AS is_negative
FROM video_comments AS v
