SELECT column_name, data_type, n_null, n_rows
FROM (
    SELECT 1 AS pos, 'creator_name' AS column_name, 'string' AS data_type,
           CAST(count_if(creator_name IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows
    FROM video_comments
    UNION ALL
    SELECT 2, 'userid', 'bigint', CAST(count_if(userid IS NULL) AS BIGINT), CAST(count(*) AS BIGINT)
    FROM video_comments
    UNION ALL
    SELECT 3, 'comment', 'string', CAST(count_if(comment IS NULL) AS BIGINT), CAST(count(*) AS BIGINT)
    FROM video_comments
    UNION ALL
    SELECT 4, 'posted_at', 'timestamp', CAST(count_if(posted_at IS NULL) AS BIGINT), CAST(count(*) AS BIGINT)
    FROM video_comments
    UNION ALL
    SELECT 5, 'ingested_at', 'timestamp', CAST(count_if(ingested_at IS NULL) AS BIGINT), CAST(count(*) AS BIGINT)
    FROM video_comments
) AS profile
ORDER BY pos
