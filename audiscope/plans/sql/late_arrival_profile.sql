WITH delays AS (
    SELECT CASE WHEN posted_at IS NULL THEN 'unknown'
                WHEN epoch_us(ingested_at) - epoch_us(posted_at) < 3600000000 THEN 'under_1h'
                WHEN epoch_us(ingested_at) - epoch_us(posted_at) < 86400000000 THEN '1h_to_1d'
                WHEN epoch_us(ingested_at) - epoch_us(posted_at) < 604800000000 THEN '1d_to_7d'
                WHEN epoch_us(ingested_at) - epoch_us(posted_at) < 2592000000000 THEN '7d_to_30d'
                ELSE 'over_30d' END AS bucket,
           epoch_us(ingested_at) - epoch_us(posted_at) AS delay
    FROM video_comments
),
buckets(pos, bucket) AS (
    VALUES (0, 'unknown'), (1, 'under_1h'), (2, '1h_to_1d'), (3, '1d_to_7d'), (4, '7d_to_30d'), (5, 'over_30d')
)
SELECT b.bucket,
       CAST(count(d.bucket) AS BIGINT) AS n_rows,
       CASE WHEN b.bucket <> 'unknown' THEN CAST(floor(max(d.delay) / 1000000.0) AS BIGINT) END AS max_delay_seconds
FROM buckets AS b LEFT JOIN delays AS d ON d.bucket = b.bucket
GROUP BY b.pos, b.bucket
ORDER BY b.pos
