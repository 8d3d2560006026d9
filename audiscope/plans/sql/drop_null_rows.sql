SELECT creator_name, userid, comment, posted_at, ingested_at
FROM video_comments
WHERE userid IS NOT NULL AND comment IS NOT NULL
