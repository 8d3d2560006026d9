SELECT DISTINCT creator_name, userid, comment, posted_at, ingested_at
FROM video_comments
