SELECT creator_name, userid, comment,
       regexp_extract_all(lower(comment), '[A-Za-z0-9_]+') AS tokens
FROM video_comments
WHERE comment IS NOT NULL
