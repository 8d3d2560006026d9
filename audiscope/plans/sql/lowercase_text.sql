SELECT creator_name, userid, lower(comment) AS comment
FROM video_comments
