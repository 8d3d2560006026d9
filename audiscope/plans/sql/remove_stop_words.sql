SELECT creator_name, userid, comment,
       list_filter(regexp_extract_all(lower(comment), '[A-Za-z0-9_]+'),
                   lambda t: NOT list_contains({{STOP_WORDS}}, lower(t))) AS terms
FROM video_comments
WHERE comment IS NOT NULL
