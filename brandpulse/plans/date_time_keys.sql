-- Date and time keys and the event timestamp of each post.
SELECT seq,
    string_split(created_at, ' ')[3] || '_' || string_split(created_at, ' ')[2] || '_'
        || string_split(created_at, ' ')[6] AS date,
    string_split(created_at, ' ')[4] AS time,
    try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AS ts
FROM posts
