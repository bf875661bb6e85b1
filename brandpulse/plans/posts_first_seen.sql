-- The earliest arrival of every post id.
SELECT seq, id_str, created_at, text, lang, retweet_count, user_id, entities
FROM (SELECT *, row_number() OVER (PARTITION BY id_str ORDER BY seq) AS rn FROM posts)
WHERE rn = 1
