-- Every post with the one company of the batch rebuild.
SELECT seq, id_str, 'zentro' AS company FROM posts
