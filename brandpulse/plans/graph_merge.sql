-- The unpruned graph of the first day's batches with the later batches merged in.
WITH graph_rows AS (
    SELECT *, batch_id >= 17280 AS later FROM mention_log WHERE len(hashtags) > 0
),
tag_rows AS (
    SELECT id AS post_id, company, ts, company_pos, retweet_count, later, unnest(hashtags) AS hashtag
    FROM graph_rows
),
about AS (
    SELECT hashtag, company FROM (
        SELECT hashtag, company,
            row_number() OVER (PARTITION BY hashtag ORDER BY later, ts, post_id, company_pos, retweet_count) AS rn
        FROM tag_rows WHERE hashtag IS NOT NULL)
    WHERE rn = 1
),
contains AS (
    SELECT DISTINCT post_id, hashtag FROM tag_rows WHERE hashtag IS NOT NULL
)
SELECT a.hashtag, a.company, (SELECT count(*) FROM contains c WHERE c.hashtag = a.hashtag) AS n_posts
FROM about a
