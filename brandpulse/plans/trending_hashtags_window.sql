-- The five hashtags on the most distinct posts in each tumbling 300 s window.
WITH triples AS (
    SELECT DISTINCT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, id, unnest(hashtags) AS hashtag
    FROM mention_log
),
counts AS (
    SELECT window_start, hashtag, count(DISTINCT id) AS n_posts FROM triples WHERE hashtag IS NOT NULL
    GROUP BY window_start, hashtag
)
SELECT window_start, rank, hashtag, n_posts FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n_posts DESC, hashtag) AS INTEGER) AS rank
    FROM counts)
WHERE rank <= 5
