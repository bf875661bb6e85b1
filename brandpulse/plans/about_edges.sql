-- Each hashtag with the company of the first row listing it.
WITH
graph_rows AS (
    SELECT * FROM mention_log WHERE len(hashtags) > 0
),
tag_rows AS (
    SELECT id AS post_id, company, ts, company_pos, retweet_count, unnest(hashtags) AS hashtag
    FROM graph_rows
),
all_contains AS (
    SELECT DISTINCT post_id, hashtag FROM tag_rows WHERE hashtag IS NOT NULL
),
all_about AS (
    SELECT hashtag, company FROM (
        SELECT hashtag, company,
            row_number() OVER (PARTITION BY hashtag ORDER BY ts, post_id, company_pos, retweet_count) AS rn
        FROM tag_rows WHERE hashtag IS NOT NULL)
    WHERE rn = 1
),
post AS (
    SELECT post_id, sentiment, retweet_count FROM (
        SELECT id AS post_id, sentiment, retweet_count,
            row_number() OVER (PARTITION BY id ORDER BY ts, company_pos, retweet_count) AS rn
        FROM graph_rows)
    WHERE rn = 1
)
SELECT hashtag, company FROM all_about
