-- PageRank of the depth-2 graph in closed form.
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
),
kept AS (
    SELECT hashtag FROM all_contains GROUP BY hashtag HAVING count(*) >= 2
),
contains AS (
    SELECT * FROM all_contains WHERE hashtag IN (SELECT hashtag FROM kept)
),
about AS (
    SELECT * FROM all_about WHERE hashtag IN (SELECT hashtag FROM kept)
),
hashtag AS (
    SELECT hashtag FROM kept
),
company AS (
    SELECT DISTINCT company FROM graph_rows
),
paths AS (
    SELECT a.company, c.hashtag, c.post_id, p.sentiment
    FROM contains c JOIN about a ON a.hashtag = c.hashtag JOIN post p ON p.post_id = c.post_id
),
outdeg AS (
    SELECT post_id, count(*) AS d FROM contains GROUP BY post_id
),
hashtag_score AS (
    SELECT h.hashtag, 0.15 + 0.85 * coalesce(sum(0.15 / o.d), 0) AS score
    FROM hashtag h LEFT JOIN contains c ON c.hashtag = h.hashtag LEFT JOIN outdeg o ON o.post_id = c.post_id
    GROUP BY h.hashtag
),
company_score AS (
    SELECT k.company, 0.15 + 0.85 * coalesce(sum(s.score), 0) AS score
    FROM company k LEFT JOIN about a ON a.company = k.company LEFT JOIN hashtag_score s ON s.hashtag = a.hashtag
    GROUP BY k.company
),
scores AS (
    SELECT 'p:' || post_id AS vid, 'post' AS kind, 0.15 AS score FROM post
    UNION ALL SELECT hashtag, 'hashtag', score FROM hashtag_score
    UNION ALL SELECT 'c:' || company, 'company', score FROM company_score
)
SELECT vid, kind, score FROM scores
