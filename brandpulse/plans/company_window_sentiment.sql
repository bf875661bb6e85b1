-- Mention count and mean sentiment per company and 300 s window sliding by 5 s.
WITH starts AS (
    SELECT company, sentiment, floor(epoch(ts) / 5) * 5 - 5 * unnest(range(60)) AS start_s
    FROM mention_log
)
SELECT to_timestamp(start_s) AS window_start, company, count(*) AS n_mentions, avg(sentiment) AS avg_sentiment
FROM starts
GROUP BY start_s, company
