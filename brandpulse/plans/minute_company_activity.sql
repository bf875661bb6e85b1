-- Per minute and company: mention rows, distinct posts and mean sentiment.
SELECT date, split_part(time, ':', 1) || ':' || split_part(time, ':', 2) AS minute, company,
    count(*) AS n_mentions, count(DISTINCT id) AS n_posts, avg(sentiment) AS avg_sentiment
FROM mention_log
GROUP BY ALL
