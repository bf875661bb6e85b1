WITH days AS (
    SELECT company, CAST(ts AS DATE) AS event_date, count(*) AS n_mentions, count(DISTINCT id) AS n_posts,
           avg(sentiment) AS avg_sentiment
    FROM mention_log
    GROUP BY ALL
)
SELECT today.company, today.event_date, today.n_mentions, today.n_posts, today.avg_sentiment,
       today.avg_sentiment - yesterday.avg_sentiment AS sentiment_change
FROM days AS today
LEFT JOIN days AS yesterday
    ON yesterday.company = today.company AND yesterday.event_date = today.event_date - INTERVAL 1 DAY
