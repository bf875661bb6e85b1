-- Every mention once per 300 s window, sliding by 5 s from the epoch, that holds its time.
WITH starts AS (
    SELECT id, company, sentiment, ts,
        floor(epoch(ts) / 5) * 5 - 5 * unnest(range(60)) AS start_s
    FROM mention_log
)
SELECT id, company, sentiment, ts,
    to_timestamp(start_s) AS window_start,
    to_timestamp(start_s + 300) AS window_end
FROM starts
