-- The snapshot window's dashboard rows upserted into the serving index by list position.
WITH fresh AS (
    SELECT CAST(row_number() OVER (ORDER BY ts, id, company_pos, retweet_count) - 1 AS BIGINT) AS _id,
        company AS "Company", CAST(printf('%.2f', sentiment) AS DOUBLE) AS "Sentiment"
    FROM mention_log
    WHERE ts >= TIMESTAMPTZ '2026-03-03 14:55:00+00' AND ts < TIMESTAMPTZ '2026-03-03 15:00:00+00'
)
SELECT * FROM fresh
UNION ALL
SELECT _id, "Company", "Sentiment" FROM serving_index WHERE _id >= (SELECT count(*) FROM fresh)
