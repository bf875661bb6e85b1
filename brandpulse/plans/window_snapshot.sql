-- Mentions of the five minutes before 2026-03-03 15:00 UTC.
SELECT * FROM mention_log
WHERE ts >= TIMESTAMPTZ '2026-03-03 14:55:00+00' AND ts < TIMESTAMPTZ '2026-03-03 15:00:00+00'
