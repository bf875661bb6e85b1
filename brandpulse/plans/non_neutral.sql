-- Mentions whose unrounded sentiment is not exactly zero.
SELECT * FROM mention_log WHERE sentiment IS NULL OR sentiment <> 0
