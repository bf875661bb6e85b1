-- The mention log without exact copies.
SELECT DISTINCT * FROM mention_log
