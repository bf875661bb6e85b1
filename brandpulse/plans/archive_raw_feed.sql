-- The archive holds every raw line once.
SELECT value FROM feed_lines
