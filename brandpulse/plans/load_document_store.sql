-- The raw lines whose whole value is one JSON object.
SELECT line_id, value AS doc FROM feed_lines
WHERE CASE WHEN NOT json_valid(value) THEN false ELSE json_type(value) = 'OBJECT' END
