-- Raw lines that are not usable posts, with the reason.
WITH
classified AS (
    SELECT line_id, value,
        CASE
            WHEN regexp_matches(value, '^\s*$') THEN 'blank'
            WHEN NOT json_valid(value) THEN 'malformed'
            WHEN json_type(value) <> 'OBJECT' THEN 'malformed'
            WHEN json_extract_string(value, '$.id_str') IS NULL
              OR json_extract_string(value, '$.text') IS NULL
              OR json_extract_string(value, '$.created_at') IS NULL THEN 'missing_field'
            ELSE 'ok'
        END AS status
    FROM feed_lines
)
SELECT line_id, status AS reason, value FROM classified WHERE status IN ('malformed', 'missing_field')
