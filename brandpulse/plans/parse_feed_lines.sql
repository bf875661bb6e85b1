-- Typed posts from the raw lines that are whole post objects.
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
),
parsed AS (
    SELECT line_id,
        json_extract_string(value, '$.id_str') AS id_str,
        json_extract_string(value, '$.created_at') AS created_at,
        json_extract_string(value, '$.text') AS text,
        json_extract_string(value, '$.lang') AS lang,
        TRY_CAST(json_extract_string(value, '$.retweet_count') AS BIGINT) AS retweet_count,
        coalesce(list_filter(json_extract_string(value, '$.entities.hashtags[*].text'), lambda x: x IS NOT NULL),
                 []::VARCHAR[]) AS hashtags
    FROM classified WHERE status = 'ok'
)
SELECT line_id, id_str, created_at, text, lang, retweet_count, hashtags FROM parsed
