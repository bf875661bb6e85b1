-- Mention rows for the raw lines, as the stream job logs them.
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
),
tokens AS (
    SELECT line_id, regexp_extract_all(lower(text), '[\p{L}'']+|!') AS t FROM parsed
),
positions AS (
    SELECT line_id, unnest(t) AS tok, unnest(range(1, len(t) + 1)) AS i FROM tokens
),
looked_up AS (
    SELECT p.line_id, p.i, p.tok, l.kind, l.value
    FROM positions p LEFT JOIN lexicon l ON l.word = p.tok
),
neighbours AS (
    SELECT *,
        lag(kind) OVER (PARTITION BY line_id ORDER BY i) AS kind_1,
        lag(value) OVER (PARTITION BY line_id ORDER BY i) AS value_1,
        lag(kind, 2) OVER (PARTITION BY line_id ORDER BY i) AS kind_2,
        lead(tok) OVER (PARTITION BY line_id ORDER BY i) AS next_tok
    FROM looked_up
),
hits AS (
    SELECT line_id,
        greatest(-1.0, least(1.0,
            value
            * CASE WHEN kind_1 = 'intensifier' THEN coalesce(value_1, 1.0) ELSE 1.0 END
            * CASE WHEN next_tok = '!' THEN 1.25 ELSE 1.0 END))
        * CASE WHEN (CASE WHEN kind_1 = 'intensifier' THEN kind_2 ELSE kind_1 END) = 'negation'
               THEN -0.5 ELSE 1.0 END AS h
    FROM neighbours
    WHERE kind = 'polarity' AND value IS NOT NULL
),
scores AS (
    SELECT p.line_id, coalesce(avg(h.h), 0.0) AS sentiment
    FROM parsed p LEFT JOIN hits h ON h.line_id = p.line_id
    GROUP BY p.line_id
)
SELECT p.line_id, p.id_str AS id, w.company, w.position AS company_pos, s.sentiment, p.retweet_count,
    string_split(p.created_at, ' ')[3] || '_' || string_split(p.created_at, ' ')[2] || '_'
        || string_split(p.created_at, ' ')[6] AS date,
    string_split(p.created_at, ' ')[4] AS time,
    try_strptime(p.created_at, '%a %b %d %H:%M:%S %z %Y') AS ts,
    list_transform(p.hashtags, lambda x: '#' || x) AS hashtags
FROM parsed p
JOIN watchlist w ON contains(p.text, w.company)
JOIN scores s ON s.line_id = p.line_id
