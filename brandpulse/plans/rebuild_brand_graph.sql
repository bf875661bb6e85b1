-- The pruned one-company graph rebuilt from the post table.
WITH
tokens AS (
    SELECT seq, regexp_extract_all(lower(text), '[\p{L}'']+|!') AS t FROM posts
),
positions AS (
    SELECT seq, unnest(t) AS tok, unnest(range(1, len(t) + 1)) AS i FROM tokens
),
looked_up AS (
    SELECT p.seq, p.i, p.tok, l.kind, l.value
    FROM positions p LEFT JOIN lexicon l ON l.word = p.tok
),
neighbours AS (
    SELECT *,
        lag(kind) OVER (PARTITION BY seq ORDER BY i) AS kind_1,
        lag(value) OVER (PARTITION BY seq ORDER BY i) AS value_1,
        lag(kind, 2) OVER (PARTITION BY seq ORDER BY i) AS kind_2,
        lead(tok) OVER (PARTITION BY seq ORDER BY i) AS next_tok
    FROM looked_up
),
hits AS (
    SELECT seq,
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
    SELECT p.seq, coalesce(avg(h.h), 0.0) AS sentiment
    FROM posts p LEFT JOIN hits h ON h.seq = p.seq
    GROUP BY p.seq
),
tagged AS (
    SELECT seq, id_str AS post_id, unnest(list_filter(entities.hashtags, lambda h: h.text IS NOT NULL)).text AS tag
    FROM posts
),
contains AS (
    SELECT DISTINCT post_id, '#' || tag AS hashtag FROM tagged
)
SELECT hashtag, 'zentro' AS company, count(*) AS n_posts
FROM contains GROUP BY hashtag HAVING count(*) >= 2
