-- English posts whose lower-cased words include a watched company name.
SELECT p.seq, p.id_str
FROM posts p
WHERE p.lang = 'en'
  AND len(list_intersect(
        regexp_extract_all(lower(p.text), '[\p{L}\p{Nd}_]+'),
        (SELECT list(company) FROM watchlist))) > 0
