-- One row per post and watched company whose name occurs in the text, case-sensitively.
SELECT p.seq, p.id_str, w.company, w.position AS company_pos
FROM posts p JOIN watchlist w ON contains(p.text, w.company)
