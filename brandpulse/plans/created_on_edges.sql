-- Distinct post, date and minute triples of the hashtagged mentions.
SELECT DISTINCT id AS post_id, date, split_part(time, ':', 1) || ':' || split_part(time, ':', 2) AS minute
FROM mention_log WHERE len(hashtags) > 0
