-- Distinct post-company pairs of the hashtagged mentions.
SELECT DISTINCT id AS post_id, company FROM mention_log WHERE len(hashtags) > 0
