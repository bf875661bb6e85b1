-- One vertex per company of the hashtagged mentions.
SELECT DISTINCT company FROM mention_log WHERE len(hashtags) > 0
