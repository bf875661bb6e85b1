-- Mentions with at least one hashtag.
SELECT * FROM mention_log WHERE len(hashtags) > 0
