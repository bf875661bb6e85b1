-- Counts of the '#'-tokens of raw text split on single spaces, most frequent first.
SELECT token, count(*) AS count
FROM (SELECT unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS token FROM posts)
GROUP BY token
ORDER BY count DESC, token
