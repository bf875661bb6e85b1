-- Each post's hashtags with a leading '#', in stored order, null texts skipped.
SELECT seq,
    coalesce(list_transform(list_filter(entities.hashtags, lambda h: h.text IS NOT NULL), lambda h: '#' || h.text),
             []::VARCHAR[]) AS hashtags
FROM posts
