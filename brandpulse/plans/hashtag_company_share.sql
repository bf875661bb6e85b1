WITH tags AS (
    SELECT id, company, ts, company_pos, retweet_count, unnest(hashtags) AS hashtag FROM mention_log WHERE len(hashtags) > 0
),
contained AS (SELECT DISTINCT id, hashtag FROM tags WHERE hashtag IS NOT NULL),
described AS (SELECT DISTINCT id, company FROM mention_log WHERE len(hashtags) > 0),
firsts AS (
    SELECT hashtag, company AS first_company FROM tags WHERE hashtag IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY ts, id, company_pos, retweet_count) = 1
),
totals AS (SELECT hashtag, count(*) AS total_posts FROM contained GROUP BY hashtag),
named AS (SELECT hashtag, company, count(*) AS n_posts FROM contained JOIN described USING (id) GROUP BY hashtag, company)
SELECT hashtag, company, n_posts, total_posts, n_posts / total_posts AS share, first_company,
       coalesce(max(CASE WHEN company = first_company THEN n_posts * 2 > total_posts END) OVER (PARTITION BY hashtag), false) AS first_owns_most
FROM named JOIN totals USING (hashtag) JOIN firsts USING (hashtag)
