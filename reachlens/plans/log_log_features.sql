-- Double-log transform of likes, comments and shares (DuckDB).
SELECT post_id, batch_id, likes, comments, shares,
       CASE WHEN likes >= 0 THEN ln(ln(likes + 1) + 1) END AS likes_log_log,
       CASE WHEN comments >= 0 THEN ln(ln(comments + 1) + 1) END AS comments_log_log,
       CASE WHEN shares >= 0 THEN ln(ln(shares + 1) + 1) END AS shares_log_log
FROM raw_posts
