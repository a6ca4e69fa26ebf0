-- Derived engagement rate (likes + comments + shares) / (reach + 1) (DuckDB).
SELECT post_id, batch_id, reported_engagement_rate,
       CASE WHEN reach + 1 <> 0 THEN CAST(likes + comments + shares AS DOUBLE) / (reach + 1) END AS engagement_rate
FROM raw_posts
