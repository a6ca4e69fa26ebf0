-- Hour, ISO weekday from Monday = 0, and weekend flag (DuckDB).
SELECT post_id, batch_id, post_timestamp,
       CAST(hour(post_timestamp) AS INTEGER) AS hour,
       CAST(isodow(post_timestamp) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(post_timestamp) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM raw_posts
