-- Each post at its latest delivered version over both post tables (DuckDB).
WITH a AS (SELECT * FROM raw_posts UNION ALL SELECT * FROM new_posts)
SELECT DISTINCT ON (post_id) * FROM a ORDER BY post_id, loaded_at DESC, batch_id DESC
