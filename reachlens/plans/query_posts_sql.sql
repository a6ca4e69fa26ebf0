-- The documented caller SQL: raw posts with more than 100 likes (DuckDB).
SELECT * FROM raw_posts WHERE likes > 100
