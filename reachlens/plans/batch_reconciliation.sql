-- Declared against landed rows of each delivered export file (DuckDB).
WITH p AS (
  SELECT batch_id, post_id, 'train' AS data_source FROM raw_posts
  UNION ALL SELECT batch_id, post_id, 'test' FROM new_posts
), l AS (
  SELECT batch_id, data_source, count(*) AS landed_rows, count(DISTINCT post_id) AS distinct_posts FROM p GROUP BY ALL
)
SELECT b.batch_id, b.data_source, b.declared_rows, coalesce(l.landed_rows, 0) AS landed_rows,
       coalesce(l.distinct_posts, 0) AS distinct_posts,
       CASE WHEN b.declared_rows IS NULL THEN 'undeclared'
            WHEN b.declared_rows = coalesce(l.landed_rows, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM load_batches b LEFT JOIN l ON b.batch_id = l.batch_id AND b.data_source = l.data_source
