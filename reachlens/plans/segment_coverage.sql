-- Segments in the newest run or the test posts, with test row counts (DuckDB).
WITH run AS (
  SELECT * FROM model_weights
  WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
), tr AS (SELECT DISTINCT platform, post_type FROM run),
te AS (SELECT platform, post_type, count(*) AS n FROM new_posts WHERE platform IS NOT NULL AND post_type IS NOT NULL GROUP BY ALL)
SELECT coalesce(tr.platform, te.platform) AS platform, coalesce(tr.post_type, te.post_type) AS post_type,
       tr.platform IS NOT NULL AS in_train, te.platform IS NOT NULL AS in_test, coalesce(te.n, 0) AS test_rows
FROM tr FULL OUTER JOIN te ON tr.platform = te.platform AND tr.post_type = te.post_type
