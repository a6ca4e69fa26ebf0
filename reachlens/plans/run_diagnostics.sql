-- Newest run's segments against test segments, and training R² statistics (DuckDB).
WITH run AS (
  SELECT * FROM model_weights
  WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
), tr AS (SELECT DISTINCT platform, post_type FROM run),
te AS (SELECT DISTINCT coalesce(platform, 'None') AS platform, coalesce(post_type, 'None') AS post_type FROM new_posts),
mi AS (SELECT * FROM te WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.platform = te.platform AND tr.post_type = te.post_type))
SELECT (SELECT count(*) FROM tr) AS n_trained_segments, (SELECT count(*) FROM te) AS n_test_segments,
       (SELECT count(*) FROM mi) AS n_missing_segments,
       (SELECT coalesce(list_sort(list(platform || '|' || post_type)), []) FROM mi) AS missing_segments,
       (SELECT avg(r_squared) FROM run) AS r2_mean, (SELECT min(r_squared) FROM run) AS r2_min,
       (SELECT max(r_squared) FROM run) AS r2_max
