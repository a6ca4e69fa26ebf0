-- 1st and 99th percentiles of the newest run's target over the new posts (DuckDB).
WITH t AS (
  SELECT target_col FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1
), v AS (
  SELECT CASE WHEN t.target_col = 'engagement_rate'
              THEN CASE WHEN reach + 1 <> 0 THEN CAST(likes + comments + shares AS DOUBLE) / (reach + 1) END
              ELSE ln(reach + 1) END AS x
  FROM new_posts, t
)
SELECT (SELECT target_col FROM t) AS target_col, count(x) AS n_values,
       quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.99) AS p99
FROM v
