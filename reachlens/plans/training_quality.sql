-- R² statistics of every saved run (DuckDB).
SELECT run_id, max(trained_at) AS trained_at, max(model_type) AS model_type, count(*) AS n_rows,
       count(r_squared) AS n_r2, avg(r_squared) AS r2_mean, min(r_squared) AS r2_min, max(r_squared) AS r2_max
FROM model_weights GROUP BY run_id
