-- Audience age standardized by mean and population deviation of non-null ages (DuckDB).
WITH s AS (
  SELECT avg(audience_age) AS m,
         CASE WHEN stddev_pop(audience_age) = 0 OR stddev_pop(audience_age) IS NULL THEN 1.0
              ELSE stddev_pop(audience_age) END AS sd
  FROM raw_posts
)
SELECT post_id, batch_id, audience_age, (audience_age - m) / sd AS age_scaled FROM raw_posts, s
