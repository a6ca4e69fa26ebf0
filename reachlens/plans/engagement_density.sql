-- Total interactions over standardized age plus one (DuckDB).
WITH s AS (
  SELECT avg(audience_age) AS m,
         CASE WHEN stddev_pop(audience_age) = 0 OR stddev_pop(audience_age) IS NULL THEN 1.0
              ELSE stddev_pop(audience_age) END AS sd
  FROM raw_posts
)
SELECT post_id, batch_id,
       CASE WHEN (audience_age - m) / sd + 1 <> 0
            THEN CAST(likes + comments + shares AS DOUBLE) / ((audience_age - m) / sd + 1) END AS engagement_density
FROM raw_posts, s
