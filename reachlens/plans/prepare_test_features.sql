-- Processed test table: preparation fitted on raw_posts, applied to new_posts (DuckDB).
WITH m AS (
  SELECT median(likes) AS ml, median(comments) AS mc, median(shares) AS ms, median(reach) AS mr,
         median(audience_age) AS ma
  FROM raw_posts
), fit AS (
  SELECT avg(coalesce(CAST(audience_age AS DOUBLE), ma)) AS am,
         CASE WHEN stddev_pop(coalesce(CAST(audience_age AS DOUBLE), ma)) = 0 THEN 1.0
              ELSE coalesce(stddev_pop(coalesce(CAST(audience_age AS DOUBLE), ma)), 1.0) END AS asd
  FROM raw_posts, m
), f AS (
  SELECT post_id, coalesce(platform, 'None') AS platform, coalesce(post_type, 'None') AS post_type,
         coalesce(CAST(likes AS DOUBLE), ml) AS likes, coalesce(CAST(comments AS DOUBLE), mc) AS comments,
         coalesce(CAST(shares AS DOUBLE), ms) AS shares, coalesce(CAST(reach AS DOUBLE), mr) AS reach,
         (coalesce(CAST(audience_age AS DOUBLE), ma) - am) / asd AS z
  FROM new_posts, m, fit
)
SELECT post_id, platform, post_type,
       CASE WHEN likes >= 0 THEN ln(ln(likes + 1) + 1) END AS likes_log_log,
       CASE WHEN comments >= 0 THEN ln(ln(comments + 1) + 1) END AS comments_log_log,
       CASE WHEN shares >= 0 THEN ln(ln(shares + 1) + 1) END AS shares_log_log,
       CASE WHEN reach > -1 THEN ln(reach + 1) END AS reach_log,
       CASE WHEN reach + 1 <> 0 THEN (likes + comments + shares) / (reach + 1) END AS engagement_rate,
       CASE WHEN z + 1 <> 0 THEN (likes + comments + shares) / (z + 1) END AS engagement_density
FROM f
