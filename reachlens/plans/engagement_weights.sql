-- Per-segment linear weights on log reach after median / 'None' imputation (DuckDB).
WITH med AS (
  SELECT median(likes) AS m_l, median(comments) AS m_c, median(shares) AS m_s, median(reach) AS m_r
  FROM raw_posts
), filled AS (
  SELECT coalesce(platform, 'None') AS platform, coalesce(post_type, 'None') AS post_type,
         coalesce(CAST(likes AS DOUBLE), m_l) AS likes, coalesce(CAST(comments AS DOUBLE), m_c) AS comments,
         coalesce(CAST(shares AS DOUBLE), m_s) AS shares, coalesce(CAST(reach AS DOUBLE), m_r) AS reach
  FROM raw_posts, med
), rows AS (
  SELECT platform, post_type, ln(ln(likes + 1) + 1) AS x0, ln(ln(comments + 1) + 1) AS x1,
         ln(ln(shares + 1) + 1) AS x2, ln(reach + 1) AS y
  FROM filled WHERE likes >= 0 AND comments >= 0 AND shares >= 0
), mom AS (
  SELECT platform, post_type, count(*) AS n, avg(x0) AS m0, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
         covar_pop(x0, x0) AS a, covar_pop(x0, x1) AS b, covar_pop(x0, x2) AS c,
         covar_pop(x1, x1) AS d, covar_pop(x1, x2) AS e, covar_pop(x2, x2) AS f,
         covar_pop(x0, y) AS g0, covar_pop(x1, y) AS g1, covar_pop(x2, y) AS g2, var_pop(y) AS vy
  FROM rows GROUP BY platform, post_type HAVING count(*) >= 10
), sol AS (
  SELECT *, a * (d * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d) AS det FROM mom
), coef AS (
  SELECT *,
    (g0 * (d * f - e * e) - b * (g1 * f - e * g2) + c * (g1 * e - d * g2)) / det AS b0,
    (a * (g1 * f - e * g2) - g0 * (b * f - c * e) + c * (b * g2 - g1 * c)) / det AS b1,
    (a * (d * g2 - g1 * e) - b * (b * g2 - g1 * c) + g0 * (b * e - c * d)) / det AS b2
  FROM sol
)
SELECT platform, post_type,
       abs(b0) / (abs(b0) + abs(b1) + abs(b2)) AS alpha_likes,
       abs(b1) / (abs(b0) + abs(b1) + abs(b2)) AS beta_comments,
       abs(b2) / (abs(b0) + abs(b1) + abs(b2)) AS gamma_shares,
       b0 AS alpha_raw, b1 AS beta_raw, b2 AS gamma_raw,
       my - (b0 * m0 + b1 * m1 + b2 * m2) AS intercept,
       CASE WHEN vy = 0 THEN 1.0 ELSE (b0 * g0 + b1 * g1 + b2 * g2) / vy END AS r_squared,
       n AS n_samples, 'linear' AS model_type, 'reach_log' AS target_col
FROM coef
