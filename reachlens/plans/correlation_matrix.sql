-- Pearson r of every pair of numeric raw post columns with labels (DuckDB).
WITH p AS (
  SELECT 'likes' AS col_a, 'comments' AS col_b, regr_count(CAST(comments AS DOUBLE), CAST(likes AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(comments, likes) >= 2 AND regr_sxx(comments, likes) > 0 AND regr_syy(comments, likes) > 0
              THEN corr(CAST(comments AS DOUBLE), CAST(likes AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'likes' AS col_a, 'shares' AS col_b, regr_count(CAST(shares AS DOUBLE), CAST(likes AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(shares, likes) >= 2 AND regr_sxx(shares, likes) > 0 AND regr_syy(shares, likes) > 0
              THEN corr(CAST(shares AS DOUBLE), CAST(likes AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'likes' AS col_a, 'impressions' AS col_b, regr_count(CAST(impressions AS DOUBLE), CAST(likes AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(impressions, likes) >= 2 AND regr_sxx(impressions, likes) > 0 AND regr_syy(impressions, likes) > 0
              THEN corr(CAST(impressions AS DOUBLE), CAST(likes AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'likes' AS col_a, 'reach' AS col_b, regr_count(CAST(reach AS DOUBLE), CAST(likes AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(reach, likes) >= 2 AND regr_sxx(reach, likes) > 0 AND regr_syy(reach, likes) > 0
              THEN corr(CAST(reach AS DOUBLE), CAST(likes AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'likes' AS col_a, 'reported_engagement_rate' AS col_b, regr_count(CAST(reported_engagement_rate AS DOUBLE), CAST(likes AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(reported_engagement_rate, likes) >= 2 AND regr_sxx(reported_engagement_rate, likes) > 0 AND regr_syy(reported_engagement_rate, likes) > 0
              THEN corr(CAST(reported_engagement_rate AS DOUBLE), CAST(likes AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'likes' AS col_a, 'audience_age' AS col_b, regr_count(CAST(audience_age AS DOUBLE), CAST(likes AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(audience_age, likes) >= 2 AND regr_sxx(audience_age, likes) > 0 AND regr_syy(audience_age, likes) > 0
              THEN corr(CAST(audience_age AS DOUBLE), CAST(likes AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'comments' AS col_a, 'shares' AS col_b, regr_count(CAST(shares AS DOUBLE), CAST(comments AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(shares, comments) >= 2 AND regr_sxx(shares, comments) > 0 AND regr_syy(shares, comments) > 0
              THEN corr(CAST(shares AS DOUBLE), CAST(comments AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'comments' AS col_a, 'impressions' AS col_b, regr_count(CAST(impressions AS DOUBLE), CAST(comments AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(impressions, comments) >= 2 AND regr_sxx(impressions, comments) > 0 AND regr_syy(impressions, comments) > 0
              THEN corr(CAST(impressions AS DOUBLE), CAST(comments AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'comments' AS col_a, 'reach' AS col_b, regr_count(CAST(reach AS DOUBLE), CAST(comments AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(reach, comments) >= 2 AND regr_sxx(reach, comments) > 0 AND regr_syy(reach, comments) > 0
              THEN corr(CAST(reach AS DOUBLE), CAST(comments AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'comments' AS col_a, 'reported_engagement_rate' AS col_b, regr_count(CAST(reported_engagement_rate AS DOUBLE), CAST(comments AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(reported_engagement_rate, comments) >= 2 AND regr_sxx(reported_engagement_rate, comments) > 0 AND regr_syy(reported_engagement_rate, comments) > 0
              THEN corr(CAST(reported_engagement_rate AS DOUBLE), CAST(comments AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'comments' AS col_a, 'audience_age' AS col_b, regr_count(CAST(audience_age AS DOUBLE), CAST(comments AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(audience_age, comments) >= 2 AND regr_sxx(audience_age, comments) > 0 AND regr_syy(audience_age, comments) > 0
              THEN corr(CAST(audience_age AS DOUBLE), CAST(comments AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'shares' AS col_a, 'impressions' AS col_b, regr_count(CAST(impressions AS DOUBLE), CAST(shares AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(impressions, shares) >= 2 AND regr_sxx(impressions, shares) > 0 AND regr_syy(impressions, shares) > 0
              THEN corr(CAST(impressions AS DOUBLE), CAST(shares AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'shares' AS col_a, 'reach' AS col_b, regr_count(CAST(reach AS DOUBLE), CAST(shares AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(reach, shares) >= 2 AND regr_sxx(reach, shares) > 0 AND regr_syy(reach, shares) > 0
              THEN corr(CAST(reach AS DOUBLE), CAST(shares AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'shares' AS col_a, 'reported_engagement_rate' AS col_b, regr_count(CAST(reported_engagement_rate AS DOUBLE), CAST(shares AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(reported_engagement_rate, shares) >= 2 AND regr_sxx(reported_engagement_rate, shares) > 0 AND regr_syy(reported_engagement_rate, shares) > 0
              THEN corr(CAST(reported_engagement_rate AS DOUBLE), CAST(shares AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'shares' AS col_a, 'audience_age' AS col_b, regr_count(CAST(audience_age AS DOUBLE), CAST(shares AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(audience_age, shares) >= 2 AND regr_sxx(audience_age, shares) > 0 AND regr_syy(audience_age, shares) > 0
              THEN corr(CAST(audience_age AS DOUBLE), CAST(shares AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'impressions' AS col_a, 'reach' AS col_b, regr_count(CAST(reach AS DOUBLE), CAST(impressions AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(reach, impressions) >= 2 AND regr_sxx(reach, impressions) > 0 AND regr_syy(reach, impressions) > 0
              THEN corr(CAST(reach AS DOUBLE), CAST(impressions AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'impressions' AS col_a, 'reported_engagement_rate' AS col_b, regr_count(CAST(reported_engagement_rate AS DOUBLE), CAST(impressions AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(reported_engagement_rate, impressions) >= 2 AND regr_sxx(reported_engagement_rate, impressions) > 0 AND regr_syy(reported_engagement_rate, impressions) > 0
              THEN corr(CAST(reported_engagement_rate AS DOUBLE), CAST(impressions AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'impressions' AS col_a, 'audience_age' AS col_b, regr_count(CAST(audience_age AS DOUBLE), CAST(impressions AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(audience_age, impressions) >= 2 AND regr_sxx(audience_age, impressions) > 0 AND regr_syy(audience_age, impressions) > 0
              THEN corr(CAST(audience_age AS DOUBLE), CAST(impressions AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'reach' AS col_a, 'reported_engagement_rate' AS col_b, regr_count(CAST(reported_engagement_rate AS DOUBLE), CAST(reach AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(reported_engagement_rate, reach) >= 2 AND regr_sxx(reported_engagement_rate, reach) > 0 AND regr_syy(reported_engagement_rate, reach) > 0
              THEN corr(CAST(reported_engagement_rate AS DOUBLE), CAST(reach AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'reach' AS col_a, 'audience_age' AS col_b, regr_count(CAST(audience_age AS DOUBLE), CAST(reach AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(audience_age, reach) >= 2 AND regr_sxx(audience_age, reach) > 0 AND regr_syy(audience_age, reach) > 0
              THEN corr(CAST(audience_age AS DOUBLE), CAST(reach AS DOUBLE)) END AS r FROM raw_posts
  UNION ALL
  SELECT 'reported_engagement_rate' AS col_a, 'audience_age' AS col_b, regr_count(CAST(audience_age AS DOUBLE), CAST(reported_engagement_rate AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(audience_age, reported_engagement_rate) >= 2 AND regr_sxx(audience_age, reported_engagement_rate) > 0 AND regr_syy(audience_age, reported_engagement_rate) > 0
              THEN corr(CAST(audience_age AS DOUBLE), CAST(reported_engagement_rate AS DOUBLE)) END AS r FROM raw_posts
)
SELECT col_a, col_b, n_pairs, r, CASE WHEN r IS NULL THEN NULL WHEN abs(r) < 0.1 THEN 'negligible' WHEN abs(r) < 0.3 THEN 'weak' WHEN abs(r) < 0.5 THEN 'moderate' WHEN abs(r) < 0.7 THEN 'strong' ELSE 'very strong' END AS strength, CASE WHEN r IS NULL THEN NULL WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction FROM p
