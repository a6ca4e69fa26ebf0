-- Count, mean, sample deviation, minimum and maximum of each numeric raw post column (DuckDB).
  SELECT 'likes' AS "column", count(likes) AS n_values, avg(CAST(likes AS DOUBLE)) AS mean,
         CASE WHEN count(likes) >= 2 THEN stddev_samp(CAST(likes AS DOUBLE)) END AS std,
         CAST(min(likes) AS DOUBLE) AS min, CAST(max(likes) AS DOUBLE) AS max FROM raw_posts
UNION ALL
  SELECT 'comments' AS "column", count(comments) AS n_values, avg(CAST(comments AS DOUBLE)) AS mean,
         CASE WHEN count(comments) >= 2 THEN stddev_samp(CAST(comments AS DOUBLE)) END AS std,
         CAST(min(comments) AS DOUBLE) AS min, CAST(max(comments) AS DOUBLE) AS max FROM raw_posts
UNION ALL
  SELECT 'shares' AS "column", count(shares) AS n_values, avg(CAST(shares AS DOUBLE)) AS mean,
         CASE WHEN count(shares) >= 2 THEN stddev_samp(CAST(shares AS DOUBLE)) END AS std,
         CAST(min(shares) AS DOUBLE) AS min, CAST(max(shares) AS DOUBLE) AS max FROM raw_posts
UNION ALL
  SELECT 'impressions' AS "column", count(impressions) AS n_values, avg(CAST(impressions AS DOUBLE)) AS mean,
         CASE WHEN count(impressions) >= 2 THEN stddev_samp(CAST(impressions AS DOUBLE)) END AS std,
         CAST(min(impressions) AS DOUBLE) AS min, CAST(max(impressions) AS DOUBLE) AS max FROM raw_posts
UNION ALL
  SELECT 'reach' AS "column", count(reach) AS n_values, avg(CAST(reach AS DOUBLE)) AS mean,
         CASE WHEN count(reach) >= 2 THEN stddev_samp(CAST(reach AS DOUBLE)) END AS std,
         CAST(min(reach) AS DOUBLE) AS min, CAST(max(reach) AS DOUBLE) AS max FROM raw_posts
UNION ALL
  SELECT 'reported_engagement_rate' AS "column", count(reported_engagement_rate) AS n_values, avg(CAST(reported_engagement_rate AS DOUBLE)) AS mean,
         CASE WHEN count(reported_engagement_rate) >= 2 THEN stddev_samp(CAST(reported_engagement_rate AS DOUBLE)) END AS std,
         CAST(min(reported_engagement_rate) AS DOUBLE) AS min, CAST(max(reported_engagement_rate) AS DOUBLE) AS max FROM raw_posts
UNION ALL
  SELECT 'audience_age' AS "column", count(audience_age) AS n_values, avg(CAST(audience_age AS DOUBLE)) AS mean,
         CASE WHEN count(audience_age) >= 2 THEN stddev_samp(CAST(audience_age AS DOUBLE)) END AS std,
         CAST(min(audience_age) AS DOUBLE) AS min, CAST(max(audience_age) AS DOUBLE) AS max FROM raw_posts
