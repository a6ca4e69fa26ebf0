-- Numeric post columns with nulls replaced by the column's exact median (DuckDB).
WITH m AS (
  SELECT median(likes) AS likes, median(comments) AS comments, median(shares) AS shares,
         median(impressions) AS impressions, median(reach) AS reach,
         median(reported_engagement_rate) AS rate, median(audience_age) AS age
  FROM raw_posts
)
SELECT p.post_id, p.batch_id,
       coalesce(CAST(p.likes AS DOUBLE), m.likes) AS likes,
       coalesce(CAST(p.comments AS DOUBLE), m.comments) AS comments,
       coalesce(CAST(p.shares AS DOUBLE), m.shares) AS shares,
       coalesce(CAST(p.impressions AS DOUBLE), m.impressions) AS impressions,
       coalesce(CAST(p.reach AS DOUBLE), m.reach) AS reach,
       coalesce(p.reported_engagement_rate, m.rate) AS reported_engagement_rate,
       coalesce(CAST(p.audience_age AS DOUBLE), m.age) AS audience_age
FROM raw_posts p, m
