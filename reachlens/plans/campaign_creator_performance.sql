WITH posts AS (
    SELECT *, CASE WHEN reach >= 0 THEN ln(reach + 1) END AS reach_log,
           CASE WHEN reach >= 0 THEN (likes + comments + shares) / (reach + 1) END AS rate
    FROM raw_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), segments AS (
    SELECT platform, post_type, avg(reach_log) AS mean_log, quantile_cont(reach_log, 0.9) AS threshold
    FROM posts WHERE platform IS NOT NULL AND post_type IS NOT NULL GROUP BY ALL
), grouped AS (
    SELECT 'campaign' AS kind, campaign_id AS id, * FROM posts
    UNION ALL
    SELECT 'influencer', influencer_id, * FROM posts
)
SELECT kind, id, count(*) AS n_posts, count(*) FILTER (reach_log >= threshold) AS n_trending,
       avg(reach_log - mean_log) AS mean_lift, avg(rate) AS mean_engagement_rate
FROM grouped LEFT JOIN segments USING (platform, post_type)
WHERE id IS NOT NULL
GROUP BY ALL
