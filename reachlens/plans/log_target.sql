-- Log targets ln(reach + 1) and ln(impressions + 1) (DuckDB).
SELECT post_id, batch_id,
       CASE WHEN reach > -1 THEN ln(reach + 1) END AS reach_log,
       CASE WHEN impressions > -1 THEN ln(impressions + 1) END AS impressions_log
FROM raw_posts
