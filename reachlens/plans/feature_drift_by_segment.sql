WITH features AS (
    SELECT is_new, platform, post_type, feature, CASE WHEN x >= 0 THEN ln(ln(x + 1) + 1) END AS v
    FROM (
        SELECT is_new, platform, post_type, unnest(['likes_log_log', 'comments_log_log', 'shares_log_log']) AS feature,
               unnest([likes, comments, shares]) AS x
        FROM (SELECT false AS is_new, * FROM raw_posts UNION ALL SELECT true, * FROM new_posts)
        WHERE platform IS NOT NULL AND post_type IS NOT NULL
    )
), ranges AS (
    SELECT platform, post_type, feature, min(v) AS train_min, max(v) AS train_max
    FROM features WHERE NOT is_new GROUP BY ALL
), counted AS (
    SELECT f.platform, f.post_type, f.feature, train_min, train_max, count(v) AS n_values, count(*) - count(v) AS n_null,
           CASE WHEN train_min IS NOT NULL THEN count(*) FILTER (v < train_min) END AS n_below,
           CASE WHEN train_min IS NOT NULL THEN count(*) FILTER (v > train_max) END AS n_above
    FROM features f LEFT JOIN ranges r USING (platform, post_type, feature)
    WHERE is_new GROUP BY f.platform, f.post_type, f.feature, train_min, train_max
)
SELECT *, (n_below + n_above) / nullif(n_values, 0) AS share_outside FROM counted
