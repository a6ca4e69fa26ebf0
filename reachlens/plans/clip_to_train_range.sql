-- New-post log-log features clamped to the training range, with clamped cell counts (DuckDB).
WITH tr AS (
  SELECT min(CASE WHEN likes >= 0 THEN ln(ln(likes + 1) + 1) END) AS l0, max(CASE WHEN likes >= 0 THEN ln(ln(likes + 1) + 1) END) AS l1,
         min(CASE WHEN comments >= 0 THEN ln(ln(comments + 1) + 1) END) AS c0, max(CASE WHEN comments >= 0 THEN ln(ln(comments + 1) + 1) END) AS c1,
         min(CASE WHEN shares >= 0 THEN ln(ln(shares + 1) + 1) END) AS s0, max(CASE WHEN shares >= 0 THEN ln(ln(shares + 1) + 1) END) AS s1
  FROM raw_posts
), te AS (
  SELECT post_id, batch_id, CASE WHEN likes >= 0 THEN ln(ln(likes + 1) + 1) END AS l,
         CASE WHEN comments >= 0 THEN ln(ln(comments + 1) + 1) END AS c, CASE WHEN shares >= 0 THEN ln(ln(shares + 1) + 1) END AS s
  FROM new_posts
)
SELECT post_id, batch_id,
       CASE WHEN l < l0 THEN l0 WHEN l > l1 THEN l1 ELSE l END AS likes_log_log,
       CASE WHEN c < c0 THEN c0 WHEN c > c1 THEN c1 ELSE c END AS comments_log_log,
       CASE WHEN s < s0 THEN s0 WHEN s > s1 THEN s1 ELSE s END AS shares_log_log,
       CAST((CASE WHEN l < l0 OR l > l1 THEN 1 ELSE 0 END) + (CASE WHEN c < c0 OR c > c1 THEN 1 ELSE 0 END)
            + (CASE WHEN s < s0 OR s > s1 THEN 1 ELSE 0 END) AS INTEGER) AS n_clipped
FROM te, tr
