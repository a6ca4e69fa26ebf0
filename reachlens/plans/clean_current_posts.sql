WITH posts AS (
    SELECT *, regexp_replace(platform, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS p,
           regexp_replace(post_type, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS t
    FROM (SELECT * FROM raw_posts UNION ALL SELECT * FROM new_posts)
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY loaded_at DESC, batch_id DESC) = 1
)
SELECT post_id,
       CASE lower(p) WHEN 'facebook' THEN 'Facebook' WHEN 'instagram' THEN 'Instagram' WHEN 'twitter' THEN 'Twitter'
                     WHEN 'linkedin' THEN 'LinkedIn' WHEN '' THEN NULL ELSE p END AS platform,
       CASE lower(t) WHEN 'image' THEN 'Image' WHEN 'video' THEN 'Video' WHEN 'link' THEN 'Link'
                     WHEN '' THEN NULL ELSE t END AS post_type,
       likes, comments, shares, impressions, reach,
       CASE WHEN least(likes, comments, shares, impressions, reach) < 0 THEN 'negative count' END AS problem
FROM posts
