-- Text post columns with nulls replaced by 'None' (DuckDB).
SELECT post_id, batch_id,
       coalesce(platform, 'None') AS platform, coalesce(post_type, 'None') AS post_type,
       coalesce(post_content, 'None') AS post_content, coalesce(audience_gender, 'None') AS audience_gender,
       coalesce(audience_location, 'None') AS audience_location,
       coalesce(audience_interests, 'None') AS audience_interests,
       coalesce(campaign_id, 'None') AS campaign_id, coalesce(sentiment, 'None') AS sentiment,
       coalesce(influencer_id, 'None') AS influencer_id
FROM raw_posts
