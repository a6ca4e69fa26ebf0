"""Declared schemas and column names shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

SEGMENT = ["platform", "post_type"]

# Numeric post columns, in the order reports list them.
NUMERIC_COLUMNS = [
    "likes",
    "comments",
    "shares",
    "impressions",
    "reach",
    "reported_engagement_rate",
    "audience_age",
]

# Free-text and category post columns.
TEXT_COLUMNS = [
    "platform",
    "post_type",
    "post_content",
    "audience_gender",
    "audience_location",
    "audience_interests",
    "campaign_id",
    "sentiment",
    "influencer_id",
]

INTERACTIONS = ["likes", "comments", "shares"]
LOG_LOG = ["likes_log_log", "comments_log_log", "shares_log_log"]
ONE_HOT_SOURCES = ["platform", "post_type", "sentiment"]

POSTS = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("post_type", T.StringType()),
        T.StructField("post_content", T.StringType()),
        T.StructField("post_timestamp", T.TimestampNTZType()),
        T.StructField("likes", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("shares", T.LongType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("reach", T.LongType()),
        T.StructField("reported_engagement_rate", T.DoubleType()),
        T.StructField("audience_age", T.LongType()),
        T.StructField("audience_gender", T.StringType()),
        T.StructField("audience_location", T.StringType()),
        T.StructField("audience_interests", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("influencer_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
POST_COLUMNS = [f.name for f in POSTS.fields]

LOAD_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

# The 13-column weights table of one training run.
WEIGHTS = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("post_type", T.StringType()),
        T.StructField("alpha_likes", T.DoubleType()),
        T.StructField("beta_comments", T.DoubleType()),
        T.StructField("gamma_shares", T.DoubleType()),
        T.StructField("alpha_raw", T.DoubleType()),
        T.StructField("beta_raw", T.DoubleType()),
        T.StructField("gamma_raw", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("r_squared", T.DoubleType()),
        T.StructField("n_samples", T.LongType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("target_col", T.StringType()),
    ]
)
WEIGHT_COLUMNS = [f.name for f in WEIGHTS.fields]

MODEL_WEIGHTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("trained_at", T.TimestampNTZType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("target_col", T.StringType()),
    ]
    + [f for f in WEIGHTS.fields if f.name not in ("model_type", "target_col")]
)

TABLE_SCHEMAS = {
    "raw_posts": POSTS,
    "new_posts": POSTS,
    "load_batches": LOAD_BATCHES,
    "model_weights": MODEL_WEIGHTS,
}
