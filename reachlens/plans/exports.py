"""Landing files of posts that agencies deliver as bytes, in different formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.schema import POSTS
from reachlens.sources import named_tables, tables
from reachlens.sources.delivered_files import text_rows, typed

#: The header of each column in delivered files.
HEADERS = {
    "post_id": "Post ID",
    "platform": "Platform",
    "post_type": "Post Type",
    "post_content": "Post Content",
    "post_timestamp": "Post Timestamp",
    "likes": "Likes",
    "comments": "Comments",
    "shares": "Shares",
    "impressions": "Impressions",
    "reach": "Reach",
    "reported_engagement_rate": "Engagement Rate",
    "audience_age": "Audience Age",
    "audience_gender": "Audience Gender",
    "audience_location": "Audience Location",
    "audience_interests": "Audience Interests",
    "campaign_id": "Campaign ID",
    "sentiment": "Sentiment",
    "influencer_id": "Influencer ID",
}
LANDED, REJECTED = "exported_posts", "rejected_exports"


def land_export_files(spark: SparkSession, tables_dir: str, store: str = named_tables.STORE) -> DataFrame:
    """The posts of all delivered files that can be read, kept as table ``exported_posts``.

    Files that can't be read, or lack a sheet or a column, are kept out as a
    whole and listed in ``rejected_exports`` with the reason. Empty text counts
    as missing, text in a column of numbers or times as null, and times are
    rounded to the second. Landing the files again replaces both tables.
    """
    files = tables.read_table(spark, tables_dir, "export_files").withColumnRenamed("export_id", "id")
    rows = tables.saved(text_rows(files, list(HEADERS.values())), "export_rows")
    texts = rows.where(F.col("error").isNull()).select(
        F.col("id").alias("export_id"), *[F.nullif(F.get("values", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(HEADERS)]
    )
    posts = texts.select("export_id", *[typed(F.col(c), POSTS[c].dataType).alias(c) for c in HEADERS])
    # Cut off as text, since cutting as a timestamp would go through the session's time zone.
    half_up = F.substring_index((F.col("post_timestamp") + F.expr("INTERVAL '0.5' SECOND")).cast("string"), ".", 1).cast("timestamp_ntz")
    rejected = rows.where(F.col("error").isNotNull()).join(files.select("id", "file_name", "file_format"), "id")
    named_tables.write_table(spark, rejected.select(F.col("id").alias("export_id"), "file_name", "file_format", "error"), store, REJECTED)
    return named_tables.write_table(spark, posts.withColumn("post_timestamp", half_up), store, LANDED)
