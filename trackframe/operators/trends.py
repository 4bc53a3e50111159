"""States of tracks over time, from their repeated exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackframe.functions import parse_list_text
from trackframe.sources import json_files as J
from trackframe.sources.storage import stored_table

#: What makes one record of a track win over another, most important first.
EXPORT_ORDER = ("exported_at", "landed_at", "file_name", "position")


def exported_tracks(files: DataFrame) -> DataFrame:
    """Track rows of the merged records that have a track id, with ``EXPORT_ORDER``."""
    records = J.merged_records(files, keep=("exported_at", "landed_at"))
    records = records.withColumn("_id", F.try_variant_get("record", J.path_expr(["Track ID"]), "string")).where("_id != ''")
    return J.track_rows(stored_table(records, "exported_records")).withColumn("track_id", F.col("_id")).drop("_id")


def utc_month(time: str) -> Column:
    """The first day of the UTC calendar month of a timestamp, in any session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def genre_popularity_trend(exports: DataFrame) -> DataFrame:
    """Mean popularity and number of tracks of each genre at every month's end.

    A track keeps the state of its newest export until a month brings another. States
    are summed by genre and by their first and last month before they are spread over
    the months between, so the rows made don't grow with the tracks.
    """
    exports = exports.withColumn("month", utc_month("exported_at"))
    state = F.max_by(F.struct("popularity", "genres"), F.struct(*EXPORT_ORDER)).alias("_state")
    states = stored_table(exports.groupBy("track_id", "month").agg(state), "monthly_states")
    last = states.agg(F.max("month")).scalar()
    following = F.lead("month").over(Window.partitionBy("track_id").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), last)
    spans = states.select("month", until.alias("until"), "_state.*").where("popularity IS NOT NULL AND NOT isnan(popularity)")
    spans = spans.select("month", "until", "popularity", F.explode(F.array_distinct(parse_list_text("genres"))).alias("genre"))
    spans = spans.groupBy("genre", "month", "until").agg(F.sum("popularity").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    months = spans.select("genre", "_sum", "_n", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.groupBy("month", "genre").agg((F.sum("_sum") / F.sum("_n")).alias("average_popularity"), F.sum("_n").alias("track_count"))
