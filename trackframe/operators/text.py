"""Line splitting and token counting over document text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Line breaks: CRLF, lone CR or lone LF.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"
# Token separators: space, tab, newline, carriage return, form feed.
WHITESPACE_PATTERN = r"[ \t\n\r\f]+"


def split_lines(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per line of each text (1-based ``line_no``); empty lines between
    breaks count, a break at the very end does not start a line."""
    body = F.regexp_replace(F.col(text), r"(\r\n|\r|\n)\z", "")
    lines = F.when(F.col(text) != "", F.split(body, LINE_BREAK_PATTERN))
    return df.select(key, F.posexplode(lines).alias("_pos", "line")).select(
        key, (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def word_count(df: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each whitespace-separated token; case and punctuation
    kept. Counts combine map-side, so frequent tokens never pile up."""
    return (
        df.select(F.explode(F.split(F.col(text), WHITESPACE_PATTERN)).alias("word"))
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
