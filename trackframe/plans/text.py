"""Jobs over document text: line splitting and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackframe.operators.text import split_lines, word_count as count_words
from trackframe.sources.tables import read_table


def read_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as one row per line."""
    return split_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


READ_TEXT_SQL = r"""
SELECT doc_id, CAST(generate_subscripts(l, 1) AS BIGINT) AS line_no, unnest(l) AS line FROM (
  SELECT doc_id, string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS l
  FROM documents WHERE text <> '')"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whitespace-separated token over all documents."""
    return count_words(read_table(spark, data_dir, "documents").select("text"))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split_regex(text, '[ \t\n\r\f]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word"""
