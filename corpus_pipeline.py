"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir), where docs
is what the step before has written, and returns a DataFrame: all but the last
the columns of ``documents``, and from the mix on each document's place in it.
``run`` applies them to a folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.llm.jobs import vocabulary_path
from trackframe.llm.languages import fit_languages, label_languages
from trackframe.llm.mixing import mix_sources, tempered_weights
from trackframe.llm.near_duplicates import near_duplicates
from trackframe.llm.packing import pack_in_order, token_pieces
from trackframe.llm.repeated_passages import kept_text, remove_repeated_passages
from trackframe.llm.rows import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter or in no language that is known.

    A text that mixes languages stays if its words are surely in the known ones.
    ``lang`` is kept where it is given and filled in where it is not. Without any
    given, nothing can be learned, and all documents with a letter stay.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    labelled = label_languages(docs, fit_languages(docs, F.col("lang")))
    kept = labelled.where("lang_pred != 'und' and sureness >= 0.5")
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates."""
    return near_duplicates(docs).where("is_first").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages of 100 bytes or more that occur earlier, and texts left empty by it."""
    cut = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, kept_text("kept")).otherwise(F.col("text"))
    left = cut.where("n_removed < n_bytes or n_bytes = 0").withColumn("text", text)
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def order_by_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every document its place in the mix: ``mix_slot``, and ``mix_row`` within it."""
    return mix_sources(docs, tempered_weights(docs, "source")).select(*docs.columns, "mix_slot", "mix_row")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's token pieces in sequences of 1024 tokens, numbered in the order of the mix.

    Each row holds a piece's tokens (``ids``, little-endian 32-bit) and where they
    go: a sequence is its rows' ``ids`` in order of ``offset``.
    """
    mixed = docs.repartitionByRange("mix_slot", "mix_row").sortWithinPartitions("mix_slot", "mix_row")
    return pack_in_order(token_pieces(mixed, vocabulary_path(), capacity=1024), capacity=1024)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_first_of_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("source mixing", order_by_mix),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``, each written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
