"""The corpus operators applied to the tables of a folder.

Every job reads ``documents`` (doc_id, text, lang, source, n_chars) whole and
returns one DataFrame. ``TOKENIZER_DIR`` names the folder of vocabularies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.llm.collocations import best_collocations, collocations
from trackframe.llm.host_quality import judge_hosts
from trackframe.llm.languages import fit_languages, label_languages
from trackframe.llm.mixing import mix_sources, tempered_weights
from trackframe.llm.near_duplicates import near_duplicates
from trackframe.llm.packing import pack, token_pieces
from trackframe.llm.repeated_passages import remove_repeated_passages
from trackframe.llm.scoring import score_texts
from trackframe.llm.sentencepieces import decode_ids, encode_text
from trackframe.llm.sharding import shuffle_into_shards
from trackframe.llm.toxicity import fit_toxicity, score_toxicity


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in eight shuffled shards of equal row counts."""
    sharded = shuffle_into_shards(documents(spark, data_dir).select("doc_id", "text"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's token pieces in sequences of 1024 tokens."""
    pieces = token_pieces(documents(spark, data_dir), vocabulary_path(), capacity=1024)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all texts; a seventh of the documents is held out."""
    docs = documents(spark, data_dir).withColumn("held_out", fold(7) == 2)
    return score_texts(docs, ~F.col("held_out")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def host_judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of all texts and which documents to keep, judged by source."""
    return judge_hosts(documents(spark, data_dir).select("doc_id", "source", "text"))


def language_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text; a fifth of the documents is held out."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang").withColumn("held_out", fold(5) == 0)
    model = fit_languages(docs, F.when(~F.col("held_out"), F.col("lang")))
    return label_languages(docs.drop("lang"), model).drop("text")


def toxicity_scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every text; a fifth of the documents is held out."""
    docs = documents(spark, data_dir).select("doc_id", "text").withColumn("held_out", fold(5) == 0)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    labelled = docs.where("not held_out").select("doc_id").join(labels, "doc_id")
    model = fit_toxicity(labelled, F.col("toxic"), texts=docs)
    return score_toxicity(docs, model).drop("text")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources at tempered weights."""
    docs = documents(spark, data_dir).select("doc_id", "source", "n_chars")
    return mix_sources(docs, tempered_weights(docs, "source"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates(documents(spark, data_dir).select("doc_id", "text")).drop("text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without the passages that occur earlier."""
    cut = remove_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pieced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every text and what they decode to, as checksums."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = documents(spark, data_dir).select("doc_id", encode_text(model)("text").alias("ids"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_ids(model)("ids").cast("binary"), 256).alias("decoded_sha256"),
    )


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most strongly bound phrases of two or three words in each language."""
    best = best_collocations(collocations(documents(spark, data_dir)), each=2000)
    return best.select(F.col("group").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
