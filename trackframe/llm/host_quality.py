"""Quality rules judged by host, with built-in functions only.

Each text is measured and held against a few rules. Failures are added up by
host, and a host's rate is shrunk towards the rate of all hosts by a beta prior
fitted to them, so that a few bad pages do not condemn a small host. A document
is kept if it passes the rules and its host is in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.llm.rows import stored, without

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, window: int = 5) -> Column:
    """Words that lie in a window of ``window`` words found twice or more in the array.

    Windows are compared by 64-bit hashes. Only texts with a repeat are sorted.
    """

    def chained(hashes: Column) -> Column:
        result = hashes
        for i in range(1, window):
            result = F.zip_with(result, F.slice(hashes, i + 1, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))
        return F.slice(result, 1, F.greatest(F.size(hashes) - window + 1, F.lit(0)))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = lambda other, x: F.coalesce(other["h"] == x["h"], F.lit(False))
        repeats = _let(ordered, lambda s: F.filter(s, lambda x, j: equal(F.get(s, j - 1), x) | equal(F.get(s, j + 1), x)))
        starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        total = F.aggregate(starts, zero, lambda acc, i: F.struct((acc["n"] + i + window - F.greatest(i, acc["end"])).alias("n"), (i + window).alias("end")))
        return total["n"]

    windows = _let(F.transform(words, lambda w: F.xxhash64(w)), chained)
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def measure_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds the long columns of ``MEASURES``; null texts count as empty.

    Words and their characters, symbols, lines with a word, such lines equal to
    an earlier one, and words in repeated windows of five.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measured = _let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda w: F.struct(F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words")),
    )
    by_line = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    kept = without(docs, [*MEASURES, "_words", "_lines"])
    found = kept.withColumns({"_words": measured, "_lines": by_line, "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long")})
    parts = {m: F.col(f"_{'lines' if 'lines' in m else 'words'}.{m}").cast("long") for m in MEASURES if m != "n_symbols"}
    return found.withColumns(parts).drop("_words", "_lines")


def judge_hosts(docs: DataFrame, host_column: str = "source", text_column: str = "text", limit: float = 0.5) -> DataFrame:
    """Adds the measures, ``base_failed``, ``failed``, ``host_rate`` and ``kept``; drops the text.

    ``base_failed``: under 10 words, or over 20 % of the words in repeated
    windows. ``failed``: that, or more than one symbol in ten word characters,
    or over 30 % repeated lines. ``host_rate`` is the host's shrunken rate of
    failed documents; above ``limit`` none of its documents are kept. Documents
    without a host are judged together. Columns called like the new ones are
    replaced; an empty table gives an empty result.
    """
    docs = without(docs, ["base_failed", "failed", "host_rate", "kept", "_host"])
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    more = (10 * F.col("n_symbols") > F.col("word_chars")) | (100 * F.col("n_dup_lines") > 30 * F.col("n_lines"))
    judged = measure_texts(docs, text_column).drop(text_column).withColumn("base_failed", base).withColumn("failed", F.col("base_failed") | more)
    judged = stored(judged.withColumn("_host", F.coalesce(F.col(host_column).cast("string"), F.lit(""))), "text-measures")
    hosts = judged.groupBy("_host").agg(F.count("*").alias("_n"), F.count_if("failed").alias("_failed"))

    # The prior by moments: the spread of the hosts' rates beyond that of chance.
    rate = F.col("_failed") / F.col("_n")
    n, mean, spread, chance = hosts.agg(F.count("*"), F.sum("_failed") / F.sum("_n"), F.var_pop(rate), F.avg(1 / F.col("_n"))).first() if not judged.isEmpty() else (0, 0.0, 0.0, 0.0)
    between = max(spread - mean * (1 - mean) * chance, 1e-6)
    weight = max(mean * (1 - mean) / between - 1, 1.0) if n else 1.0
    rates = hosts.select("_host", ((F.col("_failed") + mean * weight) / (F.col("_n") + weight)).alias("host_rate"))
    return judged.join(rates, "_host").drop("_host").withColumn("kept", ~F.col("failed") & (F.col("host_rate") <= limit))
