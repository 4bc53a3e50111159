"""Feature preparation: category indexing, feature arrays and scalers.

Features are ``array<double>`` columns. Statistics (deviations, minima,
maxima) are one aggregation each, applied as scalar subqueries, and the
per-component arithmetic is unrolled for the fixed dimension so it stays in
generated code. Vectors for MLlib are converted at the model boundary only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe.functions import clean_double
from trackframe.sources.storage import job_folder

AUDIO6 = ["acousticness", "energy", "liveness", "loudness", "tempo", "explicit_index"]
LINEAR11 = [
    "artists_index", "genres_index", "acousticness", "energy", "instrumentalness",
    "liveness", "loudness", "mode", "speechiness", "tempo", "valence",
]
BOOST12 = LINEAR11[:-1] + ["time_signature", "valence"]



def frequency_dictionary(df: DataFrame, col: str) -> DataFrame:
    """Labels of ``col`` (non-null) ranked by frequency descending, ties by
    label ascending: ``label``, ``index`` (double from 0.0).

    The ranking is a distributed global sort followed by ``zipWithIndex``,
    so no single task or the driver ever holds all labels.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    ordered = counts.orderBy(F.desc("n"), F.asc("label")).select("label")
    # Row ids count up within each sorted partition; offsets make them gapless.
    path = job_folder(df.sparkSession, "frequency-dictionary")
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    index = F.col("_before") + F.col("_row") - F.shiftleft("_part", 33)
    return rows.join(offsets, "_part").select("label", index.cast("double").alias("index"))


def apply_dictionary(df: DataFrame, col: str, dictionary: DataFrame, out: str,
                     unseen: Column | None = None) -> DataFrame:
    """Add ``out`` = the label's index; unmatched or null labels get ``unseen``
    (null when not given)."""
    d = dictionary.select(F.col("label").alias(f"_{out}_label"), F.col("index").alias(f"_{out}_index"))
    joined = df.join(d, F.col(col) == F.col(f"_{out}_label"), "left")
    value = F.col(f"_{out}_index") if unseen is None else F.coalesce(F.col(f"_{out}_index"), unseen)
    return joined.withColumn(out, value).drop(f"_{out}_label", f"_{out}_index")


def index_category(df: DataFrame, col: str = "explicit", out: str | None = None) -> DataFrame:
    """Index labels by frequency (ties by label) with MLlib's StringIndexer;
    a null or unseen label is an error. Meant for low-cardinality labels."""
    from pyspark.ml.feature import StringIndexer

    out = out or f"{col}_index"
    model = StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="error").fit(df)
    return model.transform(df)


def index_category_keep(train: DataFrame, df: DataFrame, cols: Sequence[str] = ("artists", "genres")) -> DataFrame:
    """Index whole texts by frequency on ``train``; null or unseen texts get
    the number of fitted labels. Scales to any number of distinct texts."""
    out = df
    for c in cols:
        dictionary = frequency_dictionary(train, c)
        size = dictionary.select(F.count(F.lit(1)).cast("double")).scalar()
        out = apply_dictionary(out, c, dictionary, f"{c}_index", unseen=size)
    return out


def index_category_folds(df: DataFrame, fold: str, folds: int, cols: Sequence[str] = ("artists", "genres")) -> DataFrame:
    """``<col>_index`` = an array with the indices of :func:`index_category_keep` for each
    fold held out in turn, fitted on the rows of the others. Each text is looked up once."""
    out = df
    for c in cols:
        fitted = [frequency_dictionary(df.filter(F.col(fold) != f), c).withColumn("_fold", F.lit(f)) for f in range(folds)]
        sizes = [d.count() for d in fitted]
        every = reduce(DataFrame.unionByName, fitted).groupBy("label")
        known = [F.coalesce(F.max(F.when(F.col("_fold") == f, F.col("index"))), F.lit(float(n))) for f, n in enumerate(sizes)]
        out = apply_dictionary(out, c, every.agg(F.array(*known).alias("index")), f"{c}_index", unseen=F.array(*(F.lit(float(n)) for n in sizes)))
    return out


def complete(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        v = clean_double(c)
        cond = cond & v.isNotNull()
    return cond


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """``out`` = the listed columns as ``array<double>``; rows with a null or
    NaN among them are skipped."""
    return df.filter(complete(cols)).withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


def _with_stats(df: DataFrame, stats: dict[str, Column], out: str, value: Column) -> DataFrame:
    """Attach each statistic (a one-row scalar subquery) as a column, compute
    ``out`` from those columns, and drop them. Every component then reads the
    same attached column, so each statistic is computed once per job however
    many components refer to it."""
    return df.withColumns(stats).withColumn(out, value).drop(*stats)


def _component_stats(df: DataFrame, col: str, dim: int, fn) -> Column:
    return df.select(F.array(*[fn(F.col(col)[i]) for i in range(dim)])).scalar()


def scale_unit_variance(df: DataFrame, col: str, dim: int, out: str = "scaled",
                        fit_on: DataFrame | None = None) -> DataFrame:
    """Divide each component by its sample deviation over ``fit_on`` (default
    ``df``); a zero or undefined deviation gives 0.0. No centring."""
    std = F.col("_std")
    comps = []
    for i in range(dim):
        s = std[i]
        comps.append(F.when(s.isNull() | (s == 0.0), F.lit(0.0)).otherwise(F.col(col)[i] / s))
    stats = {"_std": _component_stats(fit_on if fit_on is not None else df, col, dim, F.stddev_samp)}
    return _with_stats(df, stats, out, F.array(*comps))


def scale_zscore(df: DataFrame, col: str, dim: int, out: str = "scaled",
                 fit_on: DataFrame | None = None) -> DataFrame:
    """(x - mean) / sample deviation per component, fitted on ``fit_on``
    (default ``df``); zero deviation gives 0.0."""
    src = fit_on if fit_on is not None else df
    stats = src.select(
        F.array(*[F.avg(F.col(col)[i]) for i in range(dim)]).alias("m"),
        F.array(*[F.stddev_samp(F.col(col)[i]) for i in range(dim)]).alias("s"),
    )
    mean, std = F.col("_mean"), F.col("_std")
    comps = []
    for i in range(dim):
        s = std[i]
        comps.append(F.when(s.isNull() | (s == 0.0), F.lit(0.0)).otherwise((F.col(col)[i] - mean[i]) / s))
    attached = {"_mean": stats.select("m").scalar(), "_std": stats.select("s").scalar()}
    return _with_stats(df, attached, out, F.array(*comps))


def scale_min_max(df: DataFrame, col: str, dim: int, out: str = "scaled") -> DataFrame:
    """(x - min) / (max - min) per component; a constant component gives 0.5."""
    stats = df.select(
        F.array(*[F.min(F.col(col)[i]) for i in range(dim)]).alias("lo"),
        F.array(*[F.max(F.col(col)[i]) for i in range(dim)]).alias("hi"),
    )
    lo, hi = F.col("_lo"), F.col("_hi")
    comps = []
    for i in range(dim):
        span = hi[i] - lo[i]
        comps.append(F.when(span == 0.0, F.lit(0.5)).otherwise((F.col(col)[i] - lo[i]) / span))
    attached = {"_lo": stats.select("lo").scalar(), "_hi": stats.select("hi").scalar()}
    return _with_stats(df, attached, out, F.array(*comps))


def normalize_l2(df: DataFrame, col: str, dim: int, out: str = "unit") -> DataFrame:
    """Each vector divided by its Euclidean length; a zero vector stays zero."""
    norm = F.sqrt(sum((F.col(col)[i] * F.col(col)[i] for i in range(1, dim)), F.col(col)[0] * F.col(col)[0]))
    comps = [F.when(norm == 0.0, F.lit(0.0)).otherwise(F.col(col)[i] / norm) for i in range(dim)]
    return df.withColumn(out, F.array(*comps))


def train_test_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                     names: Sequence[str] = ("train", "test"), out: str = "split") -> DataFrame:
    """Label every row with its part. The draw is a hash of the seed and the
    row's whole content, so repeats land together and partitioning is
    irrelevant."""
    from trackframe.functions import row_uniform

    total = float(sum(weights))
    u = row_uniform(df.columns, seed)
    edges = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    label = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names))):
        label = F.when(u < edge, F.lit(name)).otherwise(label)
    return df.withColumn(out, label)


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42, cap: int | None = 1000) -> DataFrame:
    """Bernoulli sample by a content hash (repeats kept or dropped together),
    then the ``cap`` rows with the smallest hashes. Partitions keep that many
    each, and the result is the same however the rows are spread."""
    from trackframe.functions import row_uniform

    drawn = row_uniform(df.columns, seed + 7919)
    kept = df.filter(drawn < fraction)
    return kept.orderBy(drawn).limit(cap) if cap is not None else kept


def assign_user_bucket(df: DataFrame, buckets: int = 10, seed: int = 42, key: str = "track_id") -> DataFrame:
    """A synthetic user bucket 0..buckets-1 from a hash of the id and seed."""
    return df.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).cast("int"))


def vector_to_columns(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    return df.withColumns({n: F.col(col)[i] for i, n in enumerate(names)})


