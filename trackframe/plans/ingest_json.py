"""Jobs over landed JSON track files: merge, flatten, export, upsert, augment."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe.functions import text_to_double
from trackframe.operators import augment as U
from trackframe.operators import trends
from trackframe.operators.analytics import artist_genre_popularity, top_artists_per_genre
from trackframe.operators.catalog import apply_records, current_catalog
from trackframe.operators.cleaning import clean_tracks
from trackframe.schema import TRACK_COLUMNS
from trackframe.sources import json_files as J
from trackframe.sources.json_arrays import write_json_arrays
from trackframe.sources.sinks import read_bulk_documents, read_json, write_csv, write_json, write_search_index
from trackframe.sources.storage import job_folder, stored_table
from trackframe.sources.tables import read_table

log = logging.getLogger(__name__)

MERGED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("record_json", T.StringType()),
    ]
)


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_files")


def report_malformed(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Write the names of malformed ``*json`` files to ``folder`` and log them."""
    bad = J.malformed_files(J.with_parsed(J.json_named(files)))
    bad.write.mode("append").json(folder)
    names = [r.file_name for r in spark.read.schema("file_name string").json(folder).limit(100).collect()]
    if names:
        log.warning("malformed JSON files skipped (first %d shown): %s", len(names), names)
    return bad


def merge_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of the ``*json`` files minus non-track objects (those with a
    ``name`` key), written as JSON; malformed files are reported and skipped."""
    files = landed_files(spark, data_dir)
    out = job_folder(spark, "merge_json_files")
    report_malformed(spark, files, f"{out}/malformed")
    merged = J.merged_records(files).select("file_name", "position", F.to_json("record").alias("record_json"))
    write_json(merged, f"{out}/records")
    return read_json(spark, f"{out}/records", MERGED_SCHEMA)


def compact_landed_folders(spark: SparkSession, landing: str, out: str, file_bytes: int = 128 << 20) -> DataFrame:
    """Merges the small ``*json`` files of every folder below ``landing``.

    All records are kept, as JSON array files of about ``file_bytes`` in folders of
    the same names below ``out/records``; the names of malformed files go to
    ``out/malformed``. Returns the records read back: folder, track_id (null where
    there is none) and record_json. Compacting the result again changes nothing
    but the files' sizes.
    """
    files = J.read_landed_files(spark, landing)
    report_malformed(spark, files, f"{out}/malformed")
    write_json_arrays(_foldered(files), f"{out}/records", "folder", "record_json", file_bytes)
    return _foldered(J.read_landed_files(spark, f"{out}/records"))


def _foldered(files: DataFrame) -> DataFrame:
    """The records of all valid files with the folder that each file is in."""
    records = J.file_records(J.with_parsed(files))
    return records.select(
        F.regexp_extract("file_name", "^(.*)/", 1).alias("folder"),
        F.try_variant_get("record", J.path_expr(["Track ID"]), "string").alias("track_id"),
        F.to_json("record").alias("record_json"),
    )


READ_ARRAY_COLUMNS = {
    "track_id": ("Track ID", "string"),
    "track_name": ("Track Name", "string"),
    "popularity": ("Popularity", "double"),
    "artists": ("Artists", "array<string>"),
}


def read_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per object element of valid ``.json`` files, read with a
    declared schema; name-keyed records are kept."""
    files = J.json_named(landed_files(spark, data_dir), ".json")
    recs = J.file_records(J.with_parsed(files))
    recs = recs.filter(J.object_of("record").isNotNull())
    cols = [
        (text_to_double(value) if typ == "double" else value).alias(name)
        for name, (key, typ) in READ_ARRAY_COLUMNS.items()
        for value in [F.try_variant_get("record", J.path_expr([key]), "string" if typ == "double" else typ)]
    ]
    return recs.select("file_name", *cols)


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf key path of the merged records with the records holding it."""
    return J.flatten_paths(J.merged_records(landed_files(spark, data_dir)))


def drop_records_with_key(spark: SparkSession, data_dir: str, key: str = "name") -> DataFrame:
    """Per valid ``*json`` file: records kept and dropped for holding ``key``.
    Counted inside each file's record array, so nothing is shuffled."""
    parsed = J.with_parsed(J.json_named(landed_files(spark, data_dir))).filter(~F.col("malformed"))
    recs = J.records_of("doc")
    dropped = F.size(F.filter(recs, lambda r: J.has_key(r, key)))
    return parsed.select(
        "file_name",
        (F.size(recs) - dropped).cast("bigint").alias("kept"),
        dropped.cast("bigint").alias("dropped"),
    )


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged records as a table, so that every file is parsed once."""
    return stored_table(J.merged_records(landed_files(spark, data_dir)), "merged_records")


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged records as typed track columns, with ``file_name`` and ``position``."""
    return J.track_rows(stored_records(spark, data_dir))


EXPORT_COLUMNS = [
    "track_id", "track_name", "album_name", "artists", "genres",
    "available_markets", "explicit", "popularity", "energy", "tempo",
]


def json_to_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the merged records to the tracks columns and write them as CSV
    with a header; returns the flat rows."""
    recs = stored_records(spark, data_dir)
    flat = J.flatten_records(recs, [r["keys"] for r in J.leaf_paths(recs).distinct().collect()])
    ordered = TRACK_COLUMNS + [c for c in flat.columns if c not in TRACK_COLUMNS and c not in ("file_name", "position")]
    out = job_folder(spark, "json_to_csv_export")
    flat = flat.select("file_name", "position", *ordered)
    flat.write.parquet(f"{out}/flat")
    back = spark.read.parquet(f"{out}/flat")
    write_csv(back.select(*ordered), f"{out}/csv")
    return back.select(*EXPORT_COLUMNS)


def popularity_exports(files: DataFrame) -> DataFrame:
    """Track id and popularity of every merged record, with its file's times."""
    return J.merged_records(files, keep=("exported_at", "landed_at")).select(
        "file_name",
        "position",
        "exported_at",
        "landed_at",
        F.try_variant_get("record", J.path_expr(["Track ID"]), "string").alias("track_id"),
        J.number_at("record", J.path_expr(["Popularity"])).alias("popularity"),
    )


def track_popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged popularity for each track, from its repeated exports.

    Of several records of one export time the one that wins in the catalogue
    counts: the latest to land, then the greatest file name and position.
    """
    exports = popularity_exports(landed_files(spark, data_dir)).filter("track_id != ''")
    newest = F.max_by("popularity", F.struct("landed_at", "file_name", "position")).alias("popularity")
    exports = exports.groupBy("track_id", "exported_at").agg(newest)
    in_time = Window.partitionBy("track_id").orderBy("exported_at")
    before = F.lag(F.struct("popularity")).over(in_time)
    changed = before.isNull() | ~before["popularity"].eqNullSafe(F.col("popularity"))
    periods = (
        exports.withColumn("_changed", changed.cast("long"))
        .withColumn("_period", F.sum("_changed").over(in_time))
        .groupBy("track_id", "_period")
        .agg(F.min("exported_at").alias("valid_from"), F.first("popularity").alias("popularity"), F.count(F.lit(1)).alias("exports"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("track_id").orderBy("_period"))
    return periods.select("track_id", "valid_from", following.alias("valid_to"), "popularity", "exports")


def genre_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's mean popularity and size at every month's end, from the exports until then."""
    return trends.genre_popularity_trend(trends.exported_tracks(landed_files(spark, data_dir)))


def publish_ranking_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files to the published ranking of each genre's three best artists.

    The run's folder holds the report of malformed files, the flat tracks as CSV,
    the cleaned table and the bulk files of the search index.
    """
    out = job_folder(spark, "publish_ranking")
    report_malformed(spark, landed_files(spark, data_dir), f"{out}/malformed")
    flat = stored_table(typed_records(spark, data_dir).select(*TRACK_COLUMNS), "flat_tracks")
    write_csv(flat, f"{out}/csv")
    clean_tracks(flat).write.parquet(f"{out}/cleaned")
    ranked = top_artists_per_genre(artist_genre_popularity(spark.read.parquet(f"{out}/cleaned")), 3)
    write_search_index(ranked, "top_artists", path=f"{out}/index")
    return read_bulk_documents(spark, f"{out}/index", ranked.schema)


def upsert_track_catalog(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Apply the landed files to a catalogue table in ``batches`` batches of
    arrival order; returns the catalogue, newest export winning per id."""
    files = landed_files(spark, data_dir)
    recs = popularity_exports(files)
    root = job_folder(spark, "track_catalog")
    bounds = files.select(
        F.percentile_approx(F.col("landed_at").cast("double"), [i / batches for i in range(1, batches)]).alias("b")
    ).first()["b"] if batches > 1 else []
    lo = None
    for b in list(bounds) + [None]:
        t = F.col("landed_at").cast("double")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        if b is not None:
            cond = cond & (t <= F.lit(b))
        apply_records(spark, root, recs.filter(cond))
        lo = b
    return current_catalog(spark, root)


def _grow(spark: SparkSession, data_dir: str, job: str, make) -> DataFrame:
    typed = typed_records(spark, data_dir)
    grown = make(typed.select("file_name", "position", *TRACK_COLUMNS))
    grown = grown.select(*TRACK_COLUMNS, "variant", "source_id")
    out = job_folder(spark, job)
    grown.write.parquet(f"{out}/table")
    back = spark.read.parquet(f"{out}/table")
    write_json(back, f"{out}/json")
    write_csv(back, f"{out}/csv")
    return back


def augment_tracks(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Originals plus a Remix copy of each record and a Lofi copy of each
    non-remix; written as JSON and CSV. Keys are (file, position), so the
    result does not depend on partitioning."""
    back = _grow(spark, data_dir, "augment_tracks",
                 lambda df: U.augment_tracks(df, seed, key_cols=["file_name", "position"]))
    return back.select("track_id", "track_name", "variant", "popularity", "energy", "tempo")


def double_tracks(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each record plus one unclamped Remix copy: exactly 2N rows."""
    back = _grow(spark, data_dir, "double_tracks",
                 lambda df: U.double_tracks(df, seed, key_cols=["file_name", "position"]))
    return back.select("track_id", "track_name", "variant", "popularity")
