"""Raw JSON track files: validation, records, key tests and flattening.

A landed file is one row (name, content, timestamps); a folder of files reads
into the same shape with :func:`read_landed_files`. Parsing uses Spark's
VARIANT type, so records keep their keys and values without a fixed schema
and nothing leaves the JVM. A file is valid when its whole content is exactly
one JSON value; an array yields one record per element, an object one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.functions import text_to_double
from trackframe.functions._util import as_col
from trackframe.schema import HEADER_TO_COLUMN, TRACK_COLUMNS, column_for_header
from trackframe.sources.storage import absolute_path, stored_table


def read_landed_files(spark: SparkSession, folder: str, glob: str = "*json") -> DataFrame:
    """The files at and below ``folder`` whose names match ``glob``: ``file_name``,
    the path from ``folder`` on, and ``content``, the whole text."""
    address = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    path = F.regexp_replace(F.url_decode(address), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return (
        spark.read.text(folder, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=True)
        .select(F.substring(path, F.lit(len(absolute_path(spark, folder)) + 2), F.length(path)).alias("file_name"), F.col("value").alias("content"))
    )


def json_named(files: DataFrame, suffix: str = "json", col: str = "file_name") -> DataFrame:
    """Files whose name ends in ``suffix`` (case-sensitive)."""
    return files.filter(F.col(col).endswith(suffix))


def parsed_value(content: Column | str) -> Column:
    """The content as one VARIANT, or null unless it is exactly one JSON value.

    Spark's parser stops after the first value, so the content is parsed as the
    only element of an array and as the only value of an object: whatever
    follows a first value breaks one of them or adds to it.
    """
    content = as_col(content)
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), content, F.lit("]"))), "$", "array<variant>")
    keyed = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), content, F.lit("}"))), "$", "map<string,variant>")
    return F.when((F.size(items) == 1) & (F.size(keyed) == 1), items[0])


def with_parsed(files: DataFrame, content: str = "content") -> DataFrame:
    """Adds ``doc`` (the parsed value) and ``malformed``."""
    return files.withColumn("doc", parsed_value(content)).withColumn("malformed", F.col("doc").isNull())


def parsed_files(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The ``*json`` files parsed once, for several reports on them: file_name, the
    ``keep`` columns, ``doc`` and ``malformed``."""
    return stored_table(with_parsed(json_named(files)).select("file_name", *keep, "doc", "malformed"), "parsed_files")


def records_of(doc: Column | str) -> Column:
    """The records of a parsed file: array elements, or the value itself."""
    doc = as_col(doc)
    arr = F.try_variant_get(doc, "$", "array<variant>")
    return F.when(arr.isNotNull(), arr).when(doc.isNotNull(), F.array(doc))


def object_of(record: Column | str) -> Column:
    """The record as ``map<string, variant>``; null for non-objects."""
    return F.try_variant_get(as_col(record), "$", "map<string,variant>")


def has_key(record: Column | str, key: str) -> Column:
    """True when the record is an object with that top-level key, whatever its
    value, JSON null included."""
    return F.coalesce(F.map_contains_key(object_of(record), F.lit(key)), F.lit(False))


def file_records(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per record of the valid files: file_name, position (0-based),
    record (VARIANT) and the ``keep`` columns of the file."""
    return parsed.filter(~F.col("malformed")).select(
        "file_name", *keep, F.posexplode(records_of("doc")).alias("position", "record")
    ).withColumn("position", F.col("position").cast("bigint"))


def malformed_files(parsed: DataFrame) -> DataFrame:
    """Names of the files that failed to parse, for reporting."""
    return parsed.filter(F.col("malformed")).select("file_name")


def merged_records(files: DataFrame, keep: Sequence[str] = (), drop_key: str = "name") -> DataFrame:
    """Records of all ``*json`` files, minus those holding ``drop_key``.

    ``files`` may also be what :func:`parsed_files` has made of them.
    """
    parsed = files if "doc" in files.columns else with_parsed(json_named(files))
    recs = file_records(parsed, keep)
    return recs.filter(~has_key("record", drop_key))


def path_expr(path: Sequence[str]) -> str:
    """A variant path for nested keys, quoting each key."""
    return "$" + "".join("['" + k.replace("\\", "\\\\").replace("'", "\\'") + "']" for k in path)


def number_at(record: Column | str, path: str) -> Column:
    """The number, or the finite decimal number spelt by the text, at ``path``;
    null for anything else, true and false included."""
    return text_to_double(F.try_variant_get(as_col(record), path, "string"))


def leaf_paths(records: DataFrame, record: str = "record") -> DataFrame:
    """One row per (record, leaf): ``keys``, the nested object keys that lead to
    it. Arrays are leaves, and an object-valued key is not a leaf.

    Unnests one level of objects per step; the number of steps is the nesting
    depth of the data, checked with one cheap emptiness test per level.
    """
    level = records.select(F.explode(object_of(record)).alias("_k", "value")).select(F.array("_k").alias("keys"), "value")
    leaves = None
    while True:
        obj = object_of("value")
        leaf = level.filter(obj.isNull()).select("keys")
        leaves = leaf if leaves is None else leaves.unionByName(leaf)
        deeper = level.filter(obj.isNotNull())
        if deeper.isEmpty():
            return leaves
        level = deeper.select("keys", F.explode(object_of("value")).alias("_k", "value")).select(
            F.concat("keys", F.array("_k")).alias("keys"), "value"
        )


def flatten_paths(records: DataFrame, record: str = "record") -> DataFrame:
    """Distinct leaf paths, keys joined with ``.``, with the number of records holding each."""
    return leaf_paths(records, record).groupBy(F.concat_ws(".", "keys").alias("path")).agg(F.count(F.lit(1)).alias("records"))


def track_header_paths(paths: DataFrame) -> DataFrame:
    """The ``keys`` that spell a header of the track table, such as ``Album.Name``."""
    letters = F.regexp_replace(F.lower(F.concat_ws("", "keys")), r"[^\p{L}\p{N}]", "")
    return paths.filter(letters.isin(*HEADER_TO_COLUMN))


def track_rows(records: DataFrame) -> DataFrame:
    """The typed track columns of every record, with its other columns.

    ``records`` is read twice, so it should be a stored table. Only the
    spellings of known headers come to the driver, whatever keys the data hold.
    """
    paths = [r["keys"] for r in track_header_paths(leaf_paths(records)).distinct().collect()]
    return flatten_records(records, paths)


def python_list_text(arr: Column | str) -> Column:
    """An array of strings as Python list text, e.g. ``['A', "Rock N' Owls"]``:
    single quotes, or double quotes for items holding an apostrophe and no
    double quote; backslashes (and quotes where needed) escaped."""
    def item(x: Column) -> Column:
        esc = F.replace(x, F.lit("\\"), F.lit("\\\\"))
        dq = x.contains("'") & ~x.contains('"')
        return F.when(dq, F.concat(F.lit('"'), esc, F.lit('"'))).otherwise(
            F.concat(F.lit("'"), F.replace(esc, F.lit("'"), F.lit("\\'")), F.lit("'"))
        )

    a = as_col(arr)
    return F.when(a.isNotNull(), F.concat(F.lit("["), F.array_join(F.transform(a, item), ", "), F.lit("]")))


# Track columns read as numbers from the JSON records.
_DOUBLE_COLUMNS = {
    "popularity", "acousticness", "energy", "instrumentalness", "liveness",
    "loudness", "speechiness", "tempo", "valence",
}
_INT_COLUMNS = {"track_number", "mode", "time_signature"}
_LIST_COLUMNS = {"artists", "genres", "available_markets"}


def _leaf_value(record: Column, keys: Sequence[str], column: str) -> Column:
    p = path_expr(keys)
    if column in _DOUBLE_COLUMNS:
        return number_at(record, p)
    if column in _INT_COLUMNS:
        return number_at(record, p).try_cast("int")
    if column in _LIST_COLUMNS:
        return F.coalesce(
            python_list_text(F.try_variant_get(record, p, "array<string>")),
            F.try_variant_get(record, p, "string"),
        )
    if column == "explicit":
        b = F.try_variant_get(record, p, "boolean")
        return F.coalesce(
            F.when(b.isNotNull(), F.when(b, "True").otherwise("False")),
            F.try_variant_get(record, p, "string"),
        )
    return F.try_variant_get(record, p, "string")


def flatten_records(records: DataFrame, paths: Sequence[Sequence[str]], record: str = "record") -> DataFrame:
    """One flat column per leaf path: known track headers (spaced, compact or
    nested such as ``Album.Name``) become the snake_case track columns with
    their types; other paths stay as text columns named by the path. One named
    like a column of ``records`` gets ``record_`` before its name."""
    rec = F.col(record)
    keep = [c for c in records.columns if c != record]
    cols: dict[str, Column] = {}
    taken = {c.lower() for c in keep}
    for path in sorted(map(tuple, paths)):
        name = column_for_header(".".join(path))
        name = f"record_{name}" if name.lower() in taken else name
        value = _leaf_value(rec, path, name)
        cols[name] = F.coalesce(cols[name], value) if name in cols else value
    for c in TRACK_COLUMNS:
        if c not in cols:
            cols[c] = _leaf_value(rec, ["__absent__"], c)
    return records.select(*keep, *[v.alias(k) for k, v in cols.items()])
