"""Jobs over the track table: cleaning, profiles, rankings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe.operators import analytics as A
from trackframe.operators import cleaning as C
from trackframe.plans.sqlparts import ARTIST_GENRE_CTE, CLEAN_TRACKS_CTE, GENRE_ITEMS_CTE, parse_list_sql
from trackframe.sources.sinks import read_bulk_documents, write_search_index
from trackframe.sources.storage import job_folder
from trackframe.sources.tables import read_countries, read_tracks

CLEAN_COLUMNS = [
    "track_id",
    "track_name",
    "artists",
    "genres",
    "popularity",
    "popularity_level",
    "energy",
    "acousticness",
    "valence",
]

TOP_ARTIST_SCHEMA = T.StructType(
    [
        T.StructField("genre", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("average_popularity", T.DoubleType()),
        T.StructField("track_count", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

# Artist whose genre report is the default of artist_top_genres.
DEFAULT_ARTIST = "Kessa Vorlaine"


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_tracks(read_tracks(spark, data_dir))


# ---------------------------------------------------------------- cleaning


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the track table and write it as Parquet; returns the written table."""
    out = job_folder(spark, "clean_tracks")
    cleaned(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out).select(*CLEAN_COLUMNS)


CLEAN_TRACKS_SQL = f"WITH {CLEAN_TRACKS_CTE} SELECT {', '.join(CLEAN_COLUMNS)} FROM clean"


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.column_mean(read_tracks(spark, data_dir), "popularity")


COLUMN_MEAN_SQL = """
SELECT avg(popularity) FILTER (WHERE NOT isnan(popularity)) AS mean_popularity,
       count(popularity) FILTER (WHERE NOT isnan(popularity)) AS n
FROM tracks"""


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.impute_mean(read_tracks(spark, data_dir)).select("track_id", "popularity")


IMPUTE_MEAN_SQL = """
SELECT track_id,
       coalesce(CASE WHEN NOT isnan(popularity) THEN popularity END,
                (SELECT avg(popularity) FILTER (WHERE NOT isnan(popularity)) FROM tracks)) AS popularity
FROM tracks"""


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_tracks(spark, data_dir).transform(C.round_popularity).transform(C.filter_range)
    return df.select("track_id", F.col("popularity").cast("int").alias("popularity"))


FILTER_RANGE_SQL = """
SELECT track_id, CAST(round(popularity) AS INTEGER) AS popularity FROM tracks
WHERE NOT isnan(popularity) AND round(popularity) BETWEEN 0 AND 100"""


def filter_unit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.filter_unit_features(read_tracks(spark, data_dir))
    return df.select("track_id", "energy", "acousticness", "valence")


FILTER_UNIT_FEATURES_SQL = """
SELECT track_id, energy, acousticness, valence FROM tracks
WHERE NOT isnan(energy) AND energy BETWEEN 0 AND 1
  AND NOT isnan(acousticness) AND acousticness BETWEEN 0 AND 1
  AND NOT isnan(valence) AND valence BETWEEN 0 AND 1"""


def popularity_level(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_tracks(spark, data_dir).transform(C.impute_mean).transform(C.round_popularity).transform(C.popularity_level)
    df = df.withColumn("popularity", F.col("popularity").try_cast("int"))
    return df.select("track_id", "popularity", "popularity_level")


POPULARITY_LEVEL_SQL = """
WITH r AS (
  SELECT track_id, round(coalesce(CASE WHEN NOT isnan(popularity) THEN popularity END,
      (SELECT avg(popularity) FILTER (WHERE NOT isnan(popularity)) FROM tracks))) AS p FROM tracks)
SELECT track_id, CAST(p AS INTEGER) AS popularity,
       CASE WHEN p >= 80 THEN 'High' WHEN p >= 50 THEN 'Medium' ELSE 'Low' END AS popularity_level
FROM r"""


def hit_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hit_tracks(cleaned(spark, data_dir)).select("track_id", "track_name", "artists", "popularity")


HIT_TRACKS_SQL = f"WITH {CLEAN_TRACKS_CTE} SELECT track_id, track_name, artists, popularity FROM clean WHERE popularity > 80"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_incomplete(read_tracks(spark, data_dir)).select("track_id", "album_name", "tempo", "liveness")


def _all_present_sql() -> str:
    from trackframe.schema import DOUBLE_COLUMNS, TRACK_COLUMNS

    conds = [f"{c} IS NOT NULL" for c in TRACK_COLUMNS] + [f"NOT isnan({c})" for c in DOUBLE_COLUMNS]
    return " AND ".join(conds)


DROP_INCOMPLETE_SQL = f"SELECT track_id, album_name, tempo, liveness FROM tracks WHERE {_all_present_sql()}"


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_missing(read_tracks(spark, data_dir)).select("track_id", "explicit", "popularity", "tempo")


RECOMMENDER_PRESENT_SQL = " AND ".join(
    [f"{c} IS NOT NULL AND NOT isnan({c})" for c in ("acousticness", "energy", "liveness", "loudness", "tempo", "popularity")]
    + ["explicit IS NOT NULL"]
)
DROP_MISSING_SQL = f"SELECT track_id, explicit, popularity, tempo FROM tracks WHERE {RECOMMENDER_PRESENT_SQL}"


def filter_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_non_blank(read_countries(spark, data_dir)).select("country_code", "latitude", "longitude")


FILTER_NON_BLANK_SQL = """
SELECT country_code, latitude, longitude FROM countries
WHERE latitude IS NOT NULL AND latitude <> '' AND longitude IS NOT NULL AND longitude <> ''"""


def filter_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_tracks(spark, data_dir).select("track_id", A.parse_list_text("genres").alias("genres"))
    return C.filter_non_empty(df, "genres")


FILTER_NON_EMPTY_SQL = f"""
SELECT track_id, g AS genres FROM (SELECT track_id, {parse_list_sql('genres')} AS g FROM tracks)
WHERE len(g) > 0"""


def lookup_track(spark: SparkSession, data_dir: str, track_id: str | None = None) -> DataFrame:
    """One record by id; by default the smallest id of the table."""
    df = read_tracks(spark, data_dir)
    if track_id is None:
        wanted = df.select(F.min("track_id")).scalar()
        return df.filter(F.col("track_id") == wanted).limit(1).select("track_id", "track_name", "popularity")
    return C.lookup_track(df, track_id).select("track_id", "track_name", "popularity")


def dedupe_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedupe_tracks(read_tracks(spark, data_dir)).select("track_id", "track_name", "popularity", "copies")


DEDUPE_TRACKS_SQL = """
SELECT track_id, track_name, popularity, copies FROM (
  SELECT track_id, track_name, popularity,
         count(*) OVER (PARTITION BY track_id) AS copies,
         row_number() OVER (PARTITION BY track_id ORDER BY
             CASE WHEN popularity IS NULL OR isnan(popularity) THEN 1 ELSE 0 END,
             CASE WHEN isnan(popularity) THEN NULL ELSE popularity END DESC NULLS LAST,
             track_name ASC NULLS LAST) AS rn
  FROM tracks)
WHERE rn = 1"""


def parse_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.parse_list_columns(read_tracks(spark, data_dir))


PARSE_LIST_COLUMNS_SQL = f"""
SELECT track_id, {parse_list_sql('artists')} AS artists, {parse_list_sql('genres')} AS genres,
       {parse_list_sql('available_markets')} AS markets
FROM tracks"""


# ---------------------------------------------------------------- profiles


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.describe_columns(cleaned(spark, data_dir))


DESCRIBE_COLUMNS_SQL = f"WITH {CLEAN_TRACKS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM (SELECT CASE WHEN NOT isnan(CAST({m} AS DOUBLE)) THEN CAST({m} AS DOUBLE) END AS v FROM clean)"""
    for m in A.DESCRIBED_MEASURES
)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.missing_counts(read_tracks(spark, data_dir))


def _missing_counts_sql() -> str:
    from trackframe.schema import DOUBLE_COLUMNS, TRACK_COLUMNS

    parts = []
    for c in TRACK_COLUMNS:
        nans = f"count(*) FILTER (WHERE isnan({c}))" if c in DOUBLE_COLUMNS else "0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"CAST({nans} AS BIGINT) AS nans FROM tracks"
        )
    return " UNION ALL ".join(parts)


MISSING_COUNTS_SQL = _missing_counts_sql()


def genre_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.genre_list_counts(cleaned(spark, data_dir))


GENRE_LIST_COUNTS_SQL = f"WITH {CLEAN_TRACKS_CTE} SELECT genres, count(*) AS count FROM clean GROUP BY genres"


def artist_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.artist_list_counts(cleaned(spark, data_dir))


ARTIST_LIST_COUNTS_SQL = f"WITH {CLEAN_TRACKS_CTE} SELECT artists, count(*) AS count FROM clean GROUP BY artists"


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.genre_counts(cleaned(spark, data_dir))


GENRE_COUNTS_SQL = f"WITH {CLEAN_TRACKS_CTE}, {GENRE_ITEMS_CTE} SELECT genre, count(*) AS count FROM genre_items GROUP BY genre"


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.genre_popularity(cleaned(spark, data_dir))


GENRE_POPULARITY_SQL = f"""WITH {CLEAN_TRACKS_CTE}, {GENRE_ITEMS_CTE}
SELECT genre, avg(popularity) AS average_popularity, count(*) AS track_count FROM genre_items GROUP BY genre"""


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.artist_popularity(cleaned(spark, data_dir))


ARTIST_POPULARITY_SQL = f"""WITH {CLEAN_TRACKS_CTE}
SELECT artist, avg(popularity) AS average_popularity
FROM (SELECT unnest({parse_list_sql('artists')}) AS artist, popularity FROM clean) GROUP BY artist"""


def artist_genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.artist_genre_popularity(cleaned(spark, data_dir))


ARTIST_GENRE_POPULARITY_SQL = f"WITH {CLEAN_TRACKS_CTE}, {ARTIST_GENRE_CTE} SELECT * FROM agp"


def genre_artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.genre_artist_popularity(cleaned(spark, data_dir))


GENRE_ARTIST_POPULARITY_SQL = f"""WITH {CLEAN_TRACKS_CTE}, {ARTIST_GENRE_CTE}
SELECT genre, artist, average_popularity, track_count FROM agp
ORDER BY genre, average_popularity DESC, artist"""


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_genres(A.artist_genre_popularity(cleaned(spark, data_dir)))


TOP_GENRES_SQL = f"""WITH {CLEAN_TRACKS_CTE}, {ARTIST_GENRE_CTE}
SELECT genre, avg(average_popularity) AS overall_average_popularity, count(*) AS artist_count
FROM agp GROUP BY genre"""


def popularity_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.popularity_by_bin(cleaned(spark, data_dir), "energy", 10)


POPULARITY_BY_BIN_SQL = f"""WITH {CLEAN_TRACKS_CTE}
SELECT floor(energy * 10) / 10.0 AS energy_bin, avg(popularity) AS avg_popularity, count(*) AS tracks
FROM clean GROUP BY 1"""


def artist_top_genres(spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    return A.artist_top_genres(A.artist_genre_popularity(cleaned(spark, data_dir)), artist, 20)


ARTIST_TOP_GENRES_SQL = f"""WITH {CLEAN_TRACKS_CTE}, {ARTIST_GENRE_CTE}
SELECT genre, average_popularity, track_count FROM agp WHERE artist = '{DEFAULT_ARTIST}'
ORDER BY average_popularity DESC, genre LIMIT 20"""


def most_popular_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = [F.desc("popularity"), F.asc("track_id"), F.asc_nulls_first("track_name")]
    return A.top_k(cleaned(spark, data_dir), keys, 10).select("track_id", "track_name", "popularity")


MOST_POPULAR_TRACKS_SQL = f"""WITH {CLEAN_TRACKS_CTE}
SELECT track_id, track_name, popularity FROM clean
ORDER BY popularity DESC, track_id, track_name NULLS FIRST LIMIT 10"""


def track_at_position(spark: SparkSession, data_dir: str, position: int = 2000) -> DataFrame:
    df = read_tracks(spark, data_dir).select("track_id", "track_name", "popularity")
    return A.row_at(df, position, df.columns)


TRACK_AT_POSITION_SQL = """
SELECT track_id, track_name, popularity FROM tracks
ORDER BY track_id, track_name NULLS FIRST, popularity NULLS FIRST LIMIT 1 OFFSET 2000"""


def scatter_points(spark: SparkSession, data_dir: str, cap: int = 1000) -> DataFrame:
    keys = [F.asc("track_id"), F.asc_nulls_first("track_name"), F.asc("energy"), F.asc("popularity")]
    return A.top_k(cleaned(spark, data_dir), keys, cap).select("track_id", "energy", "popularity")


SCATTER_POINTS_SQL = f"""WITH {CLEAN_TRACKS_CTE}
SELECT track_id, energy, popularity FROM clean
ORDER BY track_id, track_name NULLS FIRST, energy, popularity LIMIT 1000"""


def popularity_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.popularity_level_counts(cleaned(spark, data_dir))


POPULARITY_LEVEL_COUNTS_SQL = f"""WITH {CLEAN_TRACKS_CTE}, {GENRE_ITEMS_CTE}
SELECT genre, popularity_level, count(*) AS tracks FROM genre_items GROUP BY genre, popularity_level"""


def genre_energy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.genre_energy_profile(cleaned(spark, data_dir))


GENRE_ENERGY_PROFILE_SQL = f"""WITH {CLEAN_TRACKS_CTE}, {GENRE_ITEMS_CTE}
SELECT genre,
       avg(energy) FILTER (WHERE NOT isnan(energy)) AS mean_energy,
       avg(valence) FILTER (WHERE NOT isnan(valence)) AS mean_valence,
       avg(tempo) FILTER (WHERE NOT isnan(tempo)) AS mean_tempo,
       count(*) AS tracks
FROM genre_items GROUP BY genre"""


def approx_distinct_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_artists_per_genre(read_tracks(spark, data_dir))


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_popularity_quantiles(cleaned(spark, data_dir))


# ---------------------------------------------------------------- flagship


def top_artists_per_genre(spark: SparkSession, data_dir: str, index: str = "top_artists") -> DataFrame:
    """Three best artists per genre over cleaned tracks, published as
    append-only documents; returns the published documents."""
    ranked = A.top_artists_per_genre(A.artist_genre_popularity(cleaned(spark, data_dir)), 3)
    out = job_folder(spark, "top_artists_per_genre")
    write_search_index(ranked, index, path=out, batch=1000)
    return read_bulk_documents(spark, out, TOP_ARTIST_SCHEMA)


TOP_ARTISTS_PER_GENRE_SQL = f"""WITH {CLEAN_TRACKS_CTE}, {ARTIST_GENRE_CTE}
SELECT genre, artist, average_popularity, track_count, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY average_popularity DESC, artist) AS INTEGER) AS rank
  FROM agp)
WHERE rank <= 3"""


def write_search_index_job(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Publish the top artists per genre ``runs`` times to one offline index
    folder and return every document read back (``runs`` copies of each)."""
    ranked = A.top_artists_per_genre(A.artist_genre_popularity(cleaned(spark, data_dir)), 3)
    out = job_folder(spark, "write_search_index")
    for _ in range(runs):
        write_search_index(ranked, "top_artists", path=out, batch=1000)
    return read_bulk_documents(spark, out, TOP_ARTIST_SCHEMA)


WRITE_JSON_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artists", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("popularity_level", T.StringType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("acousticness", T.DoubleType()),
        T.StructField("valence", T.DoubleType()),
    ]
)


def write_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned tracks as UTF-8 JSON records (nulls kept) and read them back."""
    from trackframe.sources.sinks import read_json, write_json as write_records

    out = job_folder(spark, "write_json")
    write_records(cleaned(spark, data_dir).select(*CLEAN_COLUMNS), out)
    return read_json(spark, out, WRITE_JSON_SCHEMA).select("track_id", "track_name", "artists", "popularity", "energy")


WRITE_JSON_SQL = f"WITH {CLEAN_TRACKS_CTE} SELECT track_id, track_name, artists, popularity, energy FROM clean"


def remix_variants(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One clamped Remix copy of every track row."""
    from trackframe.operators.augment import remix_variants as remix

    return remix(read_tracks(spark, data_dir), seed).select(
        "source_id", "track_id", "track_name", "popularity", "energy", "tempo"
    )


def lofi_variants(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One Lofi copy of every track row whose name lacks ``(Remix)``."""
    from trackframe.operators.augment import lofi_variants as lofi

    return lofi(read_tracks(spark, data_dir), seed).select("source_id", "track_id", "track_name", "popularity")
