"""Jobs on the markets of tracks: hits to license, and changes to a published map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.functions import parse_list_text
from trackframe.operators import cleaning as C
from trackframe.operators import geo as G
from trackframe.plans.geo import GENRE_MARKET_MAP_SQL
from trackframe.plans.sqlparts import CLEAN_TRACKS_CTE, parse_list_sql
from trackframe.sources.sinks import write_index_changes
from trackframe.sources.storage import job_folder, stored_table
from trackframe.sources.tables import read_countries, read_tracks


def missing_hits_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hit tracks that each country lacks, as candidates for licensing.

    A hit keeps the set of countries it is available in, which is at most as long as
    the list of countries, so no track is paired with a country that has it. The markets
    of other tracks are never parsed.
    """
    tracks, countries = read_tracks(spark, data_dir), read_countries(spark, data_dir)
    codes = countries.agg(F.collect_set("country_code")).scalar()
    hits = C.hit_tracks(C.clean_tracks(tracks)).groupBy("track_id").agg(F.max("popularity").alias("popularity"))
    of_hits = tracks.select("track_id", "available_markets").join(hits.select("track_id"), "track_id", "left_semi")
    known = of_hits.select("track_id", F.array_intersect(parse_list_text("available_markets"), codes).alias("_codes"))
    covered = known.select("track_id", F.explode("_codes").alias("_code")).groupBy("track_id").agg(F.collect_set("_code").alias("_covered"))
    lacking = F.array_except(codes, F.coalesce("_covered", F.array().cast("array<string>")))
    missing = hits.join(covered, "track_id", "left").select(F.explode(lacking).alias("market"), "track_id", "popularity")
    return missing.join(countries, F.col("market") == F.col("country_code")).select("market", "country_name", "track_id", "popularity")


MISSING_HITS_PER_MARKET_SQL = f"""WITH {CLEAN_TRACKS_CTE},
hits AS (SELECT track_id, max(popularity) AS popularity FROM clean WHERE popularity > 80 GROUP BY track_id),
has AS (SELECT DISTINCT track_id, unnest({parse_list_sql('available_markets')}) AS code FROM tracks)
SELECT c.country_code AS market, c.country_name, h.track_id, h.popularity FROM hits h, countries c
WHERE NOT EXISTS (SELECT 1 FROM has WHERE has.track_id = h.track_id AND has.code = c.country_code)"""


def migrate_genre_map_index(spark: SparkSession, data_dir: str, index: str = "geo_genre") -> DataFrame:
    """What must change in the map published under the old genre labels to equal today's.

    The old labels came from cutting the list texts at each comma and space and taking
    brackets and single quotes out of genres only. The changes are written as bulk
    files for ``index``.
    """
    tracks, countries = read_tracks(spark, data_dir), read_countries(spark, data_dir)
    pieces = lambda c: F.when(F.col(c) != "", F.split(c, ", "))
    labels = F.transform(pieces("genres"), lambda x: F.translate(x, "[]'", ""))
    pairs = tracks.select(F.explode(labels).alias("genre"), pieces("available_markets").alias("_m")).select("genre", F.explode("_m").alias("market"))
    old = G.genre_market_map(pairs.groupBy("genre", "market").agg(F.count(F.lit(1)).alias("count")), countries)
    new = G.genre_market_map(G.genre_market_counts(tracks), countries)
    both = old.select("genre", "market", F.col("count").alias("old_count")).join(new.withColumnRenamed("count", "new_count"), ["genre", "market"], "full")
    action = (
        F.when(F.col("old_count").isNull(), "add").when(F.col("new_count").isNull(), "delete")
        .when(F.col("old_count") != F.col("new_count"), "update").otherwise("keep")
    )
    changes = stored_table(both.withColumn("action", action), "map_changes")
    documents = changes.where("action != 'keep'").select("genre", "market", F.col("new_count").alias("count"), "latitude", "longitude", "location", "action")
    write_index_changes(documents, index, job_folder(spark, "migrate_genre_map_index"), ("genre", "market"))
    return changes.select("genre", "market", "old_count", "new_count", "action")


MIGRATE_GENRE_MAP_INDEX_SQL = f"""
WITH p AS (SELECT unnest(string_split(genres, ', ')) AS genre, available_markets AS m FROM tracks WHERE genres <> '' AND available_markets <> ''),
q AS (SELECT translate(genre, '[]''', '') AS genre, unnest(string_split(m, ', ')) AS market FROM p),
o AS (SELECT q.genre, q.market, count(*) AS old_count FROM q JOIN countries c ON q.market = c.country_code
      WHERE c.latitude <> '' AND c.longitude <> '' GROUP BY ALL),
n AS (SELECT genre, market, count AS new_count FROM ({GENRE_MARKET_MAP_SQL}))
SELECT genre, market, old_count, new_count,
       CASE WHEN old_count IS NULL THEN 'add' WHEN new_count IS NULL THEN 'delete'
            WHEN old_count <> new_count THEN 'update' ELSE 'keep' END AS action
FROM o FULL JOIN n USING (genre, market)"""
