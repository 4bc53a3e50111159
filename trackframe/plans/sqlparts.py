"""DuckDB SQL fragments shared by the reference statements of the jobs."""

from __future__ import annotations


# A single- or double-quoted item with backslash escapes.
LIST_ITEM = r"""'([^'\\]|\\.)*'|"([^"\\]|\\.)*\""""


def _literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def parse_list_sql(col: str) -> str:
    """DuckDB expression parsing list text exactly as ``parse_list_text``."""
    pat = _literal(LIST_ITEM)
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN starts_with({col}, '[') AND ends_with({col}, ']') THEN "
        f"list_filter(list_transform(regexp_extract_all({col}, {pat}), "
        f"lambda x: regexp_replace(substring(x, 2, length(x) - 2), '\\\\(.)', '\\1', 'g')), lambda x: x <> '') "
        f"ELSE list_filter(string_split({col}, ', '), lambda x: x <> '') END)"
    )


# Cleaned tracks: impute, round, range-check, label, unit-measure check.
CLEAN_TRACKS_CTE = """
clean_mean AS (
  SELECT avg(popularity) FILTER (WHERE NOT isnan(popularity)) AS mu FROM tracks
),
clean_rounded AS (
  SELECT t.*, round(coalesce(CASE WHEN NOT isnan(t.popularity) THEN t.popularity END,
                             (SELECT mu FROM clean_mean))) AS p0
  FROM tracks t
),
clean AS (
  SELECT * EXCLUDE (p0, popularity),
         CAST(p0 AS INTEGER) AS popularity,
         CASE WHEN p0 >= 80 THEN 'High' WHEN p0 >= 50 THEN 'Medium' ELSE 'Low' END AS popularity_level
  FROM clean_rounded
  WHERE p0 BETWEEN 0 AND 100
    AND energy IS NOT NULL AND NOT isnan(energy) AND energy BETWEEN 0 AND 1
    AND acousticness IS NOT NULL AND NOT isnan(acousticness) AND acousticness BETWEEN 0 AND 1
    AND valence IS NOT NULL AND NOT isnan(valence) AND valence BETWEEN 0 AND 1
)"""

ARTIST_GENRE_CTE = f"""
clean_lists AS (
  SELECT popularity, {parse_list_sql('artists')} AS a, {parse_list_sql('genres')} AS g FROM clean
),
pairs AS (
  SELECT artist, unnest(g) AS genre, popularity FROM (SELECT unnest(a) AS artist, g, popularity FROM clean_lists)
),
agp AS (
  SELECT artist, genre, avg(popularity) AS average_popularity, count(*) AS track_count
  FROM pairs GROUP BY artist, genre
)"""

GENRE_ITEMS_CTE = f"""
genre_items AS (
  SELECT *, unnest({parse_list_sql('genres')}) AS genre FROM clean
)"""
