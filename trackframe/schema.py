"""Column names, types and header spellings of the track catalogue."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty track columns, in export order.
TRACK_COLUMNS = [
    "track_id",
    "track_name",
    "track_number",
    "duration",
    "explicit",
    "album_name",
    "artists",
    "genres",
    "available_markets",
    "popularity",
    "acousticness",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "mode",
    "speechiness",
    "tempo",
    "time_signature",
    "valence",
]

INT_COLUMNS = ["track_number", "mode", "time_signature"]
DOUBLE_COLUMNS = [
    "popularity",
    "acousticness",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
]


def _type_of(name: str) -> T.DataType:
    if name in INT_COLUMNS:
        return T.IntegerType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


TRACK_SCHEMA = T.StructType([T.StructField(c, _type_of(c), True) for c in TRACK_COLUMNS])

COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType(), False),
        T.StructField("latitude", T.StringType(), True),
        T.StructField("longitude", T.StringType(), True),
        T.StructField("country_name", T.StringType(), True),
    ]
)

# Headers written by the renaming export, by position; one keeps its historical misspelling.
RENAMED_EXPORT_HEADERS = [
    "TrackID",
    "TrackName",
    "TrackNumber",
    "Duration",
    "Explicit",
    "AlbumName",
    "Artists",
    "Genres",
    "AvailableMarkets",
    "Popularity",
    "Acoustiness",
    "Energy",
    "Instrumentalness",
    "Liveness",
    "Loudness",
    "Mode",
    "Speechiness",
    "Tempo",
    "TimeSignature",
    "Valence",
]

# Spaced headers, as used by the JSON records and the first CSV style.
SPACED_HEADERS = [
    "Track ID",
    "Track Name",
    "Track Number",
    "Duration",
    "Explicit",
    "Album Name",
    "Artists",
    "Genres",
    "Available Markets",
    "Popularity",
    "Acousticness",
    "Energy",
    "Instrumentalness",
    "Liveness",
    "Loudness",
    "Mode",
    "Speechiness",
    "Tempo",
    "Time Signature",
    "Valence",
]


def header_key(header: str) -> str:
    """Spelling-insensitive key of a header: letters only, lower case."""
    return "".join(ch for ch in header.lower() if ch.isalnum())


# Every known header spelling, reduced by header_key, to its snake_case column.
HEADER_TO_COLUMN = {header_key(h): c for h, c in zip(SPACED_HEADERS, TRACK_COLUMNS)}
HEADER_TO_COLUMN[header_key("Acoustiness")] = "acousticness"


def column_for_header(header: str) -> str:
    """Map a spaced, compact or misspelt header to its snake_case column name.

    Unknown headers become snake_case of themselves, so extra columns survive.
    """
    key = header_key(header)
    if key in HEADER_TO_COLUMN:
        return HEADER_TO_COLUMN[key]
    out = []
    for ch in header.strip():
        out.append(ch.lower() if ch.isalnum() else "_")
    return "".join(out).strip("_") or "column"
