"""Declared schemas of the catalog tables, the event log and the landed JSON.

Tables are always read with these schemas, never inferred. The JSON schemas
read every numeric or boolean leaf as text so that numbers written as strings
("85", "233713.0") survive parsing and are converted, and checked, later.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B, TS, D = (T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(),
                     T.TimestampType(), T.DateType())
RATIO = T.DecimalType(4, 3)
TEMPO = T.DecimalType(6, 3)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ARTISTS = _struct(("id", S), ("name", S), ("popularity", I), ("followers", L),
                  ("created_at", TS), ("updated_at", TS))
ALBUMS = _struct(("id", S), ("name", S), ("release_date", D), ("album_type", S),
                 ("created_at", TS), ("updated_at", TS))
TRACKS = _struct(("id", S), ("name", S), ("duration_ms", L), ("explicit", B), ("popularity", I),
                 ("album_id", S), ("created_at", TS), ("updated_at", TS))
TRACK_ARTISTS = _struct(("track_id", S), ("artist_id", S), ("artist_position", I))
AUDIO_FEATURES = _struct(("track_id", S), ("danceability", RATIO), ("energy", RATIO), ("tempo", TEMPO),
                         ("key_signature", I), ("mode", I), ("valence", RATIO),
                         ("created_at", TS), ("updated_at", TS))
PLAYLISTS = _struct(("id", S), ("name", S), ("owner", S), ("snapshot", S),
                    ("created_at", TS), ("updated_at", TS))
PLAYLIST_TRACKS = _struct(("playlist_id", S), ("track_id", S), ("added_at", TS), ("added_by", S),
                          ("position", I), ("created_at", TS))

CATALOG = {
    "artists": ARTISTS,
    "albums": ALBUMS,
    "tracks": TRACKS,
    "track_artists": TRACK_ARTISTS,
    "audio_features": AUDIO_FEATURES,
    "playlists": PLAYLISTS,
    "playlist_tracks": PLAYLIST_TRACKS,
}
CATALOG_TABLES = tuple(CATALOG)
KEYS = {"artists": ("id",), "albums": ("id",), "tracks": ("id",), "track_artists": ("track_id", "artist_id"),
        "audio_features": ("track_id",), "playlists": ("id",), "playlist_tracks": ("playlist_id", "track_id")}

TRACK_EVENTS = _struct(("playlist_id", S), ("track_id", S), ("artist_id", S), ("added_at", TS),
                       ("action", S), ("popularity", I), ("energy", T.FloatType()))
EVENT_COLUMNS = tuple(TRACK_EVENTS.fieldNames())
STORED_EVENTS = T.StructType(TRACK_EVENTS.fields + [T.StructField("month", I, True)])

LANDED_FILES = _struct(("file_path", S), ("body", S))

# Daily per-artist rollup states; the sums are divided by total_additions on read.
ARTIST_DAILY_STATES = _struct(("date", D), ("artist_id", S), ("tracks_sketch", T.BinaryType()),
                              ("unique_tracks_estimate", L), ("total_additions", L),
                              ("popularity_sum", L), ("energy_sum", T.DoubleType()))

# Daily per-playlist energies and per-artist tracks, as sketches that merge.
_FREQUENT_ITEMS = _struct(("sketch", T.BinaryType()), ("maxItemsTracked", I), ("itemDataType", S), ("itemDataTypeDDL", S))
PLAYLIST_ENERGY_STATES = _struct(("date", D), ("playlist_id", S), ("total_tracks", L), ("energy_sum", T.DoubleType()),
                                 ("energies", T.BinaryType()), ("artists", _FREQUENT_ITEMS))
ARTIST_TRACK_STATES = _struct(("date", D), ("artist_id", S), ("tracks", T.BinaryType()))

# Landed JSON. Numeric and boolean leaves are text on purpose; ids and names only count when they are text.
ONLY_TEXT = T.VariantType()
JSON_ARTIST = _struct(("id", ONLY_TEXT), ("name", ONLY_TEXT), ("popularity", S), ("followers", _struct(("total", S))))
JSON_ALBUM = _struct(("id", ONLY_TEXT), ("name", ONLY_TEXT), ("release_date", S), ("album_type", S),
                     ("artists", T.ArrayType(JSON_ARTIST)))
JSON_TRACK = _struct(("id", ONLY_TEXT), ("name", ONLY_TEXT), ("duration_ms", S), ("explicit", S), ("popularity", S),
                     ("artists", T.ArrayType(JSON_ARTIST)), ("album", JSON_ALBUM))
JSON_ITEM = _struct(("added_at", S), ("added_by", _struct(("id", ONLY_TEXT))), ("track", JSON_TRACK))
JSON_PLAYLIST_FIELDS = (("id", ONLY_TEXT), ("name", ONLY_TEXT), ("owner", _struct(("id", ONLY_TEXT))), ("snapshot_id", S),
                        ("tracks", _struct(("items", T.ArrayType(JSON_ITEM)))))
JSON_PLAYLIST = _struct(*JSON_PLAYLIST_FIELDS)
# A playlist file root: either one playlist, or {"playlists": [...]}.
JSON_PLAYLIST_ROOT = _struct(("playlists", T.ArrayType(JSON_PLAYLIST)), *JSON_PLAYLIST_FIELDS)

JSON_FEATURE = _struct(("id", ONLY_TEXT), ("danceability", S), ("energy", S), ("valence", S), ("tempo", S),
                       ("key", S), ("mode", S))
JSON_FEATURE_WRAPPED = _struct(("audio_features", T.ArrayType(JSON_FEATURE)))
JSON_FEATURE_ARRAY = T.ArrayType(JSON_FEATURE)
