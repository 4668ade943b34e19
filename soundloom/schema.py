"""Column names and schemas of the input tables."""

FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)

# Valid ranges: loudness is in dB, tempo in beats per minute, and the rest are fractions.
FEATURE_RANGES = {name: (0.0, 1.0) for name in FEATURES} | {
    "loudness": (-60.0, 0.0),
    "tempo": (0.0, 250.0),
}

NUMERIC_COLUMNS = (*FEATURES, "popularity", "duration_ms")

TIMBRE_DIM = 24

# Minimum play duration that counts as a listen.
MIN_LISTEN_MS = 30_000

CATALOG_SCHEMA = {
    "track_id": "bigint",
    "title": "string",
    "artists": "string",
    "album": "string",
    "genre": "string",
    "release_date": "date",
    "popularity": "int",
    "duration_ms": "bigint",
    "is_explicit": "boolean",
    **dict.fromkeys(FEATURES, "double"),
}

# All catalog columns except the primary key.
TRACK_DETAIL_COLUMNS = tuple(name for name in CATALOG_SCHEMA if name != "track_id")

TABLE_SCHEMAS = {
    "tracks": CATALOG_SCHEMA,
    "catalog_lines": {"line_id": "bigint", "file_name": "string", "csv_line": "string"},
    "delivery_files": {
        "file_id": "bigint",
        "distributor": "string",
        "landed_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "track_updates": {
        "update_id": "bigint",
        "track_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **CATALOG_SCHEMA,
    },
    "track_timbre": {"track_id": "bigint", "timbre": "array<float>"},
    "playlists": {
        "playlist_id": "bigint",
        "listener_id": "bigint",
        "playlist_name": "string",
        "created_at": "timestamp_ntz",
        "target_minutes": "int",
        "allow_explicit": "boolean",
    },
    "playlist_tracks": {
        "playlist_id": "bigint",
        "track_id": "bigint",
        "slot": "int",
        "added_at": "timestamp_ntz",
    },
    "plays": {
        "play_id": "bigint",
        "listener_id": "bigint",
        "track_id": "bigint",
        "played_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "ms_played": "bigint",
        "skipped": "boolean",
    },
    "song_requests": {
        "request_id": "bigint",
        "listener_id": "bigint",
        "requested_at": "timestamp_ntz",
        "title_text": "string",
        "artist_text": "string",
    },
    "featured_tracks": {"track_id": "bigint", "shelf": "string"},
    "moods": {
        "mood_id": "bigint",
        "mood_name": "string",
        **dict.fromkeys(FEATURES, "double"),
    },
}
