"""Small synthetic test tables with the skew and dirty data that the jobs must handle.

A third of the tracks have identical features, a third of the timbres form one dense cluster, one
track and one listener each account for a third of the plays, and two playlists contain many of the tracks.
"""

import csv
import io
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from soundloom.schema import CATALOG_SCHEMA, FEATURE_RANGES, TABLE_SCHEMAS, TIMBRE_DIM

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
_EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    " Pad ",
    'Say "Hi", Again',
    "a\\b\\",
    "two\nlines",
    "a\r\nb",
    "007",
    "NA",
    "é😀",
]
_EDGE_CASE_NUMBERS = [None, nan, inf, -inf, -1.0, -0.0, 0.285]
_TRACK_IDS = [-5, 0, 2**40, *range(1, 298)]

CSV_HEADER = ",".join(CATALOG_SCHEMA)


def csv_line(track_id: object, **overrides: object) -> str:
    """Build a valid catalogue CSV line, then override the given fields with raw text."""
    defaults = [
        track_id,
        "Song",
        "Ada;Bo",
        "Album",
        "Pop",
        "2024-01-31",
        50,
        200_000,
        "false",
        *[0.5] * 9,
    ]
    return ",".join(
        map(str, (dict(zip(CATALOG_SCHEMA, defaults)) | overrides).values())
    )


def build_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    tracks = [_make_track(rng, track_id) for track_id in _TRACK_IDS]
    shared_track_features = _random_features(rng)
    for track in tracks[::3]:
        track.update(shared_track_features)
    shared_mood_features = _random_features(rng)
    return {
        "tracks": tracks,
        "track_timbre": _make_timbres(rng),
        "track_updates": _with_duplicates(
            rng, [_make_update(rng, i) for i in range(240)]
        ),
        "delivery_files": _make_deliveries(rng),
        "playlists": [_make_playlist(rng, i) for i in range(42)],
        "playlist_tracks": _with_duplicates(rng, _make_playlist_entries(rng)),
        "plays": _with_duplicates(rng, [_make_play(rng, i) for i in range(1500)]),
        "song_requests": _with_duplicates(
            rng, [_make_request(rng, i, tracks) for i in range(90)]
        ),
        "featured_tracks": [
            {"track_id": i} for i in [None, 999, 3, 3, *_TRACK_IDS[:20]]
        ],
        "moods": [
            {
                "mood_id": i,
                "mood_name": f"mood {i}",
                **(shared_mood_features if i < 3 else _random_features(rng)),
            }
            for i in (9, 2, 7, 1, 5)
        ],
    }


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        append_parquet_file(data_dir, name, rows)
    return str(data_dir)


def append_parquet_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: Random) -> datetime:
    """Return a random timestamp, occasionally one in the DST gap of the test session's time zone."""
    timestamp = datetime(2024, 1, 29) + timedelta(
        hours=12 * rng.randrange(50), minutes=30
    )
    return _maybe_edge_case(rng, timestamp, [datetime(2024, 3, 10, 2, 30)], 0.03)


def _random_track_id(rng: Random) -> int | None:
    return _maybe_edge_case(
        rng,
        rng.choice([1, rng.choice(_TRACK_IDS), rng.choice(_TRACK_IDS)]),
        [None, 901, 902],
    )


def _random_features(rng: Random) -> dict:
    """Return random audio features with a constant ``liveness``."""
    return {name: rng.uniform(*bounds) for name, bounds in FEATURE_RANGES.items()} | {
        "liveness": 0.1
    }


def _make_track(rng: Random, track_id: int | None) -> dict:
    artists = [
        rng.choice(["Ada", " ADA ", f"Act {rng.randrange(70)}"]),
        f"Éa {rng.randrange(40)}",
    ]
    edge_case_genres = [None, "", "all"]
    return {
        "track_id": track_id,
        "title": _maybe_edge_case(
            rng,
            rng.choice(["Hit", "HIT ", f"Song {rng.randrange(90)}"]),
            _EDGE_CASE_TEXTS,
        ),
        "artists": _maybe_edge_case(
            rng, ";".join(artists[: rng.randint(1, 2)]), [None, "", " ; ", ";Cy;;cy"]
        ),
        "album": _maybe_edge_case(
            rng, rng.choice(["Box Set", f"Album {rng.randrange(9)}"]), _EDGE_CASE_TEXTS
        ),
        "genre": _maybe_edge_case(
            rng, rng.choice(["Pop", " pop", f"G{rng.randrange(30)}"]), edge_case_genres
        ),
        "release_date": _maybe_edge_case(
            rng, date(rng.randint(1995, 2012), 1, 2), [None, date(1901, 1, 1)]
        ),
        "popularity": _maybe_edge_case(rng, rng.randrange(20), [None, -1]),
        "duration_ms": _maybe_edge_case(
            rng, rng.choice([180_000, 240_000, 300_000]), [None, 0, -1, 4_000_000]
        ),
        "is_explicit": rng.choice([True, False, False, None]),
        **{
            name: _maybe_edge_case(
                rng,
                value,
                _EDGE_CASE_NUMBERS[: 4 if name == "liveness" else None],
                0.02,
            )
            for name, value in _random_features(rng).items()
        },
    }


def _make_timbres(rng: Random) -> list[dict]:
    def add_noise(vector: list[float], stddev: float) -> list[float]:
        return [x + rng.gauss(0, stddev) for x in vector]

    zero = [0.0] * TIMBRE_DIM
    centre = add_noise(zero, 1)
    random_walk = [add_noise(zero, 1)]
    for _ in range(40):
        random_walk.append(add_noise(random_walk[-1], 0.28))
    vectors = [None, [], zero, zero, centre[1:], [*centre, 1.0]]
    vectors += [[invalid, *centre[1:]] for invalid in (None, nan, inf)]
    vectors += [centre, centre, [4 * x for x in centre], *random_walk]
    vectors += [add_noise(centre, rng.choice([0.05, 0.3])) for _ in range(100)]
    vectors += [add_noise(zero, 1) for _ in range(150)]
    ids = rng.sample([*_TRACK_IDS, *range(901, 931)], len(vectors))
    return [
        {"track_id": track_id, "timbre": vector}
        for track_id, vector in zip(ids, vectors)
    ]


def _make_update(rng: Random, update_id: int) -> dict:
    return {
        **_make_track(rng, _random_track_id(rng)),
        "update_id": update_id,
        "change_type": _maybe_edge_case(
            rng, "upsert", ["delete", "delete", "UPSERT", "ping"], 0.3
        ),
        "changed_at": _random_timestamp(rng),
        "received_at": _random_timestamp(rng),
    }


def _make_deliveries(rng: Random) -> list[dict]:
    texts = [
        "",
        "\ufeff",
        "\n\r\n",
        "track_id,title",
        '\ufeff\r\n"Track_ID"\r\n""\r\n\r\n7',
        "title\nx\n",
    ]
    texts.append(
        "a,b,c,d,e\n007,12345678901234567890,2024-01-02,2024-02-30,1\n+1,5,2024-01-02 03:04:05,,1e3"
    )
    for _ in range(12):
        columns = ["track_id", *rng.sample(list(CATALOG_SCHEMA), 9)]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        writer.writerow(
            [
                _maybe_edge_case(rng, name, [f" {name.upper()}", "", "disc.no"])
                for name in columns
            ]
        )
        for _ in range(15):
            track = _make_track(rng, _random_track_id(rng))
            fields = [
                _maybe_edge_case(rng, track[name], ["NA", "yes", "1.5"], 0.03)
                for name in columns
            ]
            writer.writerow(
                _maybe_edge_case(rng, fields, [fields[:4], [*fields, "extra"]])
            )
        texts.append(buffer.getvalue())
    return [
        {"file_id": i, "landed_at": datetime(2024, 1, 1 + i // 3), "csv_text": text}
        for i, text in enumerate([*texts, texts[-1]])
    ]


def _make_playlist(rng: Random, playlist_id: int) -> dict:
    return {
        "playlist_id": playlist_id,
        "playlist_name": rng.choice(_EDGE_CASE_TEXTS),
        "created_at": _random_timestamp(rng),
        "target_minutes": rng.choice([None, 0, -3, 2, 12, 30, 30, 2**31 - 1]),
        "allow_explicit": rng.choice([True, False, None]),
    }


def _make_playlist_entries(rng: Random) -> list[dict]:
    tracks_by_playlist = {0: _TRACK_IDS[:125], 1: _TRACK_IDS[60:140], 99: [1, 2, 5]}
    tracks_by_playlist |= {
        i: [_random_track_id(rng) for _ in range(rng.randint(1, 22))]
        for i in range(2, 40)
    }
    return [
        {
            "playlist_id": playlist_id,
            "track_id": track_id,
            "slot": _maybe_edge_case(rng, rng.randint(1, 9), [None]),
            "added_at": _maybe_edge_case(rng, _random_timestamp(rng), [None]),
        }
        for playlist_id, track_ids in tracks_by_playlist.items()
        for track_id in track_ids
    ]


def _make_play(rng: Random, play_id: int) -> dict:
    played_at = _random_timestamp(rng)
    listener_id = rng.choice([1, rng.randrange(25), rng.randrange(25)])
    return {
        "play_id": play_id,
        "listener_id": _maybe_edge_case(rng, listener_id, [None]),
        "track_id": _random_track_id(rng),
        "played_at": _maybe_edge_case(rng, played_at, [None]),
        "received_at": played_at + timedelta(hours=rng.choice([0, 1, 24, 25])),
        "ms_played": rng.choice([None, -1, 29_999, 30_000, 100_000, 200_000]),
        "skipped": rng.choice([True, False, None]),
    }


def _make_request(rng: Random, request_id: int, tracks: list[dict]) -> dict:
    track = rng.choice(tracks)
    return {
        "request_id": request_id,
        "requested_at": _random_timestamp(rng),
        "title_text": _maybe_edge_case(
            rng, track["title"], ["Hti", "hitt", "Sng 1", "Sonk 12", "unheard of"], 0.3
        ),
        "artist_text": rng.choice(
            [None, " ", "ada", (track["artists"] or "").split(";")[-1].upper()]
        ),
    }
