"""Round-trip tests for file formats, using random text with quotes, delimiters and control characters."""

import csv
import io
from datetime import date
from math import inf, nan
from random import Random

from soundloom import queries
from soundloom.plans.publishing import read_documents
from tests import awkward_tables

_SPECIAL_TEXT_FRAGMENTS = [*'"\\,\n\r\t #\0\ufeff\u2028\x85é😀', "\r\n", "NA"]


def texts(n):
    rng = Random(5)
    return [
        "".join(rng.choices(_SPECIAL_TEXT_FRAGMENTS, k=rng.randint(1, 6)))
        for _ in range(n)
    ]


def test_csv_export_round_trips(spark, tmp_path):
    numbers = [
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        2e23,
        -0.0,
        nan,
        inf,
        -inf,
        None,
    ]
    dates = [date.min, date(1582, 10, 10), date.max, None]
    rows = [
        (i, text, numbers[i % 9], dates[i % 4]) for i, text in enumerate(texts(2000))
    ]
    columns = ["track_id", "title", "tempo", "release_date"]
    data_dir = awkward_tables.write(
        tmp_path, {"tracks": [dict(zip(columns, row)) for row in rows]}
    )
    exported_df = (
        queries.catalog_export(spark, data_dir).select(columns).orderBy("track_id")
    )
    assert [repr(tuple(row)) for row in exported_df.collect()] == [
        repr(row) for row in rows
    ]


def test_published_documents_round_trip(spark, tmp_path):
    names = [None, "", *texts(500)]
    tables = {
        "playlists": [
            {"playlist_id": i, "playlist_name": name} for i, name in enumerate(names)
        ],
        "playlist_tracks": [
            {"playlist_id": i, "track_id": i} for i in range(len(names))
        ],
        "tracks": [{"track_id": i, "title": name} for i, name in enumerate(names)],
    }
    queries.playlists_publish(
        spark, awkward_tables.write(tmp_path, tables), f"{tmp_path}/out"
    )
    documents = (
        read_documents(spark, f"{tmp_path}/out").orderBy("playlist_id").collect()
    )
    assert [(row.playlist_name, row.entries[0].title) for row in documents] == list(
        zip(names, names)
    )


def test_deliveries_read_parses_csv_writer_output(spark, tmp_path):
    values = texts(2000)
    rows = list(zip(values, range(len(values)), reversed(values)))
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows([("title", "track_id", "album"), *rows])
    files = [{"file_id": 1, "csv_text": csv_buffer.getvalue()}]
    parsed_df = queries.deliveries_read(
        spark, awkward_tables.write(tmp_path, {"delivery_files": files})
    )
    assert (
        parsed_df.select("title", "track_id", "album").orderBy("track_id").collect()
        == rows
    )
