"""Run every query on empty tables and on a catalogue with a single usable track."""

from functools import partial

import pytest

from soundloom.cli import QUERIES
from tests import awkward_tables
from tests.support import (
    REFERENCE_SQL,
    assert_same_rows,
    run_duckdb_query,
    run_concurrently,
)


@pytest.fixture(scope="module", params=["no rows", "one track"])
def checks(request, spark, tmp_path_factory):
    tables = awkward_tables.build_tables()
    if request.param == "no rows":
        tables = {
            name: rows if name == "moods" else [] for name, rows in tables.items()
        }
    else:
        usable_track, other_track = tables["tracks"][3:5]
        tables["tracks"] = [
            usable_track | {"genre": "pop"},
            other_track | {"tempo": None},
        ]
        tables["track_timbre"] = [
            tables["track_timbre"][-1] | {"track_id": usable_track["track_id"]}
        ]
        tables["moods"] = tables["moods"][:1]
        tables["plays"] = [play | {"skipped": False} for play in tables["plays"][:40]]
    data_dir = awkward_tables.write(tmp_path_factory.mktemp("few"), tables)

    def check_query(name):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 2)
        result = QUERIES[name](session, data_dir).toArrow()
        if name in REFERENCE_SQL:
            assert_same_rows(result, run_duckdb_query(data_dir, REFERENCE_SQL[name]))

    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    return run_concurrently({name: partial(check_query, name) for name in query_names})


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(checks, name):
    checks[name].result()
