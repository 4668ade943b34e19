"""Tests for reading and loading CSV files, using synthetic malformed records."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from soundloom import cli
from soundloom.operators.prepare import schema_report
from soundloom.operators.ranking import first_rows
from soundloom.plans import ingest
from soundloom.schema import CATALOG_SCHEMA
from soundloom.sources.csv_files import read_csv, scan_csv
from soundloom.sources.csv_texts import read_records
from tests.awkward_tables import CSV_HEADER, csv_line


def write(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_read_csv_uses_header_and_infers_schema(spark, tmp_path):
    path = write(
        tmp_path / "a.csv",
        "id,title,energy,explicit",
        '1,"Hello, World",0.5,false',
        "2,,,TRUE",
    )
    df = read_csv(spark, path)
    assert [row.data_type for row in schema_report(df).collect()] == [
        "int",
        "string",
        "double",
        "boolean",
    ]
    assert first_rows(df, order_by=["id"]).collect() == [
        (1, "Hello, World", 0.5, False)
    ]
    assert {dtype for _, dtype in read_csv(spark, path, infer=False).dtypes} == {
        "string"
    }


def test_inspect_infers_schema_across_all_files(spark, tmp_path):
    write(
        tmp_path / "a b+.csv",
        "zip,wide,big,real,day,time,flag,na,empty,length",
        "007,1,5,1,2024-01-02,2024-01-02 03:04:05,true,1,,03:47",
    )
    write(
        tmp_path / "b.csv",
        "another,header",
        "",
        "8,3000000000,12345678901234567890,1e3,,,FALSE,NA",
    )
    report = sorted(ingest.inspect_csv(spark, str(tmp_path)).collect())
    assert [row.data_type for row in report] == [
        *["int", "bigint", "decimal(20,0)", "double", "date", "timestamp", "boolean"],
        *["string"] * 3,
    ]
    assert report[0].name == "zip"
    assert (report[0].first_value, report[7].first_value) in [("007", "1"), ("8", "NA")]


def test_inspect_handles_header_only_file_and_raises_on_missing_path(spark, tmp_path):
    path = write(tmp_path / "a.csv", "only")
    assert ingest.inspect_csv(spark, path).collect() == [
        (0, "only", "string", True, None)
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        cli.main(["inspect", str(tmp_path / "absent.csv")])


def test_malformed_records_are_detected_regardless_of_column_pruning(spark, tmp_path):
    path = write(tmp_path / "a b+.csv", "id,x", "1,1.5", "2", "3,2.5,extra", "4,oops")
    schema = {"id": "bigint", "x": "float"}
    assert scan_csv(spark, path, schema).drop("line").collect() == [
        ("a b+.csv", 1, 1.5, None),
        ("a b+.csv", 2, None, "2"),
        ("a b+.csv", 3, 2.5, "3,2.5,extra"),
        ("a b+.csv", 4, None, "4,oops"),
    ]
    assert scan_csv(spark, path, schema, "DROPMALFORMED").count() == 1
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        scan_csv(spark, path, schema, "FAILFAST").select("id").collect()


def test_load_accounts_for_every_line_and_reruns_only_on_new_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    invalid_lines = [
        "3,short",
        csv_line(4) + ",long",
        csv_line(5, tempo="120 bpm"),
        csv_line(""),
    ]
    write(
        input_dir / "a.csv",
        CSV_HEADER,
        csv_line(1, title=""),
        csv_line(1, title='" Z\\""'),
        "",
        *invalid_lines,
    )
    first_version = ingest.load_catalog(spark, str(input_dir), out_dir)
    assert first_version.read("catalog").select("track_id", "title").collect() == [
        (1, ' Z"')
    ]
    assert sorted(
        row.line for row in first_version.read("quarantine").collect()
    ) == sorted(invalid_lines)
    reasons = [
        "too_few_fields",
        "too_many_fields",
        "unreadable_value",
        "missing_track_id",
    ]
    assert dict(first_version.read("dropped").collect()) == dict.fromkeys(
        [*reasons, "repeated_track_id"], 1
    )

    assert ingest.load_catalog(spark, str(input_dir), out_dir) == first_version
    write(input_dir / "b.csv", CSV_HEADER, csv_line(2))
    assert (
        ingest.load_catalog(spark, str(input_dir), out_dir).read("catalog").count() == 2
    )


def test_strict_load_ingests_only_fully_valid_files_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    write(input_dir / "jan" / "a.csv", CSV_HEADER, csv_line(1), csv_line(""))
    write(
        input_dir / "bad.csv",
        CSV_HEADER,
        csv_line(2),
        '3,"a,b"',
        csv_line(4, release_date="2024-02-30"),
    )
    write(input_dir / "header.csv", CSV_HEADER.upper(), csv_line(5))
    ingest.load_valid_files(spark, str(input_dir), out_dir)
    write(input_dir / "feb" / "a.csv", CSV_HEADER, csv_line(6))
    assert sorted(
        ingest.load_valid_files(spark, str(input_dir), out_dir).collect()
    ) == [
        ("bad.csv", True, 3, 1, 0, 1, False, 0),
        ("feb/a.csv", True, 1, 0, 0, 0, True, 1),
        ("header.csv", False, 1, 0, 0, 0, False, 0),
        ("jan/a.csv", True, 2, 0, 0, 0, True, 2),
    ]


def test_snapshot_diff_treats_nans_as_equal_and_empty_strings_as_null(spark, tmp_path):
    def make_catalog(filename, *lines):
        return ingest.read_catalog(
            spark, write(tmp_path / filename, CSV_HEADER, *lines)
        )

    unchanged_line = csv_line(1, energy="NaN", album="")
    old_df = make_catalog("old.csv", unchanged_line, csv_line(2), csv_line(3)).fillna(
        ""
    )
    new_df = make_catalog(
        "new.csv", unchanged_line, csv_line(2, title="song ", tempo=""), csv_line(4)
    )
    assert sorted(ingest.diff_snapshots(old_df, new_df).collect()) == [
        (2, "changed", "title,tempo"),
        (3, "removed", None),
        (4, "added", None),
    ]


def test_large_delivery_with_huge_field_is_not_truncated(spark):
    title = 'a""b,\n' * 200_000
    text = f'track_id,title\n0,"{title}"\n' + "".join(
        f"{i},x\n" for i in range(1, 5000)
    )
    files = spark.createDataFrame([(1, text)], "file_id int, csv_text string")
    records = read_records(files, "csv_text", CATALOG_SCHEMA, ["file_id"])
    summary = records.selectExpr(
        "count(*)", "max(length(title))", "every(place = track_id + 1)"
    )
    assert summary.first() == (5000, 1_000_000, True)


def test_batch_and_streaming_reads_preserve_special_characters(spark, tmp_path):
    titles = ["a\uffffb", "\ufffec\ufffe", "d\u2028e"]
    invalid_lines = ["\ufffe9,x\uffffy", " \t", CSV_HEADER]
    valid_lines = [csv_line(i, title=title) for i, title in enumerate(titles)]
    input_dir = str(
        Path(write(tmp_path / "in" / "a.csv", "", *valid_lines, *invalid_lines)).parent
    )
    version = ingest.load_catalog(spark, input_dir, str(tmp_path / "out"))
    assert sorted(
        version.read("catalog").select("track_id", "title").collect()
    ) == list(enumerate(titles))
    assert sorted(row.line for row in version.read("quarantine").collect()) == sorted(
        invalid_lines
    )

    streamed_rows = []
    writer = ingest.scan_catalog(spark, input_dir, streaming=True).writeStream.trigger(
        availableNow=True
    )
    writer.foreachBatch(
        lambda batch, _: streamed_rows.extend(batch.collect())
    ).start().awaitTermination()
    assert [
        row.line if row.reason else row.title for row in streamed_rows
    ] == titles + invalid_lines


def test_header_is_skipped_once_per_file_regardless_of_partitioning(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    for filename, n_rows in {"long": 300, "a": 6, "b": 0, "c": 2}.items():
        write(tmp_path / filename, "-1", *map(str, range(n_rows)))
    rows = scan_csv(session, str(tmp_path), {"n": "int"}).collect()
    assert sorted(row.n for row in rows) == sorted([*range(300), *range(6), *range(2)])


def test_raw_scan_keeps_dates_as_strings_and_partially_parses_corrupt_records(
    spark, tmp_path
):
    invalid_line = csv_line(2, tempo="fast")
    path = write(
        tmp_path / "a.csv", CSV_HEADER, csv_line(1, release_date="soon"), invalid_line
    )
    df = ingest.scan_raw_catalog(spark, path).select(
        "track_id", "release_date", "tempo", "corrupt_record"
    )
    assert df.collect() == [
        (1, "soon", 0.5, None),
        (2, "2024-01-31", None, invalid_line),
    ]
