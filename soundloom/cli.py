"""Command-line interface: ``python -m soundloom <command> ...``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from soundloom import queries
from soundloom.plans import deliveries, flows, ingest
from soundloom.schema import FEATURES
from soundloom.sources.outputs import Output
from soundloom.streaming import catalog

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:34}{inspect.getdoc(function)}")
        return
    spark = (
        SparkSession.builder.appName("soundloom")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    _run_command(spark, args).show(truncate=40)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    match args.command:
        case "inspect":
            return ingest.inspect_csv(spark, args.csv).orderBy("position")
        case "load":
            return ingest.load_catalog(spark, args.csv, f"{args.out}/catalog").read(
                "dropped"
            )
        case "load-strict":
            return ingest.load_valid_files(spark, args.csv, f"{args.out}/flawless")
        case "merge":
            tracks = Output(spark, f"{args.out}/catalog").latest().read("catalog")
            files = deliveries.read_landed_files(spark, args.csv)
            return deliveries.merge_deliveries(tracks, files, f"{args.out}/merged")
        case "preprocess":
            return flows.preprocess_catalog(spark, args.csv, args.out)
        case "cluster":
            return flows.cluster_catalog(spark, args.csv, args.out, args.k)
        case "similar":
            seeds = spark.read.parquet(args.seeds)
            return flows.find_similar_tracks_from_csv(
                spark, args.csv, seeds, args.out, args.features, args.length
            )
        case "playlists":
            seeds = spark.read.parquet(args.seeds)
            return flows.playlists_from_csv(
                spark, args.csv, seeds, args.out, args.k, args.length
            )
        case "watch":
            stats_dir = f"{args.out}/feature_stats"
            catalog.start_feature_stats(
                spark, args.csv, stats_dir, args.interval
            ).awaitTermination()
            return catalog.read_feature_stats(spark, stats_dir)
        case _:
            return _run_query(spark, args.name, args.data, f"{args.out}/{args.name}")


def _run_query(
    spark: SparkSession, name: str, data_dir: str, out_dir: str
) -> DataFrame:
    """Run a named query and write its result, plus any tables the job persists, under ``out_dir``."""
    query = QUERIES[name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    result = (
        query(spark, data_dir, f"{out_dir}/job")
        if accepts_out_dir
        else query(spark, data_dir)
    )
    with Output(spark, f"{out_dir}/result").commit() as version:
        return version.write("rows", result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="soundloom", description="Music catalogue jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_csv_command(
        name: str, description: str, writes_output: bool = True
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=description, description=description)
        command.add_argument("csv", help="a CSV file, or a folder of them")
        if writes_output:
            command.add_argument("out", help="the output folder")
        return command

    add_csv_command(
        "inspect",
        "show the columns, inferred types and a first row",
        writes_output=False,
    )
    add_csv_command("load", "store one row per track, setting bad lines aside")
    add_csv_command("load-strict", "store only the files without any fault")
    add_csv_command(
        "merge", "merge distributors' new files into a copy of the loaded catalogue"
    )
    add_csv_command("preprocess", "store cleaned text and standardized features")
    cluster = add_csv_command(
        "cluster", "store a k-means model and each track's cluster"
    )
    similar = add_csv_command(
        "similar", "store the most similar tracks for some seed tracks"
    )
    similar.add_argument("--seeds", required=True, help="a Parquet table with track_id")
    similar.add_argument(
        "--features", nargs="+", default=FEATURES, help="the columns to compare"
    )
    similar.add_argument("--length", type=int, default=10, help="tracks per seed")
    playlists = add_csv_command(
        "playlists", "run the whole flow and store suggestions for playlists"
    )
    playlists.add_argument(
        "--seeds", required=True, help="a Parquet table with playlist_id, track_id"
    )
    playlists.add_argument("--length", type=int, default=20, help="tracks per playlist")
    for command in (cluster, playlists):
        command.add_argument("-k", type=int, default=10, help="the number of clusters")
    watch = add_csv_command(
        "watch", "keep feature statistics current as files arrive in a folder"
    )
    watch.add_argument(
        "--interval", help='such as "1 minute"; without it, end once up to date'
    )

    commands.add_parser("list", help="list the named queries")
    query = commands.add_parser("query", help="run a named query and store its result")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="as shown by the list command"
    )
    query.add_argument("data", help="the folder of <table>.parquet")
    query.add_argument("out", help="the output folder")
    return parser
