"""Command-line interface: ``python -m soundloom.llm <query> <tables> <out>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from soundloom.llm import queries
from soundloom.llm.token_counts import document_lengths, list_token_files

QUERIES = (
    queries.license_report,
    queries.repeated_passages,
    queries.repeated_lines,
    queries.benchmark_overlap,
    queries.packed_sequences,
    queries.nearest_embeddings,
    queries.near_duplicates,
    queries.page_texts,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet. The output directory must not already exist."""
    args = _build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName("soundloom.llm")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    if args.query:
        result = args.query(spark, args.source)
    else:
        result = document_lengths(
            list_token_files(spark, args.source), args.separator, args.dtype
        )
    result.write.parquet(args.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="soundloom.llm", description="Text corpus jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, description: str, source_help: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=description, description=description)
        command.add_argument("source", help=source_help)
        command.add_argument("out", help="the output folder")
        return command

    for query in QUERIES:
        add_command(
            query.__name__, inspect.getdoc(query), "the folder of <table>.parquet"
        ).set_defaults(query=query)
    counts = add_command(
        "token_counts",
        "The place and length of each document in flat token files.",
        "their folder",
    )
    counts.add_argument(
        "--separator", type=int, required=True, help="the id that ends a document"
    )
    counts.add_argument("--dtype", default="<u2", help="the NumPy type of a token")
    counts.set_defaults(query=None)
    return parser


if __name__ == "__main__":
    main()
