"""Command line: run one query over a folder of input tables and write its result.

    python -m tessera list
    python -m tessera run QUERY INPUT_FOLDER OUTPUT_FOLDER [--format parquet|json|csv]
    python -m tessera load-drawings TEXT_FILES OUTPUT_FOLDER
    python -m tessera answer-requests REQUEST_FOLDER INPUT_FOLDER OUTPUT_FOLDER

``load-drawings`` parses files of JSON lines and says how many lines it loaded and set aside.
``answer-requests`` writes one JSON response for each request file, subfolders included.

The Spark session comes from the environment (spark-submit settings or defaults).
"""

from __future__ import annotations

import argparse
import sys

from tessera.plans import football, links, requests, sketches
from tessera.sources.text import read_lines, read_request_files, write_responses

MODULES = (football, links, requests, sketches)
NOT_QUERIES = {"load", "materialize", "edges", "stored_edges", "facts", "profiles", "chemistry", "routed",
               "converged_run", "age_model", "parsed_drawings", "ratings_at_request_dates",
               "build_player_match_stats", "build_player_profiles", "build_player_chemistry",
               "write_facts", "read_facts", "new_run_dir", "write_lines", "write_ranks",
               "write_responses", "write_country_counts", "adjacency_lines", "mean_lines",
               "pair_count_lines", "DrawingLoad", "write_drawings", "results"}


def available() -> dict:
    """Query functions taking (spark, folder), by name."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and name not in NOT_QUERIES \
                    and getattr(fn, "__module__", "") == module.__name__:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("query")
    run.add_argument("input")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    drawings = sub.add_parser("load-drawings")
    drawings.add_argument("files")
    drawings.add_argument("output")
    answer = sub.add_parser("answer-requests")
    answer.add_argument("files")
    answer.add_argument("input")
    answer.add_argument("output")
    args = parser.parse_args(argv)
    queries = available()
    if args.command == "list":
        print("\n".join(sorted(queries)))
        return 0
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tessera-{getattr(args, 'query', args.command)}").getOrCreate()
    if args.command == "load-drawings":
        done = sketches.write_drawings(read_lines(spark, args.files), args.output)
        print(f"{done.loaded} lines loaded, {done.set_aside} set aside")
        return 0
    if args.command == "answer-requests":
        write_responses(requests.results(spark, args.input, read_request_files(spark, args.files)), args.output)
        return 0
    df = queries[args.query](spark, args.input)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
