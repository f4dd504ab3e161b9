"""Run a corpus query on a directory of tables and write the result as Parquet."""

import argparse

from pyspark.sql import SparkSession

from tickloom.llm import queries

QUERIES = (
    queries.adaptive_quality,
    queries.near_duplicate_components,
    queries.benchmark_leaks,
    queries.personal_data_spans,
    queries.backoff_scores,
    queries.entropy_balanced_mix,
    queries.token_counts,
    queries.huffman_token_files,
    queries.formatted_chats,
    queries.warc_revisits,
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="folder with <name>.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args()
    options.query(SparkSession.builder.getOrCreate(), options.tables).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
