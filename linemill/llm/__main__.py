"""Run one corpus query and write its result: `python -m linemill.llm QUERY WAREHOUSE OUTPUT`."""

import argparse
from collections.abc import Sequence

from linemill.llm import queries
from linemill.session import start_session
from linemill.storage import files, scratch

QUERIES = (
    queries.page_articles,
    queries.document_quality,
    queries.near_duplicate_components,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.toxicity_scores,
    queries.training_chats,
    queries.bpe_round_trip,
    queries.token_file_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query. Exceptions propagate, so a failed job exits with a non-zero status."""
    parser = argparse.ArgumentParser(prog="linemill.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "sf_dir", metavar="warehouse", help="folder with the corpus tables"
        )
        subparser.add_argument("output", help="a new folder for the rows, as Parquet")
        if query is queries.token_file_index:
            subparser.add_argument(
                "keep", metavar="tokens", help="a new folder for the token files"
            )
    arguments = vars(parser.parse_args(argv))
    query = arguments.pop("query")
    output = arguments.pop("output")

    spark = start_session(f"linemill.llm {query.__name__}")
    files.require_absent(spark, output)
    with scratch.scope(spark):
        query(spark, **arguments).write.parquet(output)


if __name__ == "__main__":
    main()
