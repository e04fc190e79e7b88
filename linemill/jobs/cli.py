"""The command line: `python -m linemill <command> ...`. Each command calls one job function."""

import argparse
import logging
from collections.abc import Callable, Sequence

from linemill.graph.search import MAX_HOPS
from linemill.jobs import core, upkeep
from linemill.jobs.checks import OnMalformed
from linemill.jobs.predictors import PREDICTORS
from linemill.plans import catalog
from linemill.session import start_session
from linemill.sources.external import ExternalStore
from linemill.storage import scratch

POSITIONAL_HELP = {
    "path": "input file, folder or glob",
    "output": "output folder",
    "keyspace": "keyspace, database schema or folder",
    "table": "table name",
    "model": "the folder that was given to the query as --keep",
    "cutoff": "a time such as 2024-05-20T12:00",
    "statement": "a SELECT statement",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Errors are not caught, so a failed job ends with a non-zero status."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    if "fail_on_malformed" in arguments:
        fail = arguments.pop("fail_on_malformed")
        quarantine = arguments.pop("quarantine")
        arguments["malformed"] = OnMalformed(fail, quarantine)
    if "store" in arguments:
        arguments["source"] = ExternalStore(
            arguments.pop("store"), dict(arguments.pop("option"))
        )

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("linemill").setLevel(logging.INFO)
    spark = start_session(f"linemill {job.__name__}", dict(arguments.pop("conf")))
    with scratch.scope(spark):
        job(spark, **arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linemill")
    _add_key_value_option(parser, "--conf", "a Spark setting")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *positionals: str, **choices: Sequence[str]):
        summary = job.__doc__.splitlines()[0]
        subparser = commands.add_parser(job.__name__, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for name, values in choices.items():
            subparser.add_argument(
                name, choices=values, metavar=name, help="one of %(choices)s"
            )
        for name in positionals:
            subparser.add_argument(name, help=POSITIONAL_HELP[name])
        return subparser

    _add_core_commands(command)
    _add_maintenance_commands(command)
    return parser


def _add_core_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    command(core.word_count, "path", "output")
    _add_malformed_line_options(command(core.subreddit_average, "path", "output"))
    _add_malformed_line_options(command(core.relative_score, "path", "output"))
    pages = command(core.popular_pages, "path", "output")
    pages.add_argument("--lang", default="en", help="the wiki's language code")
    _add_malformed_line_options(pages)
    command(core.temp_range_df, "path", "output")
    command(core.temp_range_sql, "path", "output")
    _add_malformed_line_options(command(core.log_correlation, "path"))

    table = command(core.table_correlation, "keyspace", "table")
    table.add_argument(
        "--store", default="cassandra", help="or jdbc, catalog or a file format"
    )
    _add_key_value_option(table, "--option", "a connection option of the store")

    search = command(core.shortest_path, "path", "output")
    search.add_argument("source", type=int, help="the node to start from")
    search.add_argument("dest", type=int, help="the node to reach")
    search.add_argument(
        "--max-hops", type=int, default=MAX_HOPS, help="the most links to follow"
    )
    search.add_argument(
        "--resume", action="store_true", help="go on from the saved snapshots"
    )
    _add_malformed_line_options(search)


def _add_maintenance_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    command(upkeep.archive, "path", "output")
    command(upkeep.unused, "path")
    expiry = command(upkeep.expire_requests, "path", "output", "cutoff")
    expiry.add_argument(
        "--free", action="store_true", help="remove this run's superseded files"
    )
    for load in (
        command(upkeep.ingest_feed, "path", "output", feed=list(upkeep.FEEDS)),
        command(upkeep.merge_weather, "path", "output"),
        command(upkeep.refresh_ranges, "path", "output"),
    ):
        load.add_argument(
            "--line-table", action="store_true", help="read a line table, not text"
        )
    validate = command(upkeep.validate, "path", "output")
    validate.add_argument(
        "--fail", action="store_true", help="fail if any line is rejected"
    )
    requests = command(upkeep.load_requests, "path", "output")
    requests.add_argument(
        "--history", help="Parquet requests for a new table to start from"
    )

    stream = command(upkeep.stream, "path", "output", name=list(upkeep.STREAMS))
    stream.add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    stream.add_argument(
        "--text", action="store_true", help="read raw text files, not Parquet"
    )
    stream.add_argument("--batch-size", help="the most input per batch, in bytes")
    _add_job_option(stream, "--source", int, "the source node of hop_distances")

    query = command(upkeep.query, "path", name=sorted(catalog.get_queries()))
    _add_job_option(
        query, "--keep", str, "a folder for the model or files that the query writes"
    )
    for flag in ("--source", "--dest", "--target"):
        _add_job_option(query, flag, int, "a node, for the searches in the link graph")
    predict = command(upkeep.predict, "model", "path", name=list(PREDICTORS))
    for reading in (query, predict, command(upkeep.sql, "statement", "path")):
        reading.add_argument(
            "--output", help="write all rows as Parquet instead of showing a few"
        )


def _add_job_option(
    parser: argparse.ArgumentParser, flag: str, kind: type, meaning: str
) -> None:
    """An option that only some jobs take, and that is passed on only if it is given."""
    parser.add_argument(flag, type=kind, default=argparse.SUPPRESS, help=meaning)


def _add_malformed_line_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--fail-on-malformed", action="store_true", help="fail instead of skipping"
    )
    parser.add_argument(
        "--quarantine", help="a new folder to write the malformed lines to"
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    def key_and_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=meaning,
    )
