"""The arguments of each subcommand."""

import os
import re
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import datetime, timedelta

from millwatch.cli import commands
from millwatch.functions.times import DAY, HOUR, MINUTE, SECOND, as_utc, utc_now
from millwatch.plans.reports import REPORTS
from millwatch.queries.registry import QUERIES
from millwatch.schemas import PLANT_LOG_SCHEMAS
from millwatch.sources.tables import DEFAULT_FORMAT
from millwatch.sources.topics import DEFAULT_TOPIC

LAKE_ENV_VAR = "MILLWATCH_LAKE"

_DURATION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def duration(text: str) -> timedelta:
    """A positive length of time such as ``30s``, ``5m``, ``1h`` or ``2d``."""
    match = re.fullmatch(r"([1-9]\d*)([smhd])", text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is no duration like 30s, 5m, 1h or 2d")
    return int(match[1]) * _DURATION_UNITS[match[2]]


def moment(text: str) -> datetime:
    """An ISO-8601 time as UTC, which it is taken to be if it has no offset."""
    return as_utc(datetime.fromisoformat(text))


def setting(text: str) -> tuple[str, str]:
    """The two sides of ``KEY=VALUE``."""
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def build_parser() -> ArgumentParser:
    """The parser of all subcommands; its result's ``run`` is the chosen one's function."""
    parser = ArgumentParser(
        prog="millwatch", description="Factory machine telemetry on Spark."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )

    def command(
        run: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = subcommands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        _add_key_value_arg(sub, "--conf", "a Spark setting")
        for add_group in groups:
            add_group(sub)
        return sub

    sub = command(commands.ingest, _lake, _source, _trigger)
    sub.add_argument(
        "--compact-after", type=int, metavar="N", help="compact every N batches"
    )
    sub.add_argument(
        "--start",
        choices=("newest", "earliest"),
        default="newest",
        help="the offsets of a first start (default: %(default)s)",
    )

    command(commands.backfill, _lake).add_argument(
        "archive", help="the topic recorded as Parquet"
    )

    command(commands.silver, _lake, _run_time, _extent, _enrichment)

    sub = command(commands.gold, _lake, _run_time, _extent)
    sub.add_argument(
        "--exact-window",
        action="store_true",
        help="do not widen the lookback to a whole hour",
    )

    sub = command(commands.refresh, _lake, _run_time, _enrichment)
    _add_duration_arg(sub, "--lookback", "1h", "how far back the run reads")

    command(commands.run, _lake, _source, _run_time, _extent)

    sub = command(commands.follow, _lake, _source)
    _add_duration_arg(sub, "--every", "10s", "time between micro-batches")
    _add_duration_arg(sub, "--silver-every", "1m", "time between silver runs")
    _add_duration_arg(sub, "--gold-every", "5m", "time between gold runs")
    _add_duration_arg(
        sub, "--compact-every", "1h", "time between compactions of bronze"
    )
    _add_duration_arg(sub, "--lookback", "1h", "how far back each run reads")

    command(commands.correct, _lake, _input, _run_time, _enrichment)

    sub = command(commands.import_events, _lake, _input, _run_time)
    sub.add_argument(
        "--logger", action="store_true", help="the rows are raw logger readings"
    )

    sub = command(commands.compact, _lake, _period)
    sub.add_argument("layer", choices=("bronze", "silver", "gold"))
    sub.add_argument(
        "--target-mb", type=int, default=128, help="file size (default: %(default)s)"
    )

    sub = command(commands.expire, _lake)
    sub.add_argument("cutoff", type=moment, help="rows from this time on stay")
    sub.add_argument(
        "--to", metavar="PATH", help="the archive table (default: within the lake)"
    )

    sub = command(commands.migrate, _lake)
    sub.add_argument("target", help="the base path of the new lake")
    sub.add_argument("target_format", help="its file format, such as orc")

    command(commands.screen, _lake, _source)
    command(commands.replay, _source, _output)
    command(commands.publish, _input, _sink)
    command(commands.load_catalogue, _lake).add_argument(
        "path", help="a CSV file or folder"
    )
    command(commands.load_log, _lake, _input).add_argument(
        "log", choices=PLANT_LOG_SCHEMAS
    )
    command(commands.export_catalogue, _lake).add_argument(
        "path", help="the folder to replace"
    )
    command(commands.train, _lake, _run_time)

    sub = command(commands.live, _lake, _source, _trigger)
    sub.add_argument(
        "table", choices=commands.LIVE_TABLES, metavar="TABLE", help="%(choices)s"
    )

    sub = command(commands.report, _lake, _run_time, _period)
    sub.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="%(choices)s"
    )

    sub = command(commands.query, _output)
    sub.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    sub.add_argument("data", help="the folder with the recorded tables")
    return parser


def _lake(parser: ArgumentParser) -> None:
    default = os.environ.get(LAKE_ENV_VAR)
    parser.add_argument(
        "--lake",
        default=default,
        required=not default,
        metavar="PATH",
        help=f"base path of all tables (default: ${LAKE_ENV_VAR})",
    )
    parser.add_argument(
        "--table-format",
        default=DEFAULT_FORMAT,
        help="their file format (default: %(default)s)",
    )


def _source(parser: ArgumentParser) -> None:
    _topic(parser, with_archive=True)


def _sink(parser: ArgumentParser) -> None:
    _topic(parser, with_archive=False)


def _topic(parser: ArgumentParser, with_archive: bool) -> None:
    kinds = parser.add_mutually_exclusive_group(required=True)
    kinds.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    kinds.add_argument(
        "--text-folder", metavar="PATH", help="files with one message per line"
    )
    if with_archive:
        kinds.add_argument(
            "--archive", metavar="PATH", help="a topic recorded as Parquet"
        )
    parser.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="Kafka topic (default: %(default)s)"
    )
    _add_key_value_arg(
        parser, "--topic-option", "an option of Spark's connector or file source"
    )


def _trigger(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=duration,
        metavar="DURATION",
        help="keep running with this time between micro-batches (default: catch up, then stop)",
    )


def _run_time(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--at",
        type=moment,
        default=utc_now(),
        metavar="TIME",
        help="run as of (default: now)",
    )


def _period(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--since", type=moment, metavar="TIME", help="leave out earlier events"
    )


def _extent(parser: ArgumentParser) -> None:
    _add_duration_arg(parser, "--lookback", "1h", "how far back the run reads")
    parser.add_argument(
        "--rebuild", action="store_true", help="redo the whole history instead"
    )


def _enrichment(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--enrich", action="store_true", help="add the catalogue's columns"
    )


def _input(parser: ArgumentParser) -> None:
    parser.add_argument("path", help="the rows to read")
    parser.add_argument(
        "--format", default="parquet", help="their format (default: %(default)s)"
    )
    _add_key_value_arg(parser, "--read-option", "an option of Spark's reader")


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder for all rows (default: print the first)",
    )


def _add_duration_arg(
    parser: ArgumentParser, flag: str, default: str, meaning: str
) -> None:
    explanation = f"{meaning} (default: {default})"
    parser.add_argument(
        flag, type=duration, default=default, metavar="DURATION", help=explanation
    )


def _add_key_value_arg(parser: ArgumentParser, flag: str, meaning: str) -> None:
    parser.add_argument(
        flag,
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=meaning,
    )
