"""Command-line interface: ``coilwatch JOB DATA_DIR [options]``.

Options are generated from each job's keyword-only parameters, so the two stay in sync. The exit
code is 1 when a job raises ``RunFailedError`` to report a missing prerequisite.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime, timezone
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from coilwatch import catalog
from coilwatch.errors import RunFailedError
from coilwatch.session import build_session
from coilwatch.settings import INDIA_TIME, RUN_START_UTC
from coilwatch.sources.chat import http_post
from coilwatch.sources.quotes import url_client

# Parameters that take a callable in Python take a URL template on the command line.
_URL_OPTIONS = {
    "client": (
        "--quote-url",
        url_client,
        "URL of wide CSV, with {tickers}, {first} and {last}",
    ),
    "post": ("--post-url", http_post, "URL to post messages to, with {token}"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    jobs = catalog.discover_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("coilwatch").setLevel(
        logging.ERROR if args.quiet else logging.INFO
    )

    job = jobs[args.job]
    options = {
        option.name: _resolve_option(option.name, option.default, args)
        for option in _get_job_options(job)
    }
    try:
        result_df = job(
            build_session(f"coilwatch {args.job}"), args.data_dir, **options
        )
    except RunFailedError:
        return 1
    if args.save:
        result_df.write.parquet(args.save)
        result_df = result_df.sparkSession.read.parquet(args.save)
    if args.show:
        result_df.orderBy(*result_df.columns[:2]).show(args.show, truncate=60)
    return 0


def build_parser(jobs: dict[str, catalog.Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "coilwatch", description="End-of-day breakout screening."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="a new Parquet table for the result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="print N rows"
        )
        subparser.add_argument("--quiet", action="store_true", help="log errors only")
        for option in _get_job_options(job):
            _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def _get_job_options(job: catalog.Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    """Add the flag for one job parameter; a settings dataclass expands to one flag per field."""
    if is_dataclass(default):
        for field in fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    if name in _URL_OPTIONS:
        flag, factory, help_text = _URL_OPTIONS[name]
        parser.add_argument(
            flag, dest=name, type=factory, metavar="URL", help=help_text
        )
        return

    if get_origin(kind) is UnionType:
        (kind,) = set(get_args(kind)) - {NoneType}
    if kind is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(kind) is Sequence:
        kwargs = {"nargs": "+", "type": _reader(get_args(kind)[0])}
    else:
        kwargs = {"type": _reader(kind)}
    default = _get_cli_defaults().get(name, default)
    help_text = (
        "" if default is None or isinstance(default, tuple) else f"default: {default}"
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def _get_cli_defaults() -> dict[str, Any]:
    """Return CLI overrides of the library defaults: wall-clock dates and strict mode."""
    now = datetime.now(timezone.utc)
    return {
        "run_date": now.astimezone(INDIA_TIME).date(),
        "until": (now - RUN_START_UTC).date(),
        "strict": True,
    }


def _reader(kind: type) -> Callable[[str], Any]:
    """Return a parser for ``kind``. Records, such as sweep settings, use comma-separated fields."""
    if kind in (date, datetime):
        return kind.fromisoformat
    if kind in (int, float, str):
        return kind
    field_types = get_type_hints(kind).values()

    def parse_record(text: str) -> Any:
        return kind(
            *(
                type_(raw)
                for type_, raw in zip(field_types, text.split(","), strict=True)
            )
        )

    return parse_record


def _resolve_option(name: str, default: Any, args: argparse.Namespace) -> Any:
    if not is_dataclass(default):
        return getattr(args, name)
    field_names = [field.name for field in fields(default)]
    return replace(
        default,
        **{
            key: _resolve_option(key, getattr(default, key), args)
            for key in field_names
        },
    )
