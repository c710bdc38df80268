"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from skytally.cli import auditing, collecting, modelling, reporting, storing, streams
from skytally.cli.arguments import Commands
from skytally.session import build_session

_JOBS = tuple(
    module.commands
    for module in (collecting, storing, auditing, reporting, modelling, streams)
)
_ABOUT = "Collect, replicate and analyse weather observations."


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def build_parser(
    registries: Sequence[Commands] = _JOBS, description: str = _ABOUT
) -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser("skytally", description=description)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    parser.add_argument(
        "--setting",
        help="a Spark setting, which also overrides the library's defaults; may be repeated",
        metavar="KEY=VALUE",
        type=_parse_key_value,
        action="append",
        default=[],
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for registry in registries:
        registry.add_to(subparsers)
    return parser


def main(
    argv: Sequence[str] | None = None,
    registries: Sequence[Commands] = _JOBS,
    description: str = _ABOUT,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser(registries, description).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    args.run(build_session(args.master, dict(args.setting)), args)
