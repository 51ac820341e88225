"""Command-line interface. Run ``python -m gaugeflow <job> --help`` for a job's usage."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from gaugeflow.cli import batch, learning, queries, streams
from gaugeflow.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gaugeflow", description="Spark jobs for device telemetry."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for command in [
        *batch.commands,
        *streams.commands,
        *learning.commands,
        *queries.commands,
    ]:
        description = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=command.run)
        for flag, kwargs in command.options.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gaugeflow").setLevel(logging.INFO)
    args.run(build_session(f"gaugeflow {args.job}"), args)
