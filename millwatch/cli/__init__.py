"""The ``millwatch`` CLI, with one subcommand per job."""

import logging
from collections.abc import Sequence

from millwatch.cli.arguments import build_parser
from millwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millwatch").setLevel(logging.INFO)
    options.run(
        build_session(f"millwatch {options.command}", dict(options.conf)), options
    )
