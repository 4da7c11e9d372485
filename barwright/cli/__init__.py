"""The ``barwright`` command-line interface."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from barwright.cli.arguments import build_parser
from barwright.session import build_session

EXIT_BAD_INPUT = 2

log = logging.getLogger("barwright")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code.

    If ``spark`` is not provided, create a session and stop it afterwards.
    """
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    session = spark or build_session(f"barwright {args.command}")
    try:
        args.run(session, args)
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT
    finally:
        if spark is None:
            session.stop()
    return 0
