"""CLI entry point: `python -m brackish.llm JOB --data FOLDER [--output FOLDER] [options]`."""

from __future__ import annotations

from collections.abc import Sequence

from brackish import cli
from brackish.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    description = "Prepare a text corpus for training a language model."
    cli.main(argv, cli.build_parser(JOBS, "brackish.llm", description))


if __name__ == "__main__":
    main()
