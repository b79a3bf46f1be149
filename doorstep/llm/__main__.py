"""Run a named corpus query: ``python -m doorstep.llm NAME DATA_DIR [--save PATH]``."""

import argparse
import inspect
from collections.abc import Sequence

from doorstep.llm import queries
from doorstep.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and show its first rows, or save the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="doorstep.llm", description="Run a corpus query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "data", help="folder that holds the tables as <table>.parquet"
            )
            subparser.add_argument(
                "--save", help="write the result as a new Parquet table here"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(get_session("corpus"), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(50, truncate=40)


if __name__ == "__main__":
    main()
