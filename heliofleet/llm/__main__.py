"""Command-line interface: ``python -m heliofleet.llm <query> <folder> <output>``."""

import argparse
from collections.abc import Sequence

from heliofleet.llm.queries import QUERIES
from heliofleet.session import build_session
from heliofleet.sinks.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a predefined corpus query and write its result."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser("heliofleet.llm", description=main.__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "folder", help="folder with the corpus's tables, as <table>.parquet"
    )
    parser.add_argument(
        "output", help="new destination ending in .csv, .json or .parquet"
    )
    args = parser.parse_args(argv)
    write_table(queries_by_name[args.query](build_session(), args.folder), args.output)


if __name__ == "__main__":
    main()
