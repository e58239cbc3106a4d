"""Command-line interface for the corpus queries: `python -m cardloom.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from cardloom.llm import queries
from cardloom.session import start_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m cardloom.llm",
        description="\n".join(
            f"{name:24}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    args = parser.parse_args(argv)
    QUERIES[args.query](start_session(args.master), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
