"""Apply one corpus operator to the tables in a folder, and write the result to a new Parquet folder."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from candleworks.llm import queries
from candleworks.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named query and print the output row count as JSON."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m candleworks.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:24}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="name")
    parser.add_argument("--input", required=True, help="folder with the corpus tables")
    parser.add_argument("--output", required=True, help="where to write")
    args = parser.parse_args(argv)

    spark = spark or build_session()
    queries_by_name[args.name](spark, args.input).write.parquet(args.output)
    print(json.dumps({"rows": spark.read.parquet(args.output).count()}))


if __name__ == "__main__":
    main()
