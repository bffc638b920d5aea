"""Run one corpus query on a data folder: ``python -m logloom.llm <query> --data <folder>``."""

import argparse

from logloom.llm.queries import QUERIES
from logloom.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="logloom.llm", description="Run a corpus operator on its table."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder with the corpus tables as Parquet"
    )
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of printing some rows",
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit doesn't set it"
    )
    args = parser.parse_args()
    result = QUERIES[args.query](
        build_session(args.master, {"spark.log.level": "ERROR"}), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
