"""Run a corpus operator on a directory of tables and publish the result as a Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from caseload.llm.queries import QUERIES
from caseload.session import get_session
from caseload.sources import versions
from caseload.sources.tables import publish_table


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="caseload.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("name", choices=sorted(queries_by_name))
    parser.add_argument(
        "data_dir",
        help="the folder of documents.parquet, benchmark.parquet and pages.parquet",
    )
    parser.add_argument("target")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session(args.master)
    publish_table(queries_by_name[args.name](spark, args.data_dir), args.target)
    print(versions.require_current(spark, args.target))


if __name__ == "__main__":
    main()
