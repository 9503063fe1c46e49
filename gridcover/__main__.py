"""Run one report over a folder of tables and print or save its rows.

    python -m gridcover complete_hours /data/grid --out /data/reports/complete_hours
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gridcover.plans.catalog import REPORTS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridcover", description=__doc__)
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("root", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"gridcover-{args.report}").getOrCreate()
    result = REPORTS[args.report](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
