"""Run the dashboard job over a folder of tables, with every output place as an argument.

    python -m gridcover.dashboard_command /data/grid --template bus_b_baseline.json \
        --archive /data/dashboards --archive-name grid-dashboards \
        --topic dashboards --topic-path /data/topic --outcomes /data/outcomes

Each run adds its own outcome rows and messages; archive files of the same name are replaced. A
failed run ends with a non-zero exit status.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import SparkSession

from gridcover.constants import DEFAULT_TEMPLATE
from gridcover.plans import dashboard_job
from gridcover.sources import tables


def add_job_arguments(parser: argparse.ArgumentParser) -> None:
    """Arguments that say what the job reads and where it writes."""
    parser.add_argument("root", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--template", default=DEFAULT_TEMPLATE, help="name of the template to fill")
    parser.add_argument("--archive", required=True, help="folder that receives the dashboard files")
    parser.add_argument("--archive-name", required=True, help="name that messages give for the archive")
    parser.add_argument("--topic", required=True, help="topic of the messages")
    parser.add_argument("--topic-path", required=True, help="folder that holds the topic's messages")
    parser.add_argument("--outcomes", required=True, help="folder of the table of outcomes")


def job_config(args: argparse.Namespace) -> dashboard_job.JobConfig:
    return dashboard_job.JobConfig(
        archive_path=args.archive, archive_name=args.archive_name, topic=args.topic, topic_path=args.topic_path,
        outcome_path=args.outcomes, template_name=args.template)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridcover.dashboard_command", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    add_job_arguments(parser)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("gridcover-dashboards").getOrCreate()
    dashboard_job.run(tables.requests(spark, args.root), *dashboard_job.load_tables(spark, args.root),
                      job_config(args), f"run-{uuid.uuid4().hex}")


if __name__ == "__main__":
    main()
