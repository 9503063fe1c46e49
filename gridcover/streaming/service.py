"""The dashboard job as a standing service: request files are answered as they arrive.

    python -m gridcover.streaming.service /data/grid --requests /data/inbox --progress /data/service \
        --archive /data/dashboards --archive-name grid-dashboards \
        --topic dashboards --topic-path /data/topic --outcomes /data/outcomes --stop /data/inbox.stop

The service runs until the file named by ``--stop`` exists, and then finishes the batch it is at. Started
again, it goes on where it stopped: every request file is answered once. Rules, templates and readings are
read afresh for every batch.
"""

from __future__ import annotations

import argparse
import time
from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcover.dashboard_command import add_job_arguments, job_config
from gridcover.plans import dashboard_job
from gridcover.sources.archive import path_exists
from gridcover.sources.envelopes import read_envelope_lines
from gridcover.streaming.jobs import answer_requests

#: How often the service looks for new files.
EVERY_FEW_SECONDS = MappingProxyType({"processingTime": "5 seconds"})


def start_service(spark: SparkSession, requests_path: str, load_tables: Callable[[], dashboard_job.JobTables],
                  config: dashboard_job.JobConfig, progress_path: str, trigger: Mapping = EVERY_FEW_SECONDS,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Answer the request files (JSON lines) that arrive in ``requests_path`` until the query is stopped.

    ``progress_path`` keeps the checkpoint, and in ``set_aside`` the lines that are no request envelopes.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("line").isNotNull()).select("line")
         .write.mode("overwrite").text(f"{progress_path}/set_aside/batch_id={batch_id}"))
        answer_requests(batch.where(F.col("line").isNull()).drop("line"), batch_id, load_tables(), config)

    return (read_envelope_lines(spark, requests_path, max_files_per_trigger).writeStream
            .option("checkpointLocation", f"{progress_path}/checkpoint")
            .foreachBatch(each_batch).trigger(**trigger).start())


def set_aside_lines(spark: SparkSession, progress_path: str) -> DataFrame:
    """All lines so far that were no request envelopes."""
    return spark.read.schema("line string").text(f"{progress_path}/set_aside/batch_id=*")


def run_until(query: StreamingQuery, told_to_stop: Callable[[], bool], seconds: float = 1.0) -> None:
    """Keep ``query`` running until ``told_to_stop``, then let it finish its batch; a failure is raised."""
    while not told_to_stop():
        if query.awaitTermination(seconds):
            return
    while query.isActive and query.status["isTriggerActive"]:
        time.sleep(seconds / 10)
    query.stop()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridcover.streaming.service", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    add_job_arguments(parser)
    parser.add_argument("--requests", required=True, help="folder where request files arrive")
    parser.add_argument("--progress", required=True, help="folder for the service's progress and unusable lines")
    parser.add_argument("--stop", required=True, help="file whose existence stops the service")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("gridcover-dashboard-service").getOrCreate()
    query = start_service(spark, args.requests, lambda: dashboard_job.load_tables(spark, args.root),
                          job_config(args), args.progress)
    run_until(query, lambda: path_exists(args.stop))


if __name__ == "__main__":
    main()
