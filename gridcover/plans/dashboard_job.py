"""The dashboard job: every request becomes a status and, when possible, an archived dashboard
and a notification.

Order of work for one batch of requests:

1. Intake: decode, validate and resolve every request; only requested, catalogued tables are
   scanned afterwards (a semi-join that prunes other tables' partitions).
2. Coverage of the requested tables, their first complete hour, and the filled template.
3. Statuses, first match wins: ``bad_envelope``, ``missing_parameter``, ``source_not_found``,
   ``bad_data`` (the table holds a time that can't be read; only readings with text for times can),
   ``no_complete_bucket``, ``bad_template``, ``ok``. The result is materialised in the shared
   checkpoint folder, so the sinks below read one fixed result even if executors are lost.
4. Archive: one file per ``dash_id`` holding the document of its greatest ok ``request_id``.
   If this fails the job fails and nothing is published.
5. Notifications: one message per ok request, published only after the archive commit.
6. Outcomes: one row per request, written as a table.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.constants import DEFAULT_TEMPLATE, KEY
from gridcover.operators import counts, dashboards, intake
from gridcover.plans.model import CoverageModel
from gridcover.session import cut_lineage
from gridcover.sources import archive as archive_sink
from gridcover.sources import tables, topic as topic_sink
from gridcover.sources.deliveries import with_utc_times

OUTCOME_COLUMNS = ["request_id", *KEY, "status", "dash_id"]


class JobTables(NamedTuple):
    """What requests are judged by."""

    readings: DataFrame
    source_tables: DataFrame
    channel_rules: DataFrame
    templates: DataFrame


def load_tables(spark: SparkSession, root: str) -> JobTables:
    """The job's tables as they are stored in ``root`` now."""
    return JobTables(*(tables.read_table(spark, root, name) for name in JobTables._fields))


@dataclass(frozen=True)
class JobConfig:
    """Where the job writes, and what it names.

    ``archive_path`` is the archive folder and ``archive_name`` the name messages give for it;
    ``topic`` is the topic name and ``topic_path`` the folder that backs it; ``outcome_path`` is
    the outcome table. ``bad_data_path`` is the table of unreadable times per refused table, if wanted.
    """

    archive_path: str
    archive_name: str
    topic: str
    topic_path: str
    outcome_path: str
    template_name: str = DEFAULT_TEMPLATE
    bad_data_path: str | None = None


def evaluate(requests: DataFrame, readings: DataFrame, source_tables: DataFrame,
             channel_rules: DataFrame, templates: DataFrame,
             template_name: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Every request with its ids, status, ``dash_id`` (when ok) and ``document`` (when ok)."""
    return _evaluate(requests, readings, source_tables, channel_rules, templates, template_name)[0]


def _evaluate(requests: DataFrame, readings: DataFrame, source_tables: DataFrame,
              channel_rules: DataFrame, templates: DataFrame,
              template_name: str) -> tuple[DataFrame, CoverageModel]:
    # Intake is small (one row per request) and used twice; it is written once so the decoding
    # runs once, and so the scan below can prune the partitions of unrequested tables.
    checked = cut_lineage(intake.request_intake(requests, source_tables), "intake")
    wanted = intake.requested_keys(checked)
    scanned = intake.restrict_to_keys(with_utc_times(readings), wanted)
    model = CoverageModel(scanned, source_tables, channel_rules)
    spoilt = counts.spoilt_tables(model.name_counts).select(*KEY, F.lit(True).alias("spoilt"))
    attached = dashboards.template_attachment(checked, model.first_complete, templates, template_name)
    rendered = dashboards.rendered_dashboards(attached).select("request_id", "dash_id", "document",
                                                               "error")
    joined = checked.join(rendered, "request_id", "left").join(spoilt, KEY, "left")
    status = (F.when(F.col("intake_status").isNotNull(), F.col("intake_status"))
              .when(F.col("spoilt"), F.lit("bad_data"))
              .when(F.col("dash_id").isNull(), F.lit("no_complete_bucket"))
              .when(F.col("error").isNotNull(), F.col("error"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    return joined.select("request_id", *KEY, status.alias("status"),
                         F.when(ok, F.col("dash_id")).alias("dash_id"),
                         F.when(ok, F.col("document")).alias("document")), model


def run(requests: DataFrame, readings: DataFrame, source_tables: DataFrame,
        channel_rules: DataFrame, templates: DataFrame, config: JobConfig,
        batch_id: str | int = 0, earlier: DataFrame | None = None) -> DataFrame:
    """Run the whole job on ``requests`` and return the outcome rows as written.

    Archive files are replaced, but not those that a greater request id of the ``earlier`` outcomes asked for.
    """
    spark = requests.sparkSession
    evaluated, model = _evaluate(requests, readings, source_tables, channel_rules, templates,
                                 config.template_name)
    results = cut_lineage(evaluated)
    ok = results.where(F.col("status") == "ok")
    winners = dashboards.archive_winners(ok)
    if earlier is not None:
        newest = earlier.where(F.col("status") == "ok").groupBy("dash_id").agg(F.max("request_id").alias("newest"))
        winners = (winners.join(newest, "dash_id", "left")
                   .where(F.col("newest").isNull() | (F.col("newest") < F.col("request_id"))))
    archive_sink.write_archive(winners, config.archive_path)
    messages = dashboards.notification_messages(ok, config.archive_name, config.topic)
    topic_sink.publish(messages, config.topic_path, batch_id)
    if config.bad_data_path:
        (counts.spoilt_tables(model.name_counts).write.mode("overwrite")
         .parquet(f"{config.bad_data_path}/batch_id={batch_id}"))
    outcomes = results.select(*OUTCOME_COLUMNS, "document")
    outcomes.write.mode("overwrite").parquet(f"{config.outcome_path}/batch_id={batch_id}")
    return read_outcomes(spark, config.outcome_path)


_OUTCOMES_SCHEMA = ("request_id bigint, project_id string, dataset_id string, table_id string, "
                    "status string, dash_id string, document string, batch_id string")


def read_outcomes(spark: SparkSession, path: str, before: int | None = None, documents: bool = False) -> DataFrame:
    """Outcome rows written under ``path``, those of numbered batches below ``before`` if given.

    With ``documents``, each ok row has the dashboard document that it was answered with.
    """
    rows = spark.read.schema(_OUTCOMES_SCHEMA).option("basePath", path).parquet(f"{path}/batch_id=*")
    if before is not None:
        rows = rows.where(F.col("batch_id").try_cast("bigint") < before)
    return rows.select(*OUTCOME_COLUMNS, *(["document"] if documents else []))


def run_on_tables(spark: SparkSession, root: str, config: JobConfig) -> DataFrame:
    """Run the job on the ``requests`` table and the other tables stored in ``root``."""
    return run(tables.requests(spark, root), *load_tables(spark, root), config)
