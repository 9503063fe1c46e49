"""Dashboard reports and jobs over the stored tables, each a function of ``(spark, root)``.

Jobs that write (archive, topic, outcome and history tables) write into a new folder of the
cluster's shared checkpoint location for each call, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover import dashboard_command
from gridcover.constants import DEFAULT_TEMPLATE, KEY
from gridcover.operators import dashboards, intake
from gridcover.plans import dashboard_job
from gridcover.plans import dashboard_refresh as refresh_job
from gridcover.plans.model import CoverageModel
from gridcover.session import cut_lineage, run_folder
from gridcover.sources import archive as archive_sink
from gridcover.sources import tables, topic as topic_sink

# Names the announcement gives for the archive and the topic it goes to.
ARCHIVE_NAME = "grid-dashboard-archive"
TOPIC = "grid-dashboards"


def _config(spark: SparkSession, name: str) -> dashboard_job.JobConfig:
    base = run_folder(spark, name)
    return dashboard_job.JobConfig(archive_path=f"{base}/archive", archive_name=ARCHIVE_NAME,
                                   topic=TOPIC, topic_path=f"{base}/topic",
                                   outcome_path=f"{base}/outcomes")


def display_range(spark: SparkSession, root: str) -> DataFrame:
    """Each table's first complete hour as the dashboard's display range text."""
    return dashboards.display_range(CoverageModel.from_tables(spark, root).first_complete)


def dashboard_names(spark: SparkSession, root: str) -> DataFrame:
    """Each valid request's dashboard title and archive file name."""
    checked = intake.validate_requests(intake.decode_requests(tables.requests(spark, root)))
    return dashboards.dashboard_names(checked.where(F.col("status").isNull()))


def _attached(spark: SparkSession, root: str, template_name: str = DEFAULT_TEMPLATE) -> DataFrame:
    checked = cut_lineage(intake.request_intake(tables.requests(spark, root),
                                                tables.source_tables(spark, root)), "intake")
    scanned = intake.restrict_to_keys(tables.readings(spark, root), intake.requested_keys(checked))
    model = CoverageModel(scanned, tables.source_tables(spark, root), tables.channel_rules(spark, root))
    return dashboards.template_attachment(checked, model.first_complete,
                                          tables.templates(spark, root), template_name)


def template_attachment(spark: SparkSession, root: str) -> DataFrame:
    """Requests that have a first complete hour, paired with the configured template."""
    return _attached(spark, root)


def panel_queries(spark: SparkSession, root: str) -> DataFrame:
    """Every panel query of each request's dashboard with the dataset id filled in."""
    return dashboards.panel_queries(_attached(spark, root))


def rendered_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """The filled dashboard document of each request, or why it could not be filled."""
    return dashboards.rendered_dashboards(_attached(spark, root))


def template_check(spark: SparkSession, root: str) -> DataFrame:
    """Shape check of every stored template."""
    return dashboards.template_check(tables.templates(spark, root))


def _results(spark: SparkSession, root: str) -> DataFrame:
    return dashboard_job.evaluate(tables.requests(spark, root), tables.readings(spark, root),
                                  tables.source_tables(spark, root),
                                  tables.channel_rules(spark, root), tables.templates(spark, root))


def notification_messages(spark: SparkSession, root: str) -> DataFrame:
    """The announcement message of each request whose dashboard was archived."""
    ok = _results(spark, root).where(F.col("status") == "ok")
    return dashboards.notification_messages(ok, ARCHIVE_NAME, TOPIC)


def archive_write(spark: SparkSession, root: str) -> DataFrame:
    """Write every rendered dashboard as one archive file and list the files written."""
    config = _config(spark, "archive-write")
    ok = cut_lineage(_results(spark, root).where(F.col("status") == "ok"))
    winners = dashboards.archive_winners(ok)
    archive_sink.write_archive(winners, config.archive_path)
    written = archive_sink.read_archive(spark, config.archive_path)
    return (written.join(winners.select("dash_id", "request_id"), "dash_id")
            .select("dash_id", "request_id", "bytes"))


def notification_publish(spark: SparkSession, root: str) -> DataFrame:
    """Archive the dashboards, then publish one message per ok request; return what was published."""
    config = _config(spark, "notification-publish")
    ok = cut_lineage(_results(spark, root).where(F.col("status") == "ok"))
    archive_sink.write_archive(dashboards.archive_winners(ok), config.archive_path)
    topic_sink.publish(dashboards.notification_messages(ok, ARCHIVE_NAME, TOPIC), config.topic_path, 0)
    return topic_sink.read_messages(spark, config.topic_path)


def dashboard_job_batch(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch job over the stored requests; returns one outcome row per request."""
    return dashboard_job.run_on_tables(spark, root, _config(spark, "dashboard-job"))


def dashboard_job_command(spark: SparkSession, root: str) -> DataFrame:
    """Run the job by its command with the French template; return each archived file and who asked for it.

    One row per dashboard file: its text, the outcome rows that name it, and the messages about it.
    """
    base = run_folder(spark, "dashboard-command")
    dashboard_command.main([root, "--template", "bus_b_baseline_fr.json", "--archive", f"{base}/archive",
                            "--archive-name", ARCHIVE_NAME, "--topic", TOPIC, "--topic-path", f"{base}/topic",
                            "--outcomes", f"{base}/outcomes"])
    requests = (dashboard_job.read_outcomes(spark, f"{base}/outcomes").where("status = 'ok'")
                .groupBy("dash_id").agg(F.count(F.lit(1)).alias("requests")))
    value = F.from_json("value", "archive_bucket string, dash_id string")
    messages = (topic_sink.read_messages(spark, f"{base}/topic").where(F.col("topic") == TOPIC)
                .select(value.alias("v")).where(F.col("v.archive_bucket") == ARCHIVE_NAME)
                .groupBy("v.dash_id").agg(F.count(F.lit(1)).alias("messages")))
    files = archive_sink.read_archive(spark, f"{base}/archive").select("dash_id", "document")
    zero = F.lit(0).cast("bigint")
    return (files.join(requests, "dash_id", "left").join(messages, "dash_id", "left")
            .select("dash_id", "document", F.coalesce("requests", zero).alias("requests"),
                    F.coalesce("messages", zero).alias("messages")))


def outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard requests by project and status, with distinct messages."""
    outcomes = _results(spark, root).select("request_id", "project_id", "status")
    joined = outcomes.join(tables.requests(spark, root).select("request_id", "message_id"), "request_id")
    return joined.groupBy("project_id", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("message_id").alias("distinct_messages"))


def archive_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored version of each dashboard name."""
    return dashboards.archive_latest_versions(tables.dashboard_archive(spark, root))


def archive_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard names that several tables map to."""
    return dashboards.archive_name_collisions(_results(spark, root).where(F.col("status") == "ok"))


def dashboard_archive_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Write the archive history with this run's dashboards as new versions; return the current archive."""
    ok = cut_lineage(_results(spark, root).where(F.col("status") == "ok"))
    written_at = dt.datetime.now(dt.timezone.utc)
    history = dashboards.with_new_versions(
        tables.dashboard_archive(spark, root), ok.select("request_id", "dash_id", "document"), written_at)
    return dashboards.current_archive(cut_lineage(history, "dashboard-archive"), written_at)


def archive_history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Write the archive history again with only the newest version of each name, and read it back.

    The compacted table is a new folder, so a failed run leaves the old history as it was.
    """
    return cut_lineage(dashboards.compacted(tables.dashboard_archive(spark, root)), "dashboard-archive")


def dashboard_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Archived dashboards whose display range no longer matches their data's first complete hour."""
    first = CoverageModel.from_tables(spark, root).first_complete
    return dashboards.dashboard_staleness(tables.dashboard_archive(spark, root), first)


def stale_dashboard_requests(spark: SparkSession, root: str) -> DataFrame:
    """Request envelopes that regenerate stale dashboards.

    One well-formed request per table, catalogued and holding a complete hour, whose dataset's
    newest archived dashboard shows a range other than its current first complete hour.
    Feeding these to the dashboard job rewrites exactly the out-of-date files.
    """
    first = CoverageModel.from_tables(spark, root).first_complete
    stale = (dashboards.dashboard_staleness(tables.dashboard_archive(spark, root), first)
             .where(F.col("reason") == "range_changed").select("dataset_id").distinct())
    targets = (first.join(stale, "dataset_id", "left_semi")
               .join(tables.source_tables(spark, root).select(*KEY), KEY, "left_semi"))
    return intake.backfill_requests(targets.select(*KEY))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the archive history up to date; return what was done for each dashboard name."""
    base = run_folder(spark, "dashboard-refresh")
    config = refresh_job.RefreshConfig(versions_path=f"{base}/versions", archive_name=ARCHIVE_NAME, topic=TOPIC,
                                       topic_path=f"{base}/topic")
    return refresh_job.refresh(tables.dashboard_archive(spark, root), dashboard_job.load_tables(spark, root), config,
                               "first", dt.datetime.now(dt.timezone.utc))
