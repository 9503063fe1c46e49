"""Dashboards: display range, names, template pairing, panel queries, documents and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.constants import DASH_SUFFIX, KEY
from gridcover.functions.documents import panel_queries_of, render_documents, template_shapes
from gridcover.functions.names import dashboard_id, dashboard_title
from gridcover.functions.timecols import display_text, one_hour


def display_range(first_complete: DataFrame) -> DataFrame:
    """First complete hour of each table as dashboard range text, one hour long."""
    return first_complete.select(*KEY, "first_ts",
                                 display_text("first_ts").alias("time_from"),
                                 display_text(F.col("first_ts") + one_hour()).alias("time_to"))


def dashboard_names(requests: DataFrame) -> DataFrame:
    """Requests with their dashboard ``title`` and archive name ``dash_id``."""
    return requests.select("request_id", *KEY, dashboard_title("dataset_id").alias("title"),
                           dashboard_id("dataset_id").alias("dash_id"))


def template_attachment(intake: DataFrame, first_complete: DataFrame, templates: DataFrame,
                        template_name: str) -> DataFrame:
    """Requests that go on and whose table has a complete hour, paired with the named template.

    ``template_name`` is unique in ``templates``, so the broadcast side holds at most one row.
    """
    chosen = (templates.where(F.col("template_name") == template_name)
              .select("template_name", "template"))
    going = intake.where(F.col("intake_status").isNull()).select("request_id", *KEY)
    paired = going.join(first_complete.select(*KEY, "first_ts"), KEY)
    return (paired.withColumn("template_name", F.lit(template_name))
            .join(F.broadcast(chosen), "template_name", "left")
            .select("request_id", *KEY, "first_ts", "template_name", "template"))


def panel_queries(attached: DataFrame) -> DataFrame:
    """Every ``rawSql`` string of every top-level panel target, with the dataset id filled in.

    Templates are parsed once per request with the same parser that fills the documents, so the
    listed queries always agree with the rendered dashboards.
    """
    listed = attached.select("request_id",
                             F.explode(panel_queries_of("template", "dataset_id")).alias("q"))
    return listed.select("request_id", "q.panel_index", "q.target_index", "q.raw_sql")


def rendered_dashboards(attached: DataFrame) -> DataFrame:
    """Filled documents, or ``bad_template`` errors, one row per attached request."""
    ranged = (attached
              .withColumn("time_from", display_text("first_ts"))
              .withColumn("time_to", display_text(F.col("first_ts") + one_hour()))
              .withColumn("title", dashboard_title("dataset_id")))
    rendered = ranged.withColumn("r_", render_documents("template", "dataset_id", "time_from",
                                                         "time_to", "title"))
    return rendered.select("request_id", *KEY, dashboard_id("dataset_id").alias("dash_id"),
                           "r_.document", "r_.error")


def template_check(templates: DataFrame) -> DataFrame:
    """Shape check of every template before use."""
    return (templates.withColumn("s_", template_shapes("template"))
            .select("template_name", "s_.status", "s_.has_title", "s_.placeholder_targets"))


def notification_messages(ok: DataFrame, archive_name: str, topic: str) -> DataFrame:
    """One announcement per ok request: JSON with project_id, archive_bucket and dash_id, in order."""
    value = F.to_json(F.struct("project_id", F.lit(archive_name).alias("archive_bucket"), "dash_id"))
    return ok.select("request_id", "project_id", F.lit(topic).alias("topic"), value.alias("value"))


def archive_winners(documents: DataFrame) -> DataFrame:
    """Per ``dash_id``, the document of the greatest request id: what the archive keeps."""
    return documents.groupBy("dash_id").agg(
        F.max("request_id").alias("request_id"),
        F.max_by("document", "request_id").alias("document"))


def archive_latest_versions(archive: DataFrame) -> DataFrame:
    """Newest stored version of each dashboard name, and how many versions it has."""
    return archive.groupBy("dash_id").agg(
        F.max("archived_at").alias("archived_at"),
        F.max_by("document", "archived_at").alias("document"),
        F.count(F.lit(1)).alias("versions"))


def archive_name_collisions(ok: DataFrame) -> DataFrame:
    """Dashboard names reached by more than one table, since names omit project and table."""
    grouped = ok.groupBy("dash_id").agg(
        F.count_distinct(F.struct(*KEY)).alias("keys"),
        F.count(F.lit(1)).alias("requests"),
        F.max("request_id").alias("winner_request_id"))
    return grouped.where(F.col("keys") > 1)


def with_new_versions(archive: DataFrame, run_documents: DataFrame, written_at) -> DataFrame:
    """The archive history with the run's newest document per name added as a further version."""
    new = archive_winners(run_documents).select(
        "dash_id", F.lit(written_at).cast("timestamp").alias("archived_at"), "document")
    return archive.select(*new.columns).unionByName(new)


def current_archive(history: DataFrame, written_at) -> DataFrame:
    """Per name, the version written at ``written_at`` (origin ``run``), else the newest (``archive``)."""
    from_run = F.col("archived_at") == F.lit(written_at).cast("timestamp")
    newest = history.groupBy("dash_id").agg(F.max(F.struct(from_run.alias("run"), "archived_at", "document")).alias("v"))
    return newest.select("dash_id", "v.document", F.when(F.col("v.run"), "run").otherwise("archive").alias("origin"),
                         "v.archived_at")


def compacted(archive: DataFrame) -> DataFrame:
    """Only the newest version of each name; among equally new ones the greatest document."""
    newest = archive.groupBy("dash_id").agg(F.max(F.struct("archived_at", "document")).alias("v"))
    return newest.select("dash_id", "v.archived_at", "v.document")


def dashboard_staleness(archive: DataFrame, first_complete: DataFrame) -> DataFrame:
    """Archived dashboards whose range no longer matches the first complete hour of their data.

    A name stands for every table whose dataset id it carries. The newest stored version is
    current when its ``time.from`` equals the display start of one of those tables; otherwise
    it is reported with the reason: ``no_complete_hour`` (no such table has one), ``range_changed``
    or ``unreadable`` (no ``time.from`` text in the document).
    """
    latest = archive_latest_versions(archive)
    doc = F.try_parse_json("document")
    versions = latest.select(
        "dash_id", "archived_at",
        F.try_variant_get(doc, "$.time.from", "string").alias("archived_from"),
        F.try_variant_get(doc, "$.time.to", "string").alias("archived_to"),
        F.when(F.col("dash_id").endswith(DASH_SUFFIX),
               F.expr(f"left(dash_id, length(dash_id) - {len(DASH_SUFFIX)})")).alias("dataset_id"))
    current = (display_range(first_complete).groupBy("dataset_id")
               .agg(F.collect_set("time_from").alias("current_from"),
                    F.min("time_from").alias("earliest_from")))
    joined = versions.join(current, "dataset_id", "left")
    reason = (F.when(F.col("archived_from").isNull(), F.lit("unreadable"))
              .when(F.col("current_from").isNull(), F.lit("no_complete_hour"))
              .when(~F.array_contains("current_from", F.col("archived_from")), F.lit("range_changed")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("dash_id", "dataset_id", "archived_at", "archived_from", "archived_to",
                    F.col("earliest_from").alias("current_from"), "reason"))
