"""Filling a dashboard template, a JSON document of open shape.

Spark's JSON functions drop undeclared fields or reorder keys, and cannot reproduce a document's
own formatting. The edit is therefore a small Python helper applied per request in Arrow batches:
it parses the template, substitutes the dataset id in top-level panel queries, sets the display
range and title, and serialises with four-space indentation and ASCII escapes.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcover.constants import PLACEHOLDER

RENDERED_TYPE = T.StructType([
    T.StructField("document", T.StringType()),
    T.StructField("error", T.StringType()),
])

BAD_TEMPLATE = "bad_template"


def render_document(template: str | None, dataset_id: str, time_from: str, time_to: str,
                    title: str) -> tuple[str | None, str | None]:
    """``(document, error)`` for one request; the error is ``bad_template`` when the shape is wrong.

    Only ``rawSql`` of targets of top-level panels, ``time.from``, ``time.to`` and ``title`` change;
    a missing ``title`` is added as the last key. Key order and values are kept.
    """
    if template is None:
        return None, BAD_TEMPLATE
    try:
        doc = json.loads(template)
    except (ValueError, RecursionError):
        return None, BAD_TEMPLATE
    try:
        for panel in doc["panels"]:
            for target in panel["targets"]:
                if "rawSql" in target:
                    target["rawSql"] = target["rawSql"].replace(PLACEHOLDER, dataset_id)
        doc["time"]["from"] = time_from
        doc["time"]["to"] = time_to
        doc["title"] = title
    except (KeyError, TypeError, AttributeError, IndexError):
        return None, BAD_TEMPLATE
    try:
        return json.dumps(doc, indent=4), None
    except RecursionError:
        return None, BAD_TEMPLATE


def _render_batch(template: pd.Series, dataset_id: pd.Series, time_from: pd.Series,
                  time_to: pd.Series, title: pd.Series) -> pd.DataFrame:
    rows = [render_document(None if pd.isna(t) else t, d, f, to, ti)
            for t, d, f, to, ti in zip(template, dataset_id, time_from, time_to, title)]
    return pd.DataFrame(rows, columns=["document", "error"])


# Non-deterministic only so the optimiser never duplicates the call into pushed-down filters.
render_documents = F.pandas_udf(_render_batch, RENDERED_TYPE).asNondeterministic()


def template_shape(template: str | None) -> tuple[str, bool | None, int | None]:
    """``(status, has_title, placeholder_targets)`` of one template.

    ``ok`` needs one JSON object with a ``time`` object and a ``panels`` list of objects, each with
    a ``targets`` list of objects whose ``rawSql``, where present, is a string.
    """
    try:
        doc = json.loads(template) if template is not None else None
    except (ValueError, RecursionError):
        doc = None
    if not isinstance(doc, dict):
        return BAD_TEMPLATE, None, None
    has_title = "title" in doc
    panels = doc.get("panels")
    ok = isinstance(doc.get("time"), dict) and isinstance(panels, list)
    placeholders = 0
    if ok:
        for panel in panels:
            targets = panel.get("targets") if isinstance(panel, dict) else None
            if not isinstance(targets, list):
                ok = False
                break
            for target in targets:
                if not isinstance(target, dict):
                    ok = False
                    break
                if "rawSql" in target:
                    if not isinstance(target["rawSql"], str):
                        ok = False
                        break
                    placeholders += PLACEHOLDER in target["rawSql"]
            if not ok:
                break
    if not ok:
        return BAD_TEMPLATE, has_title, None
    return "ok", has_title, placeholders


PANEL_QUERIES_TYPE = T.ArrayType(T.StructType([
    T.StructField("panel_index", T.IntegerType()),
    T.StructField("target_index", T.IntegerType()),
    T.StructField("raw_sql", T.StringType()),
]))


def whole_characters(text: str) -> str:
    """``text`` with half characters, which JSON escapes can form, as replacement characters."""
    return "".join("\ufffd" if "\ud800" <= c <= "\udfff" else c for c in text)


def panel_query_list(template: str | None, dataset_id: str) -> list[dict]:
    """Every string ``rawSql`` of top-level panel targets, in document order, with the dataset id.

    The template is parsed exactly as :func:`render_document` parses it, so the listed queries
    are the ones a rendered document holds.
    """
    try:
        doc = json.loads(template) if template is not None else None
    except (ValueError, RecursionError):
        return []
    panels = doc.get("panels") if isinstance(doc, dict) else None
    if not isinstance(panels, list):
        return []
    out = []
    for pi, panel in enumerate(panels):
        targets = panel.get("targets") if isinstance(panel, dict) else None
        if not isinstance(targets, list):
            continue
        for ti, target in enumerate(targets):
            if isinstance(target, dict) and isinstance(target.get("rawSql"), str):
                out.append({"panel_index": pi, "target_index": ti,
                            "raw_sql": whole_characters(target["rawSql"].replace(PLACEHOLDER, dataset_id))})
    return out


def _panel_batch(template: pd.Series, dataset_id: pd.Series) -> pd.Series:
    return pd.Series([panel_query_list(None if pd.isna(t) else t, d)
                      for t, d in zip(template, dataset_id)])


# Non-deterministic only so the optimiser never duplicates the call.
panel_queries_of = F.pandas_udf(_panel_batch, PANEL_QUERIES_TYPE).asNondeterministic()


SHAPE_TYPE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("has_title", T.BooleanType()),
    T.StructField("placeholder_targets", T.LongType()),
])


@F.pandas_udf(SHAPE_TYPE)
def template_shapes(template: pd.Series) -> pd.DataFrame:
    rows = [template_shape(None if pd.isna(t) else t) for t in template]
    return pd.DataFrame(rows, columns=SHAPE_TYPE.fieldNames()).astype(
        {"has_title": "boolean", "placeholder_targets": "Int64"})
