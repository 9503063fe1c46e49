"""Expressions on channel names and dashboard ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcover.constants import DASH_LOOKALIKES, DASH_SUFFIX, TITLE_PREFIX


def count_column(name: Column | str) -> Column:
    """Count column of a channel: every '-' becomes '_', then '_count' (DT1-B_VAB: DT1_B_VAB_count)."""
    name = F.col(name) if isinstance(name, str) else name
    return F.concat(F.replace(name, F.lit("-"), F.lit("_")), F.lit("_count"))


def count_column_text(name: str) -> str:
    """Python twin of :func:`count_column`, used to name the widened columns."""
    return name.replace("-", "_") + "_count"


def loose_channel(name: Column | str) -> Column:
    """Channel name with outer white space trimmed, look-alike dashes as '-', and lower case.

    Two names that are equal after this are treated as the same channel mistyped by a logger.
    """
    name = F.col(name) if isinstance(name, str) else name
    trimmed = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    dashed = F.translate(trimmed, DASH_LOOKALIKES, "-" * len(DASH_LOOKALIKES))
    return F.lower(dashed)


def dashboard_title(dataset_id: Column | str) -> Column:
    """Dashboard title: the fixed prefix and the dataset id with every '_' as '-'."""
    dataset_id = F.col(dataset_id) if isinstance(dataset_id, str) else dataset_id
    return F.concat(F.lit(TITLE_PREFIX), F.replace(dataset_id, F.lit("_"), F.lit("-")))


def dashboard_id(dataset_id: Column | str) -> Column:
    """Archive object name: the dataset id unchanged, then the fixed suffix."""
    dataset_id = F.col(dataset_id) if isinstance(dataset_id, str) else dataset_id
    return F.concat(dataset_id, F.lit(DASH_SUFFIX))
