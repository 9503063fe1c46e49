"""Every report with reference SQL gives the same rows as DuckDB running that SQL."""

import os

import pytest

from gridcover.plans.catalog import REPORTS
from gridcover.plans.oracle import ORACLE_SQL
from tests.compare import assert_same

CHECKED = sorted(name for name in ORACLE_SQL if name in REPORTS)
JSON_VALUES = {"notification_messages", "notification_publish"}


def _folders(data_dir):
    folders = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(os.path.normpath(data_dir)), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    return folders


def test_every_reference_sql_has_a_report():
    assert not set(ORACLE_SQL) - set(REPORTS)


@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_reference_sql(spark, data_dir, name):
    for folder in _folders(data_dir):
        spark.catalog.clearCache()
        result = REPORTS[name](spark, folder)
        assert_same(result, folder, ORACLE_SQL[name],
                    json_columns=("value",) if name in JSON_VALUES else ())
