"""gridcover: hourly completeness of power-grid sensor tables, and the dashboards built from it.

A measurement table is a long time series of samples, one row per sample, named by
``KEY = (project_id, dataset_id, table_id)``. The library counts each rule channel's samples per
clock hour, finds the hours in which every required channel has enough samples, and turns the
first such hour of a table into a filled JSON dashboard, an archived file and a notification.

Every step is a plain function from DataFrames to a DataFrame, keyed by ``KEY`` so one Spark job
serves any number of tables and requests, in batch or from a stream.
"""

import sys

from pyspark import cloudpickle

from gridcover.constants import KEY

# Python code that runs on executors (two per-request helpers and the archive writer) is shipped
# with each job by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["KEY"]
