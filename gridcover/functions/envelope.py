"""Decoding of request envelopes: base64 of UTF-8 text holding one JSON object with three ids.

Spark's JSON parsers stop at the end of the first value and ignore what follows, so they cannot
tell ``{"a":1}`` from ``{"a":1} junk``. This small helper decodes each envelope with Python's
strict JSON parser instead, in Arrow batches; it runs once per request, never per reading.
"""

from __future__ import annotations

import base64
import binascii
import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcover.constants import KEY

DECODED_TYPE = T.StructType([
    T.StructField("decoded", T.BooleanType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("table_id", T.StringType()),
])


def _reject_constant(name: str):
    raise ValueError(f"not strict JSON: {name}")


def is_text(value: str) -> bool:
    """Whether ``value`` can be written as UTF-8; JSON escapes can also form half characters."""
    return not any("\ud800" <= c <= "\udfff" for c in value)


def decode_envelope(data: str | None) -> tuple[bool, str | None, str | None, str | None]:
    """``(decoded, project_id, dataset_id, table_id)`` of one envelope payload.

    ``decoded`` is true when ``data`` is base64 of UTF-8 text holding exactly one JSON object in
    strict JSON. An id is kept only when its value is a JSON string of whole characters; any other
    value is None, and so counts as missing.
    """
    if not data:
        return False, None, None, None
    try:
        text = base64.b64decode(data, validate=True).decode("utf-8")
        obj = json.loads(text, parse_constant=_reject_constant)
    except (binascii.Error, ValueError, RecursionError):
        return False, None, None, None
    if not isinstance(obj, dict):
        return False, None, None, None
    ids = [obj.get(k) for k in KEY]
    return (True, *[v if isinstance(v, str) and is_text(v) else None for v in ids])


def _decode_batch(data: pd.Series) -> pd.DataFrame:
    rows = [decode_envelope(None if pd.isna(d) else d) for d in data]
    return pd.DataFrame(rows, columns=DECODED_TYPE.fieldNames())


# Marked non-deterministic only so the optimiser evaluates it once per row: filters on its fields
# would otherwise be pushed below the projection with a second copy of the call.
decode_envelopes = F.pandas_udf(_decode_batch, DECODED_TYPE).asNondeterministic()
