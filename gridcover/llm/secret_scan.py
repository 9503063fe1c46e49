"""Credentials in texts, told apart by who owns the places they occur in.

Fixed patterns find assignments, access keys and long hexadecimal strings. Long mixed strings that
fit no pattern are candidates too: over the whole corpus, the hash of every found value is counted
by distinct owners. A value that many owners hold is a copied example; one held by few owners looks
live. Pattern matches always stay; unpatterned strings are reported only if they look live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.llm.texts import filled, steps
from gridcover.session import cut_lineage

KINDS = ("assign", "access", "hex", "mixed")
#: Most distinct owners a value may have and still look like a live credential.
LIVE_OWNERS = 2
#: What a redacted span is replaced with.
MASK = "[REDACTED]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_MIXED = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}")
_SPAN = "array<struct<start: int, kind: int, end: int, value: long>>"


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, value)`` of every match in ``text``, by start, then kind; ends are exclusive."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    for m in _MIXED.finditer(text):
        value = m[0]
        if (re.search("[0-9]", value) and re.search("[A-Z]", value) and re.search("[a-z]", value)
                and len(set(value)) >= 12 and not any(s < m.end() and m.start() < e for s, _, e, _ in found)):
            found.append((m.start(), 3, m.end(), value))
    return sorted(found)


def _joined(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    item = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])
    for batch in steps(batches):
        counts, digests, spans = [[], [], []], [], []
        for text in batch.column("text").to_pylist():
            found = find_spans(text)
            base = [x for x in found if x[1] < 3]
            for kind, column in enumerate(counts):
                column.append(sum(x[1] == kind for x in base))
            digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
            spans.append([{"start": s, "kind": k, "end": e, "value": int.from_bytes(
                hashlib.blake2b(v.encode(), digest_size=8).digest(), "little", signed=True)}
                for s, k, e, v in found])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("text_hash"), batch.column("doc_id"), batch.column("owner"),
             *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()),
             pa.array(spans, pa.list_(item))],
            names=["row", "text_hash", "doc_id", "owner", "n_assign", "n_access", "n_hex", "base_sha256", "found"])


def secret_spans(docs: DataFrame, owner: str = "source", live_owners: int = LIVE_OWNERS,
                 text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its secrets.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (hash of the pattern matches), spans (all
    reported spans as text), n_live and n_copied (reported spans whose value few or many owners
    hold), ``found`` (the reported spans as structs with kind, start and end in code points) and
    text_hash.

    A null or empty text has no spans; a null owner counts as one owner of its own; a repeated row
    is judged on its own; no rows give no rows; columns not named here are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.coalesce(docs[owner].cast("string"), F.lit("\0null")).alias("owner"),
                       filled(docs, text).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    scanned = cut_lineage(rows.mapInArrow(
        _scan, "row long, text_hash long, doc_id long, owner string, n_assign long, n_access long, n_hex long, "
               f"base_sha256 string, found {_SPAN}"), "secret-spans")
    each = scanned.where(F.size("found") > 0).select("row", "owner", F.explode("found").alias("span"))
    owners = (each.select(F.col("span.value").alias("value"), "owner").distinct()
              .groupBy("value").agg(F.count("*").alias("owners")))
    judged = (each.withColumn("value", F.col("span.value")).join(owners, "value")
              .withColumn("live", F.col("owners") <= live_owners)
              .where("live or span.kind < 3"))
    per_row = judged.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("span.start", "span.kind", "span.end", "live"))).alias("found"))
    names = F.array(*map(F.lit, KINDS))
    whole = scanned.drop("found", "owner").join(per_row, "row", "left").withColumn(
        "found", F.coalesce("found", F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean>>")))
    return whole.select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
        F.array_join(F.transform("found", lambda x: F.concat_ws(
            ":", F.get(names, x["kind"]), x["start"], x["end"])), ",").alias("spans"),
        F.size(F.filter("found", lambda x: x["live"])).cast("long").alias("n_live"),
        F.size(F.filter("found", lambda x: ~x["live"])).cast("long").alias("n_copied"),
        "found", "text_hash")


def redact(docs: DataFrame, owner: str = "source", live_owners: int = LIVE_OWNERS,
           text: str = "text") -> DataFrame:
    """``docs`` with every reported span of :func:`secret_spans` replaced by ``MASK``.

    Every row stays, and texts without spans, null texts included, are unchanged. Spans are joined
    back by the hash of the text, since equal texts hold equal spans.
    """
    spans = (secret_spans(docs, owner, live_owners, text).where(F.size("found") > 0)
             .select("text_hash", "found").dropDuplicates(["text_hash"])
             .select(F.col("text_hash").alias("_hash"), F.col("found").alias("_found")))
    joined = docs.withColumn("_hash", F.xxhash64(filled(docs, text))).join(spans, "_hash", "left")
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    masked = F.aggregate("_found", start, lambda state, x: F.struct(
        F.when(x["start"] >= state["at"], F.concat(
            state["out"], F.substr(F.col(text), state["at"] + 1, x["start"] - state["at"]), F.lit(MASK)))
        .otherwise(state["out"]).alias("out"), F.greatest(state["at"], x["end"]).alias("at")),
        lambda state: F.concat(state["out"], F.substr(F.col(text), state["at"] + 1)))
    return joined.withColumn(text, F.when(F.col("_found").isNull(), F.col(text)).otherwise(masked)).select(
        *docs.columns)
