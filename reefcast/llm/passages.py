"""Removal of passages that an earlier document already has, exact to the byte.

A byte goes if it lies in a string of `LENGTH` bytes that also starts in a document with a
smaller id. Sorting every suffix of the corpus would move each byte many times, so strings
first find each other by their minimizer: the smallest hash among the 16-byte strings
inside. Equal strings have equal minimizers, and neighbouring strings mostly share theirs,
so a text is a chain of short stretches with one minimizer each. Only stretches whose
minimizer occurs in several documents are sent on, to the task that has all of them, and
there their suffixes are sorted and equal ones take the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefcast.llm.blocks import (
    BLOCK_SCHEMA, ROW_SCHEMA, bucket_count, by_bucket, dealt, gathered, mix, packed, packed_rows, unpacked_rows,
)
from reefcast.llm.columns import free_name, read
from reefcast.llm.suffixes import sort_suffixes
from reefcast.storage import materialize

LENGTH = 50
SEED = 16
# Stretches are cut after so many strings, so that repetitive texts make no long ones.
STRETCH = 64
BROADCAST_BYTES = 64 << 20
# Documents in a batch of shared minimizers.
ANSWERS = 1 << 12
LAST = (1 << 63) - 1
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimizer, first and last start of each stretch of `LENGTH`-byte strings."""
    if len(data) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    h, width = _VALUE[data], 1
    while width < SEED:
        h = h[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + h[width:]
        width *= 2
    least, width, window = mix(h), 1, LENGTH - SEED + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    lengths = np.diff(np.append(first, len(least)))
    parts = -(-lengths // STRETCH)
    if parts.max() > 1:
        inside = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(first, parts) + inside * STRETCH
    return least[first], first, np.append(first[1:], len(least)) - 1


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _shared(docs: DataFrame) -> DataFrame:
    """doc, keys: minimizers that the document has in common with another one."""
    buckets = bucket_count(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1)))
        yield from packed(((doc, np.unique(stretches(np.frombuffer(_bytes(x.as_py()), np.uint8))[0])) for doc, x in rows), buckets)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, docs_ in gathered(batches):
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            last = np.append(first[1:], len(keys)) - 1
            several = np.repeat(docs_[first] != docs_[last], last - first + 1)
            keys, docs_ = keys[several], docs_[several]
            order = np.argsort(docs_, kind="stable")
            keys, docs_ = keys[order], docs_[order]
            if len(keys):
                yield by_bucket(keys, docs_, (mix(docs_.view(np.uint64)) >> np.uint64(33)) % np.uint64(buckets), buckets)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, docs_ in gathered(batches, by_doc=True):
            first = np.flatnonzero(np.concatenate(([True], docs_[1:] != docs_[:-1])))
            ends = np.append(first[1:], len(keys))
            for i in range(0, len(first), ANSWERS):
                own = [keys[a:b].tobytes() for a, b in zip(first[i : i + ANSWERS].tolist(), ends[i : i + ANSWERS].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(docs_[first[i : i + ANSWERS]]), pa.array(own, pa.binary())], ["doc", "keys"])

    # Answers travel in blocks too: a document has shared minimizers in nearly every bucket.
    met = dealt(docs.mapInArrow(send, BLOCK_SCHEMA), buckets).mapInArrow(meet, BLOCK_SCHEMA)
    return dealt(met, buckets).mapInArrow(answer, "doc long, keys binary")


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From packed stretches (key, doc, at, piece) to covered bytes: doc, start, stop."""
    numbers: dict[bytes, int] = {}
    keys, own, docs, ats = [], [], [], []
    for batch in unpacked_rows(batches):
        pieces = batch.column(3).to_pylist()
        for key, piece in zip(batch.column(0).to_pylist(), pieces):
            if piece not in numbers:
                numbers[piece] = len(numbers)
                keys.append(key)
        own.append(np.fromiter(map(numbers.__getitem__, pieces), np.int64, len(pieces)))
        docs.append(batch.column(1).to_numpy())
        ats.append(batch.column(2).to_numpy())
    if not numbers:
        return
    number, doc, at = np.concatenate(own), np.concatenate(docs), np.concatenate(ats)
    text, sizes = np.frombuffer(b"".join(numbers), np.uint8), np.fromiter(map(len, numbers), np.int64, len(numbers))
    begins, strings = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    earliest = np.full(len(sizes), LAST)
    np.minimum.at(earliest, number, doc)
    # The first document of each string of each distinct stretch: that of the stretch, or
    # where stretches with one minimizer differ, the least among equal strings.
    offsets = np.cumsum(strings) - strings
    first_doc = np.repeat(earliest, strings)
    _, same, counts = np.unique(np.array(keys), return_inverse=True, return_counts=True)
    mixed = np.repeat(counts[same] > 1, strings)
    where = np.flatnonzero(mixed)
    if len(where):
        starts = np.repeat(begins - offsets, strings)[where] + where
        order, group = sort_suffixes(text, starts, LENGTH)
        heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        least = np.minimum.reduceat(first_doc[where[order]], heads)
        first_doc[where[order]] = least[group]
    for a in range(0, len(number), 1 << 16):
        n, d, p = number[a : a + (1 << 16)], doc[a : a + (1 << 16)], at[a : a + (1 << 16)]
        size = strings[n]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        row = np.repeat(np.arange(len(n)), size)
        hit = first_doc[offsets[n][row] + inside] < d[row]
        row, start = row[hit], (p[row] + inside)[hit]
        if len(row):
            new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))))
            last = np.append(new[1:], len(row)) - 1
            yield pa.RecordBatch.from_arrays([pa.array(d[row[new]]), pa.array(start[new]), pa.array(start[last] + LENGTH)], ["doc", "start", "stop"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc, start, stop of bytes to remove, for `docs` (doc: long, text); spans may overlap."""

    # Sorting takes several times the memory of the packed stretches, so it gets more tasks.
    buckets = 6 * bucket_count(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed_rows(cut(batches), "key", buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, keys in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                raw = _bytes(text.as_py())
                minimizer, first, last = stretches(np.frombuffer(raw, np.uint8))
                wanted = np.isin(minimizer, np.frombuffer(keys, np.uint64))
                first, last = first[wanted], last[wanted]
                pieces = [raw[a : b + LENGTH] for a, b in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(minimizer[wanted].view(np.int64)), pa.array(np.full(len(first), doc)), pa.array(first), pa.array(pieces, pa.binary())],
                    ["key", "doc", "at", "piece"],
                )

    sent = docs.join(_shared(docs), "doc").select("doc", "text", "keys").mapInArrow(send, ROW_SCHEMA)
    return dealt(sent, buckets).mapInArrow(_covered, "doc long, start long, stop long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with their spans joined to maximal runs of covered bytes."""
    for batch in batches:
        rows = []
        for spans in batch.column(1):
            flat = spans.values.flatten()
            starts, stops = (x.to_numpy() for x in flat)
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], np.maximum.accumulate(stops[order])
            new = np.flatnonzero(np.concatenate(([True], starts[1:] > ends[:-1])))
            last = np.append(new[1:], len(starts)) - 1
            rows.append([{"start": a, "stop": b} for a, b in zip(starts[new].tolist(), ends[last].tolist())])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, RUNS)], batch.schema.names)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with `removed`, a struct: n_bytes, spans (start, stop) and kept (binary).

    A null text is empty; a null key counts as largest, and rows with one key as one
    document, which is never compared with itself. An existing column `removed` is
    replaced. Removal may cut a character in two, so what is left is binary.
    """
    docs = docs.drop("removed")
    number, found = free_name("doc_", docs), free_name("spans_", docs)
    own = F.coalesce(F.col(key).cast("long"), F.lit(LAST))
    spans = repeated_spans(docs.select(own.alias("doc"), F.col(text).alias("text")))
    grouped = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    runs = materialize(grouped.mapInArrow(_runs, "doc long, spans array<struct<start:long,stop:long>>"))
    merged = runs.select(F.col("doc").alias(number), F.col("spans").alias(found))
    size = merged.agg(F.coalesce(F.sum(16 + 16 * F.size(found)), F.lit(0))).first()[0]
    joined = docs.withColumn(number, own).join(F.broadcast(merged) if size <= BROADCAST_BYTES else merged, number, "left").drop(number)
    kind = "struct<n_bytes:long,spans:array<struct<start:long,stop:long>>,kept:binary>"
    schema = T.StructType([*docs.schema, T.StructField("removed", T._parse_datatype_string(kind))])
    place = docs.columns.index(next(c for c in docs.columns if c.lower() == text.lower()))
    arrow = pa.struct([("n_bytes", pa.int64()), ("spans", RUNS), ("kept", pa.binary())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x, spans_ in zip(batch.column(place), batch.column(batch.num_columns - 1)):
                raw, runs = _bytes(x.as_py()), spans_.as_py() or []
                edges = [0, *(e for run in runs for e in (run["start"], run["stop"])), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append({"n_bytes": len(raw), "spans": runs, "kept": kept})
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, arrow)], [*batch.schema.names[:-1], "removed"])

    return joined.mapInArrow(apply, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, and a digest of the bytes left."""
    done = remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return done.select(
        "doc_id", "removed.n_bytes", (F.col("removed.n_bytes") - F.octet_length("removed.kept")).cast("long").alias("n_removed"),
        F.size("removed.spans").cast("long").alias("n_spans"), F.sha2("removed.kept", 256).alias("kept_sha256"),
    )
