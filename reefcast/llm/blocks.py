"""Packed exchange of many small (key, document) pairs between tasks.

A text yields hundreds of 64-bit keys. Sent as rows they would cost more in framing than
in content, so each task collects pairs, sorts them by the partition that should see the
key, and emits one row per partition: the keys, and which document each run of keys is
from. All pairs with one key still meet in one partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "bucket int, keys binary, docs binary, runs binary"
BLOCK_PAIRS = 1 << 20

_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def by_bucket(keys: np.ndarray, docs: np.ndarray, bucket: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pairs of keys and documents, those of a document together, in one row per bucket."""
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    ends, rows = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets)), []
    for i, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
        if b > a:
            own = docs[order[a:b]]
            first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            runs = np.diff(np.append(first, b - a)).astype(np.uint32)
            rows.append((i, keys[order[a:b]].tobytes(), own[first].tobytes(), runs.tobytes()))
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["bucket", "keys", "docs", "runs"])


def packed(pairs: Iterable[tuple[int, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Blocks of (document, its distinct keys)."""
    docs, keys, held = [], [], 0

    def flush() -> pa.RecordBatch:
        flat = np.concatenate(keys)
        own = np.repeat(np.array(docs, np.int64), [len(k) for k in keys])
        return by_bucket(flat, own, (flat >> np.uint64(33)) % np.uint64(buckets), buckets)

    for doc, own in pairs:
        if len(own):
            docs.append(doc)
            keys.append(own)
            held += len(own)
            if held >= BLOCK_PAIRS:
                yield flush()
                docs, keys, held = [], [], 0
    if held:
        yield flush()


def bucket_count(df: DataFrame) -> int:
    """Partitions to deal the keys to: the session's shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt(blocks: DataFrame, buckets: int) -> DataFrame:
    """Blocks brought to their partitions."""
    return blocks.repartition(buckets, F.col("bucket"))


def gathered(batches: Iterable[pa.RecordBatch], by_doc: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and documents of each bucket of a partition, sorted by key, then document, or the other way round."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            docs, runs = np.frombuffer(row[2], np.int64), np.frombuffer(row[3], np.uint32)
            held.setdefault(row[0], []).append((np.frombuffer(row[1], np.uint64), np.repeat(docs, runs)))
    for bucket in sorted(held):
        parts = held.pop(bucket)
        keys, docs = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        order = np.lexsort((keys, docs) if by_doc else (docs, keys))
        yield keys[order], docs[order]


ROW_SCHEMA = "bucket int, rows binary"


def packed_rows(batches: Iterable[pa.RecordBatch], key: str, buckets: int, size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Rows in compressed blocks by bucket of the long column `key`.

    Within a block rows are sorted by key, so that those that resemble each other compress
    well; `unpacked_rows` gives them back.
    """
    options = pa.ipc.IpcWriteOptions(compression="zstd")

    def flush(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy().view(np.uint64)
        bucket = ((keys >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
        table = table.take(pa.array(np.lexsort((keys, bucket)))).combine_chunks()
        counts, blocks = np.bincount(bucket, minlength=buckets), []
        for i, end in zip(np.flatnonzero(counts).tolist(), np.cumsum(counts)[counts > 0].tolist()):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table.slice(end - counts[i], counts[i]))
            blocks.append((i, sink.getvalue().to_pybytes()))
        return pa.RecordBatch.from_arrays([pa.array([b[0] for b in blocks], pa.int32()), pa.array([b[1] for b in blocks], pa.binary())], ["bucket", "rows"])

    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
            if n >= size:
                yield flush(held)
                held, n = [], 0
    if n:
        yield flush(held)


def unpacked_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches that `packed_rows` put into the blocks of a partition."""
    for batch in batches:
        for block in batch.column(1):
            yield from pa.ipc.open_stream(block.as_buffer())
