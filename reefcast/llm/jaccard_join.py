"""Exact Jaccard join of documents on word shingles by partitioning the universe.

Two sets with similarity 3/4 or more differ in at most a seventh of their summed sizes,
say H shingles. Shingles are dealt to more than H segments by hash, as many as the size
band of the larger set needs, so at least one segment is equal in both sets. Each set
therefore sends one signature per segment that holds anything, for its own band and for
the next one, where larger partners are.

Which segments count is a matter of cost. An empty segment would match a large share of
all sets, so it is given no weight; a set that is left with too few segments gives the
others double weight, by also sending the signatures that remain when one shingle is
deleted, and if even that can't reach H + 1 it sends every shingle on its own. For any two
linked sets one of these ways holds for both, so no link is lost.

Sets with a common signature are compared, first each with one of them, and then, where
that left a group in several components, all pairs from different components. Counts of
shingles per cell rule out most pairs, without ever losing a link; the rest is compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefcast.llm.blocks import BLOCK_SCHEMA, bucket_count, dealt, gathered, mix, packed
from reefcast.llm.columns import free_name, read
from reefcast.llm.components import components
from reefcast.llm.shingles import shingles
from reefcast.storage import broadcast_if_small, materialize

BROADCAST_SETS = 1_000_000
CELLS = 256


def _bands(limit: int) -> list[int]:
    """First sizes of the bands up to `limit`; a partner is at most one band away."""
    out = [1]
    while out[-1] <= limit:
        out.append(-(-out[-1] * 4 // 3))
        out[-1] += out[-1] == out[-2]
    return out + [-(-out[-1] * 4 // 3)] + [-(-(-(-out[-1] * 4 // 3)) * 4 // 3)]


_starts = _bands(1 << 20)


def node_of(own: np.ndarray) -> int:
    """A number for a whole set; equal sets have the same."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(own)) + np.uint64(len(own))], np.uint64)).view(np.int64)[0])


def signatures(own: np.ndarray) -> np.ndarray:
    """Distinct 64-bit signatures of a set of shingles."""
    global _starts
    size, out = len(own), []
    if size + size // 3 + 1 >= _starts[-2]:
        _starts = _bands(4 * size)
    home = int(np.searchsorted(_starts, size, "right")) - 1
    scrambled = mix(own ^ np.uint64(0x5851F42D4C957F2D))
    for band in (home, home + 1):
        largest = min(size * 4 // 3, _starts[band + 1] - 1)
        if largest < _starts[band]:
            continue  # no partner is that large
        need = (size + largest) // 7 + 1
        segments = 2 * (_starts[band + 1] - 1) // 7 + 1
        segments += segments // 10
        segment = (scrambled >> np.uint64(20)) % np.uint64(segments)
        order = np.argsort(segment, kind="stable")
        sorted_segment, values = segment[order], scrambled[order]
        first = np.flatnonzero(np.concatenate(([True], sorted_segment[1:] != sorted_segment[:-1])))
        sums, sizes = np.add.reduceat(values, first), np.diff(np.append(first, size))
        place = (sorted_segment[first] + np.uint64(band << 32)) * np.uint64(0xC2B2AE3D27D4EB4F)
        out.append(mix(sums + place))
        if len(first) < need:
            inside = np.repeat(np.arange(len(first)), sizes)
            deeper = sizes[inside] > 1
            again = place + np.uint64(0x165667B19E3779F9)  # apart from the plain signatures
            out += [mix(sums + again), mix((sums[inside] - values + again[inside])[deeper])]
            if np.minimum(sizes, 2).sum() < need:
                out.append(mix(own + np.uint64(band)))
    return np.unique(np.concatenate(out)) if out else np.empty(0, np.uint64)


def counts_of(own: np.ndarray, cells: int = CELLS) -> bytes:
    """How many shingles fall into each of `cells` cells (255 at most).

    The summed differences of two sets' counts never exceed the number of shingles in which
    the sets differ, so they rule out most pairs without the sets.
    """
    return np.minimum(np.bincount((own >> np.uint64(11)).astype(np.int64) % cells, minlength=cells), 255).astype(np.uint8).tobytes()


def _may_link(counts: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Whether sets with such counts and sizes can be similar enough, row by row."""
    apart = np.abs(counts.astype(np.int16) - others).sum(-1, dtype=np.int64)
    return 7 * apart <= sizes + other_sizes


def fine_counts(own: np.ndarray) -> bytes:
    """`counts_of` in a power of two of cells that grows with the set, so that few shingles share one."""
    return counts_of(own, max(CELLS, 1 << (len(own).bit_length() - 1)))


def may_link_finely(counts: bytes, size: int, others: bytes, other_size: int) -> bool:
    """Whether sets with such `fine_counts` and sizes can be similar enough."""
    cells = min(len(counts), len(others))
    x, y = (np.minimum(np.frombuffer(c, np.uint8).reshape(-1, cells).sum(0, dtype=np.int64), 255) for c in (counts, others))
    return 7 * int(np.abs(x - y).sum()) <= size + other_size


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), CELLS)


def _text_sets(docs: DataFrame, text: str) -> DataFrame:
    """node, shingles (binary) of every non-empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                sets = [s for x in whole.column(0).slice(at, 512) if len(s := shingles(x.as_py()))]
                yield pa.RecordBatch.from_arrays([pa.array([node_of(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    return docs.select(text).mapInArrow(run, "node long, shingles binary")


def _candidates(docs: DataFrame, text: str) -> DataFrame:
    """Groups of sets with a common signature: grp, centre (its smallest node), node, size."""
    buckets = bucket_count(docs)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = (s for batch in batches for x in batch.column(0) if len(s := shingles(x.as_py())))
        yield from packed(((node_of(s), signatures(s)) for s in sets), buckets)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, nodes in gathered(batches):
            fresh = np.concatenate(([True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])))
            keys, nodes = keys[fresh], nodes[fresh]
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            sizes = np.diff(np.append(first, len(keys)))
            # Many signatures bring together the same sets; one of them is enough.
            members = np.add.reduceat(mix(nodes.view(np.uint64)), first)
            shared = np.flatnonzero(sizes > 1)
            shared = shared[np.unique(members[shared], return_index=True)[1]]
            if len(shared):
                n = sizes[shared]
                at = np.repeat(first[shared] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
                columns = [np.repeat(members[shared].view(np.int64), n), np.repeat(nodes[first[shared]], n), nodes[at], np.repeat(n, n)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["grp", "centre", "node", "size"])

    blocks = dealt(docs.select(text).mapInArrow(sign, BLOCK_SCHEMA), buckets)
    return blocks.mapInArrow(meet, "grp long, centre long, node long, size long")


def _linked(pairs: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The pairs (a, b) whose sets have 4 * similarity >= 3.

    Whole sets travel only with pairs that finer counts, an eighth of their size, don't rule out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x.as_py(), np.uint64) for x in batch.column(1)]
            columns = [batch.column(0), pa.array([len(s) for s in own], pa.int64()), pa.array([fine_counts(s) for s in own], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "n", "counts"])

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i) for i in range(2, 6)))
            good = [may_link_finely(*(x.as_py() for x in row)) for row in rows]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(good, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                p, q = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = np.sort(np.concatenate((p, q)), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= 75 * (len(p) + len(q) - common))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(good, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = _text_sets(docs, text).join(broadcast_if_small(needed, BROADCAST_SETS), "node", "left_semi")
    sets = materialize(found.groupBy("node").agg(F.first("shingles").alias("shingles")))
    counted = sets.select("node", "shingles").mapInArrow(count, "node long, n long, counts binary")
    first, second = counted.toDF("a", "n_a", "counts_a"), counted.toDF("b", "n_b", "counts_b")
    close = pairs.join(first, "a").join(second, "b").select("a", "b", "counts_a", "n_a", "counts_b", "n_b")
    pairs = materialize(close.mapInArrow(promising, "a long, b long"))
    of_a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    of_b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _open_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of one group, but different components, that may link.

    `members`: grp, root, node, n, counts. A group is compared in blocks; only pairs that
    the counts don't rule out leave the task.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, SCHEMA)
        grp, root, node, n = (table.column(i).to_numpy() for i in range(4))
        counts = _matrix(table.column(4))
        ends = np.append(np.flatnonzero(grp[1:] != grp[:-1]) + 1, len(grp)) if len(grp) else []
        start = 0
        for end in ends:
            for i in range(start, end - 1):
                for at in range(i + 1, end, 1 << 16):
                    j = np.arange(at, min(end, at + (1 << 16)))
                    j = j[(root[j] != root[i]) & (4 * np.minimum(n[j], n[i]) >= 3 * np.maximum(n[j], n[i]))]
                    j = j[_may_link(counts[j], n[j], counts[i], n[i])]
                    if len(j):
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(node[j], node[i])), pa.array(np.maximum(node[j], node[i]))], ["a", "b"])
            start = end

    SCHEMA = pa.schema([("grp", pa.int64()), ("root", pa.int64()), ("node", pa.int64()), ("n", pa.int64()), ("counts", pa.binary())])
    parts = bucket_count(members)
    sorted_ = members.select("grp", "root", "node", "n", "counts").repartition(parts, "grp").sortWithinPartitions("grp")
    return sorted_.mapInArrow(pair, "a long, b long").distinct()


def linked_sets(docs: DataFrame, described: DataFrame, text: str = "text") -> DataFrame:
    """node, root of every set that is linked to another.

    `described` is what `describe_sets` made of `docs`, written out.
    """
    groups = materialize(_candidates(docs, text))
    sketch = described.select("link_set.*").where("node IS NOT NULL").withColumnRenamed("n_shingles", "n").dropDuplicates(["node"])
    sketch = materialize(sketch.join(groups.select("node").distinct(), "node", "left_semi"))
    of = lambda name: sketch.select(F.col("node").alias(name), F.struct("n", "counts").alias(f"of_{name}"))

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = _may_link(_matrix(batch.column(2)), batch.column(3).to_numpy(), _matrix(batch.column(4)), batch.column(5).to_numpy())
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(good)) for c in batch.columns[:2]], ["a", "b"])

    stars = groups.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    compared = stars.join(of("a"), "a").join(of("b"), "b").where("4 * least(of_a.n, of_b.n) >= 3 * greatest(of_a.n, of_b.n)")
    close = materialize(compared.selectExpr("a", "b", "of_a.counts", "of_a.n", "of_b.counts AS counts_b", "of_b.n AS n_b").mapInArrow(promising, "a long, b long"))
    links = materialize(_linked(close, docs, text))
    roots = materialize(components(links))
    # Sets that met, but are still apart: they have only been compared with the centre.
    placed = groups.where("size > 2 AND node != centre").join(roots, "node", "left").select("grp", "node", F.coalesce("root", "node").alias("root"))
    split = placed.groupBy("grp").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("grp")
    rest = materialize(_open_pairs(placed.join(split, "grp", "left_semi").join(sketch, "node")))
    return components(links.unionByName(_linked(rest, docs, text))) if rest.head(1) else roots


def describe_sets(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `link_set`, a struct: n_shingles, node and counts (null without words)."""
    docs = docs.drop("link_set")
    schema = T.StructType([*docs.schema, T.StructField("link_set", T._parse_datatype_string("struct<n_shingles:long,node:long,counts:binary>"))])
    place = [c.lower() for c in docs.columns].index(text.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingles(x.as_py()) for x in batch.column(place))
            found = [(len(s), node_of(s), counts_of(s)) if len(s) else (0, None, None) for s in sets]
            fields = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            own = pa.StructArray.from_arrays(fields, ["n_shingles", "node", "counts"])
            yield pa.RecordBatch.from_arrays([*batch.columns, own], [*batch.schema.names, "link_set"])

    return docs.mapInArrow(run, schema)


def place_documents(described: DataFrame, linked: DataFrame, key: str = "doc_id") -> DataFrame:
    """`described` with `link`, a struct: n_shingles, component and first.

    `component` is the smallest key that links reach from the document, itself included;
    documents with equal sets always share it, and those without words keep their own key.
    `first` marks one row of each component, one with the smallest key. Null keys count as
    largest. `described` must be a written table, `linked` what `linked_sets` made of it.
    """
    row, own = free_name("row_", described), free_name("own_", described)
    # Numbers of rows of a written table: the same however often they are worked out.
    rows = described.drop("link").withColumn(row, F.monotonically_increasing_id())
    order = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.col(row).alias("row"))
    nodes = rows.where("link_set.node IS NOT NULL").groupBy(F.col("link_set.node").alias("node")).agg(F.min(order).alias("least"))
    rooted = nodes.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("least").alias("least"))
    lookup = rooted.select("node", "root").join(least, "root").select(F.struct("node", "least").alias(own))
    joined = rows.join(lookup, F.col("link_set.node") == F.col(own)["node"], "left")
    alone = F.col("link_set.node").isNull()
    return joined.withColumn("link", F.struct(
        F.col("link_set.n_shingles").alias("n_shingles"),
        F.when(alone, F.col(key)).otherwise(F.col(own)["least"]["key"]).alias("component"),
        (alone | (F.col(own)["least"]["row"] == F.col(row))).alias("first"),
    )).drop(row, own, "link_set")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each group that links connect: that of the smallest id.

    Documents without words stay. Columns named `link` or `link_set` must not exist.
    """
    described = materialize(describe_sets(docs))
    return place_documents(described, linked_sets(docs, described)).where("link.first").select(*(F.col(f"`{c}`") for c in docs.columns))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id linked with it)."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    described = materialize(describe_sets(docs).drop("text"))
    placed = place_documents(described, linked_sets(docs, described))
    return placed.select("doc_id", "link.n_shingles", F.col("link.component").alias("component_id"))
