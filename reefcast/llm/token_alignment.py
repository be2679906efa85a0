"""Which tokens of two tokenizers cover the same text, and how usual each pairing is.

Every text is encoded whole by a byte-level BPE and by a SentencePiece model. Where a token
of both ends and the next ones both start with a space, the text is cut into windows, mostly
words. The alignment of a window depends on its ids alone, so each worker keeps those it has
made. How many texts pair two ids is then counted over all texts: tasks pack their texts into
blocks, each block asks once for the pairs it holds, and the answers meet it again.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reefcast.llm.columns import read
from reefcast.storage import materialize

# Windows that a worker remembers, and the most ids a remembered one has.
KEPT_WINDOWS = 1 << 16
KEPT_IDS = 64
# A batch of aligned texts ends after so many characters of groups, a block after so many pairs.
BATCH_CHARS = 1 << 23
BLOCK_PAIRS = 1 << 20

ALIGNED = pa.schema(
    [("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("groups", pa.string()), ("pairs", pa.binary()), ("times", pa.binary())]
)
ALIGNED_DDL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"

_aligners: dict[tuple[str, str], "Aligner"] = {}


def align_ids(a: list[int], b: list[int], size_a: list[int], size_b: list[int]) -> tuple[list[str], list[int]]:
    """Groups, as text, and links, as alternating ids, of two id lists that cover the same bytes.

    `size_a` and `size_b` hold the number of bytes of each id.
    """
    groups, links = [], []
    i = j = first_i = first_j = ahead = 0
    # `ahead` is how much further than token j token i ends.
    for x in a:
        ahead += size_a[x]
        i += 1
        while ahead > 0:
            y = b[j]
            links += x, y
            ahead -= size_b[y]
            j += 1
        if ahead < 0:
            # Token j - 1 reaches into the next token as well.
            j -= 1
            ahead += size_b[b[j]]
            continue
        if i - first_i == j - first_j == 1:
            groups.append(f"{x}|{y}")
        else:
            groups.append(f"{','.join(map(str, a[first_i:i]))}|{','.join(map(str, b[first_j:j]))}")
        first_i, first_j = i, j
    return groups, links


class Aligner:
    """Both tokenizers, the bytes of their tokens and the windows aligned before."""

    def __init__(self, tokenizer: str, model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=model)
        # Byte-level vocabularies write each byte as a letter: printable Latin-1 as itself, the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(x): x for x in plain}
        byte_of |= {chr(0x100 + i): x for i, x in enumerate(x for x in range(256) if x not in set(plain))}
        names = (self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size()))
        self.bytes_a = [bytes(byte_of[c] for c in name) if byte_of.keys() >= set(name) else name.encode() for name in names]
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        self.size_a, self.size_b = ([len(t) for t in tokens] for tokens in (self.bytes_a, self.bytes_b))
        self.sizes = np.array(self.size_a), np.array(self.size_b)
        self.spaced = tuple(np.array([t[:1] == b" " for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # Window -> (number of groups, groups as text, links as 32-bit ids).
        self.known: dict[tuple[bytes, bytes], tuple[int, str, bytes]] = {}

    def _window(self, key: tuple[bytes, bytes]) -> tuple[int, str, bytes]:
        a, b = (array("I", ids).tolist() for ids in key)
        groups, links = align_ids(a, b, self.size_a, self.size_b)
        found = len(groups), ";".join(groups), array("I", links).tobytes()
        if len(a) + len(b) <= KEPT_IDS:
            if len(self.known) >= KEPT_WINDOWS:
                self.known.clear()
            self.known[key] = found
        return found

    def align(self, text: str | None) -> tuple[int, int, int, int, str, bytes, bytes]:
        """(n_a, n_b, n_groups, n_links, groups, distinct pairs, their times) of one text."""
        none = (0, 0, 0, 0, "", b"", b"")
        if not text:
            return none
        whole = b" " + text.encode()
        a = np.array(self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, np.uint32)
        b = np.array(self.b.encode(text), np.uint32)
        if b"".join(map(self.bytes_a.__getitem__, a.tolist())) != whole or b"".join(map(self.bytes_b.__getitem__, b.tolist())) != whole:
            return none
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        other = np.searchsorted(ends_b, ends_a)
        shared = np.flatnonzero(ends_b[other] == ends_a)[:-1] + 1
        cut = self.spaced[0][a[shared]] & self.spaced[1][b[other[shared - 1] + 1]]
        cuts_a = [0, *(4 * shared[cut]).tolist(), 4 * len(a)]
        cuts_b = [0, *(4 * (other[shared[cut] - 1] + 1)).tolist(), 4 * len(b)]
        raw_a, raw_b = a.tobytes(), b.tobytes()
        keys = list(zip([raw_a[i:j] for i, j in pairwise(cuts_a)], [raw_b[i:j] for i, j in pairwise(cuts_b)]))
        windows = [found or self._window(key) for found, key in zip(map(self.known.get, keys), keys)]
        numbers, groups, links = zip(*windows)
        pairs, times = np.unique(np.frombuffer(b"".join(links), np.uint64), return_counts=True)
        return len(a), len(b), sum(numbers), int(times.sum()), ";".join(groups), pairs.tobytes(), times.astype(np.uint32).tobytes()


def aligner(tokenizer: str, model: str) -> Aligner:
    """One aligner per worker process and pair of files."""
    if (tokenizer, model) not in _aligners:
        _aligners[tokenizer, model] = Aligner(tokenizer, model)
    return _aligners[tokenizer, model]


def align_texts(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """`docs` (doc_id, text) -> doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times.

    `tokenizer` (a byte-level BPE of the tokenizers library) encodes a space and the text,
    `model` (SentencePiece) the text, without special tokens; both files must be readable on
    all executors. `groups` lists the smallest runs of tokens that end together, as
    `a1,a2|b1;a3|b2`. Links are the pairs of tokens that share a byte; `pairs` holds the
    distinct ones (two 32-bit ids each) and `times` how often each occurs. Null and empty
    texts, and those that either tokenizer doesn't give back exactly, have no tokens: zeros
    and empty values. Each row stands for itself, repeated or null ids included; further
    columns are left out.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rows, held = aligner(tokenizer, model), [], 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                rows.append((key.as_py(), *own.align(text.as_py())))
                held += len(rows[-1][5])
                if held >= BATCH_CHARS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ALIGNED.types)], schema=ALIGNED)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ALIGNED.types)], schema=ALIGNED)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED_DDL)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: their distinct pairs, in how many texts each is, and the rows, whose pairs are numbers in that list."""
    block, tables, held = TaskContext.get().partitionId() << 32, [], 0

    def packed() -> pa.RecordBatch:
        rows = pa.Table.from_batches(tables).combine_chunks()
        pairs = np.frombuffer(b"".join(rows["pairs"].to_pylist()), np.uint64)
        own, place, texts = np.unique(pairs, return_inverse=True, return_counts=True)
        ends = np.cumsum([len(p) // 8 for p in rows["pairs"].to_pylist()])
        # Common pairs get small numbers, which compress better.
        order = np.argsort(-texts, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        places = [p.astype(np.uint32).tobytes() for p in np.split(rank[place], ends[:-1])]
        rows = rows.set_column(rows.schema.get_field_index("pairs"), "pairs", pa.array(places, pa.binary()))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(rows)
        values = block, own[order].tobytes(), texts[order].astype(np.uint32).tobytes(), sink.getvalue().to_pybytes()
        return pa.RecordBatch.from_arrays([pa.array([values[0]], pa.int64()), *[pa.array([v], pa.binary()) for v in values[1:]]], ["block", "pairs", "texts", "rows"])

    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            tables.append(batch.slice(start, 256))
            held += sum(len(p.as_py()) // 8 for p in tables[-1]["pairs"])
            if held >= BLOCK_PAIRS:
                yield packed()
                block, tables, held = block + 1, [], 0
    if tables:
        yield packed()


def _unpack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, pairs, texts in zip(*(c.to_pylist() for c in batch.columns)):
            ids = np.frombuffer(pairs, np.uint32).reshape(-1, 2).astype(np.int32)
            own = np.frombuffer(texts, np.uint32).astype(np.int64)
            columns = np.full(len(own), block), np.arange(len(own), dtype=np.int32), ids[:, 0], ids[:, 1], own
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "place", "a", "b", "texts"])


def pair_counts(pairs: DataFrame) -> DataFrame:
    """`pairs` (a, b, texts) -> a, b, n (texts that link them) and best: no pair of `a` has a larger n."""
    counts = pairs.groupBy("a", "b").agg(F.sum("texts").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))


def score_links(aligned: DataFrame) -> DataFrame:
    """Adds to rows of `align_texts`, with or without `groups`, how usual their links are.

    `n_best` counts the links that pair an id with one it is linked to in most texts, ties
    included; `count_sum` adds up, over the links, the number of texts that have the pair.
    `pairs` and `times` are left out. Further columns stay.
    """
    blocks = materialize(aligned.mapInArrow(_pack, "block long, pairs binary, texts binary, rows binary"))
    pairs = blocks.select("block", "pairs", "texts").mapInArrow(_unpack_pairs, "block long, place int, a int, b int, texts long")
    counts = pair_counts(pairs)
    asked = pairs.join(counts, ["a", "b"]).select("block", "place", "n", "best")
    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "times")]

    def answer(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["place"].to_numpy())
        n, best = answers["n"].to_numpy()[order], answers["best"].to_numpy()[order]
        texts = pa.concat_tables([pa.ipc.open_stream(block).read_all() for block in rows["rows"].to_pylist()])
        sums, bests = [], []
        for places, times in zip(texts["pairs"].to_pylist(), texts["times"].to_pylist()):
            place, often = np.frombuffer(places, np.uint32), np.frombuffer(times, np.uint32).astype(np.int64)
            sums.append(int((n[place] * often).sum()))
            bests.append(int((best[place] * often).sum()))
        own = texts.select([f.name for f in kept])
        return own.append_column("n_best", pa.array(bests, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", n_best long, count_sum long"
    return blocks.select("block", "rows").groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(answer, schema)


def document_alignment(spark: SparkSession, folder: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """The aligned tokens of all documents, their groups as a SHA-256 digest."""
    home = os.environ.get("TOKENIZER_DIR", "")
    tokenizer, model = tokenizer or os.path.join(home, "byte_bpe_50k.json"), model or os.path.join(home, "piece_bpe_32k.model")
    aligned = align_texts(read(spark, folder, "documents"), tokenizer, model)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
