"""Token-id files: encoded documents in order, compressed by a grammar per shard.

A file set is a Parquet folder with one row per shard of about `SHARD_IDS` ids: the rules,
the symbols (16 bits each), the documents' keys, where their symbols start, and how many
ids stand before the shard in its part. Parts and shards follow the order of the keys, so
readers get any document from one row, and its place in the whole sequence from the parts'
totals.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reefcast.llm.columns import read
from reefcast.llm.repair import Grammar, compress
from reefcast.storage import checkpoint_root, new_version

SHARD_IDS = 1 << 20
END = 0
CACHED_WORDS = 1 << 20
FILE_SCHEMA = (
    "part int, shard int, ids_before long, n_ids long, vocabulary int, left binary, right binary, "
    "symbols binary, starts binary, doc_ids array<long>"
)

_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """A byte-level BPE tokenizer with a bounded memory of words it has encoded.

    Its pattern never joins a visible character with white space after it. So where every
    space stands alone between visible characters, a text can be cut before each space and
    the parts encoded on their own; any other text goes to the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        # Whether an id begins with a space, which byte-level vocabularies write as "Ġ".
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(self.vocabulary)])
        # Ids of each word after a space; first words, without one, have a space at the end.
        self.words: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, all but the first after a space."""
        ids = self._encode(" ".join(words))
        raw = memoryview(ids.tobytes())
        # A word holds no space, so an id that begins with one starts the next word.
        ends = [0, *(4 * np.flatnonzero(self.spaced[ids])).tolist(), len(raw)]
        return [bytes(raw[a:b]) for a, b in zip(ends, ends[1:])]

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit little-endian numbers, without special tokens."""
        known, parts = self.words, text.split(" ")
        first = parts[0]
        parts[0] += " "
        found = list(map(known.get, parts))
        if None in found:
            missing = [i for i, ids in enumerate(found) if ids is None]
            new = [first, *{parts[i] for i in missing if i}]
            if "" in new or list(map(str.strip, new)) != new:
                return self._encode(text).tobytes()
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
            known.update(zip([parts[0], *new[1:]], self._encode_words(new)))
            for i in missing:
                found[i] = known[parts[i]]
        return b"".join(found)


def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode `docs` (doc_id, text) into the new folder `folder`, in order of doc_id.

    Each document ends with the id `END`. Null texts are empty, null ids come first, and
    rows with one doc_id follow each other by text. `tokenizer` must be readable on all
    executors. Nothing is written for an empty table but the folder's schema.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = encoder(tokenizer), TaskContext.get().partitionId()
        keys, ids, size, shard, before = [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            grammar, symbols = compress(np.frombuffer(b"".join(ids), np.uint32), own.vocabulary, END)
            starts = _starts(grammar, symbols, lengths)
            values = {
                "part": part, "shard": shard, "ids_before": before, "n_ids": size, "vocabulary": own.vocabulary,
                "left": grammar.left.astype(np.uint16).tobytes(), "right": grammar.right.astype(np.uint16).tobytes(),
                "symbols": symbols.astype(np.uint16).tobytes(), "starts": starts.astype(np.uint32).tobytes(), "doc_ids": keys,
            }
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 4, pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values.values(), types)], list(values))

        lengths: list[int] = []
        end = np.uint32(END).tobytes()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                encoded = own.encode(text.as_py() or "")
                keys.append(key)
                ids += encoded, end
                lengths.append(len(encoded) // 4 + 1)
                size += lengths[-1]
                if size >= SHARD_IDS:
                    yield row()
                    before, shard = before + size, shard + 1
                    keys, ids, size, lengths = [], [], 0, []
        if keys:
            yield row()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, FILE_SCHEMA).write.parquet(folder)


def _starts(grammar: Grammar, symbols: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Where each document, of so many ids, starts among the symbols; last, where all end."""
    ends = np.cumsum(grammar.lengths()[symbols])
    return np.concatenate(([0], np.searchsorted(ends, np.cumsum(lengths)) + 1))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a file set: doc_id, start (ids of all documents before), n_tokens, ids_crc32.

    `n_tokens` and the checksum (of the ids as little-endian 32-bit numbers) include the
    end id.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    # One row per part, that is per task of the job that wrote the files.
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                left, right, symbols = (np.frombuffer(row[c], np.uint16).astype(np.int64) for c in ("left", "right", "symbols"))
                grammar, starts = Grammar(row["vocabulary"], left, right), np.frombuffer(row["starts"], np.uint32)
                ids = grammar.expand(symbols)
                ends = np.concatenate(([0], np.cumsum(grammar.lengths()[symbols])))[starts]
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["ids_before"] + row["part_start"]), pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    placed = files.join(F.broadcast(offsets), "part")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files under the checkpoint folder and read them back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = f"{checkpoint_root(spark)}/reefcast/token_files/{new_version()}"
    write_token_files(read(spark, folder, "documents"), tokenizer, out)
    return read_documents(spark, out)
