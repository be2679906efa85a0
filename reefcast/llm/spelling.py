"""Spelling variants: rare words that differ by one letter from a much more common one.

The vocabulary is counted over all texts. Two words one edit apart share their first or their
last half, so the vocabulary is dealt by these halves into shards, and each shard's words are
searched in an index of the shard (see `edit_index`).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcast.llm.columns import lower_ascii
from reefcast.llm.edit_index import EditIndex
from reefcast.storage import materialize

# Letters of a word: A-Z and U+00C0 to U+00FF.
RUN = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
# A word's form occurs at least so many times as often.
FORM_RATIO = 5
SHARD_WORDS = 20_000


def letter_runs(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) -> doc_id, word: every run of letters, A-Z in lower case."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """`words` (word, a row for each occurrence) -> word, n, for long and frequent enough ones."""
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """`words` (word, distinct, of two letters at least) -> word, near: all ordered pairs one edit apart.

    Words that share a half of the same length always meet in one shard, which must fit in a
    task; an expected `shard_words` do.
    """
    length = F.length("word")
    # Half the length of the shorter word, which is this one or has one letter less.
    halves = F.array_distinct(F.array(F.floor(F.greatest(length - 1, F.lit(2)) / 2), F.floor(length / 2))).cast("array<int>")
    keyed = words.select("word", F.explode(halves).alias("half"))
    first, last = F.expr("left(word, half)"), F.expr("right(word, half)")
    shards = max(1, -(-keyed.count() // shard_words))
    shard = lambda key: F.pmod(F.xxhash64("half", key), F.lit(shards)).cast("int")
    sides = F.array(*(F.struct(F.lit(side).alias("from_start"), shard(key).alias("shard")) for side, key in ((True, first), (False, last))))
    dealt = keyed.select("word", F.inline(sides)).distinct()

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        own = rows["word"].to_pylist()
        pairs = EditIndex([w[::-1] for w in own] if key[0].as_py() else own).near()
        return pa.table({"word": rows["word"].take(pa.array(pairs[:, 0])), "near": rows["word"].take(pa.array(pairs[:, 1]))})

    return dealt.groupBy("from_start", "shard").applyInArrow(search, "word string, near string").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """`forms` (word, form) -> word, root: the last word that following the forms leads to.

    A form occurs more often than its word, so chains end; each turn doubles the steps.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(now.join(further, "root", "left"))
        if joined.where("next is not null").isEmpty():
            return now
        now = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_forms(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """`words` (word, n) -> word, form, root, n, n_near, form_n; a row for each word.

    `n_near` counts the words one inserted, deleted or replaced letter away. The most frequent
    of them (ties: the first in code-point order) is the word's `form` if it occurs at least
    `form_ratio` times as often, else `form` is null. `root` is where following the forms
    ends, the word itself if it has none. `words` must be distinct, not null and of two
    letters at least; an empty table gives an empty one.
    """
    words = materialize(words.select("word", "n"))
    pairs = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    most = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    found = pairs.groupBy("word").agg(F.count("*").alias("n_near"), most.alias("most"))
    top_n = -F.col("most.less")
    has_form = top_n >= form_ratio * F.col("n")
    judged = materialize(
        words.join(found, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("most.near")).alias("form"), F.when(has_form, top_n).alias("form_n"),
        )
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
