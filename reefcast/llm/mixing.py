"""Mixing sources to target weights by systematic sampling.

A mix gives each source a budget of words. Within a source, every document with words
expects the same number of copies (budget / words of the source); the expected copies
are summed up along the documents, one random offset is added, and a document is taken
once for every whole number its stretch of the running sum crosses. Documents run in
order of size, so neighbours stand in for each other and the words taken stay close to
the budget, whatever a single long document weighs.

The running sum never needs a source in one task: documents are counted per source, size
band and hash bucket, the few counts are summed up, and each bucket numbers its own
documents from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reefcast.llm.columns import free_name, read, word_count
from reefcast.storage import materialize

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
BUCKETS = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words each source should give: `source`, `source_size` -> the same with `target`.

    Sources in code-point order, null last, take `weights` in turn and share
    `total_share` of all words by weight. No target exceeds `max_copies` times its
    source's size; what is cut off goes to the others by weight. With targets
    least(cap, level * weight), the level follows from running sums over the sources in
    order of cap / weight. There is one row per source, so these windows stay small.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.select(
        "source", "source_size", (F.col("source_size") * float(max_copies)).alias("cap"),
        F.get(F.array(*map(F.lit, weights)), turn).alias("weight"),
    )
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * total_share
        - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    chosen = levels.withColumn("level", F.max(fits).over(everything))
    return chosen.select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")
    )


def offset(source: Column, seed: int) -> Column:
    """One number in [0, 1) per source and seed; the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), F.coalesce(source, F.lit("\0"))), F.lit(1 << 30)) / float(1 << 30)


def systematic_copies(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    seed: int = 7,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """`docs` with a struct column `mix`: source_size, target and copies (0..max_copies).

    `docs` should be a written table, since it is read twice; an existing column `mix` is
    replaced. Documents of size 0 get no copies. A null source is a source of its own;
    rows with a null or repeated key are sampled row by row.
    """
    band, bucket, own, before, place = (free_name(n, docs) for n in ("band_", "bucket_", "own_", "before_", "place_"))
    table = docs.drop("mix").withColumns({
        band: F.when(F.col(size) > 0, F.floor(8 * F.log2(F.col(size).cast("double")))),
        bucket: F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS)),
    })
    counts = table.groupBy(F.col(source).alias("source"), F.col(band).alias("b"), F.col(bucket).alias("k")).agg(
        F.count("*").alias("n"), F.sum(size).alias("words")
    )
    targets = source_targets(
        counts.groupBy("source").agg(F.coalesce(F.sum("words"), F.lit(0)).alias("source_size")), weights, total_share, max_copies
    )
    # At most sizes-in-log-bands * BUCKETS rows a source, however many documents it has.
    running = Window.partitionBy("source").orderBy("b", "k").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.where("b IS NOT NULL").withColumn("before", F.coalesce(F.sum("n").over(running), F.lit(0)))
    plan = (
        counts.select("source", "b", "k").alias("c")
        .join(starts.alias("s"), F.expr("c.source <=> s.source AND c.b = s.b AND c.k = s.k"), "left")
        .join(F.broadcast(targets).alias("t"), F.expr("c.source <=> t.source"))
        .select(F.struct("c.source", "c.b", "c.k", "s.before", "t.source_size", "t.target").alias(own))
    )
    joined = table.join(
        plan,
        table[source].eqNullSafe(F.col(own)["source"]) & table[band].eqNullSafe(F.col(own)["b"]) & (table[bucket] == F.col(own)["k"]),
    )
    tie = [F.col(c) for c in (size, key)]
    within = Window.partitionBy(source, band, bucket).orderBy(*tie)
    rate = F.when(F.col(own)["source_size"] > 0, F.col(own)["target"] / F.col(own)["source_size"]).otherwise(0.0)
    upto = lambda n: F.floor(n * rate + offset(F.col(source), seed))
    placed = joined.withColumn(place, F.col(own)["before"] + F.row_number().over(within))
    copies = F.when(F.col(size) > 0, upto(F.col(place)) - upto(F.col(place) - 1)).otherwise(0)
    return placed.withColumn(
        "mix", F.struct(F.col(own)["source_size"].alias("source_size"), F.col(own)["target"].alias("target"), copies.cast("long").alias("copies"))
    ).drop(band, bucket, own, before, place)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as it is taken, with their columns.

    Sizes are words of the whole `text`; null texts count as empty and are never taken.
    """
    size = free_name("size_", docs)
    sized = materialize(docs.withColumn(size, word_count(F.col("text"))))
    kept = free_name("mix", docs)
    if kept != "mix":  # the table brings a column of that name, which has to come out unchanged
        sized = sized.withColumnRenamed("mix", kept)
    taken = systematic_copies(sized, size=size, **options).where("mix.copies > 0")
    copy = free_name("copy_", taken)
    repeated = taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("mix.copies"))))
    names = [F.col(f"`{kept}`").alias(c) if c.lower() == "mix" else F.col(f"`{c}`") for c in docs.columns]
    return repeated.select(*names)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document what the mix takes: doc_id, size, source_size, target, taken, copies."""
    docs = read(spark, folder, "documents")
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = systematic_copies(sized)
    return mixed.select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("size")).alias("taken"), "mix.copies"
    )
