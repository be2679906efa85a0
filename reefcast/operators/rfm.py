"""Recency, frequency and monetary value per product, and their quintile bands.

A product is a (category, product name) pair within a branch. The per-product table is
one partial-then-final aggregation of the ledger; the branch's reference time is a
second, tiny aggregation joined back. Everything after that runs on the per-product
table, never on the ledger.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reefcast.functions.bands import band, band_label, LABELS
from reefcast.functions.dates import whole_days
from reefcast.operators.ledger import ANALYSED_CATEGORIES
from reefcast.storage import materialize

GROUP = ("branch_id", "category")
PRODUCT = ("branch_id", "category", "product_name")
MEASURES = ("recency", "frequency", "monetary")
QUINTILES = (0.2, 0.4, 0.6, 0.8)


def product_partials(ledger: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per product (and `extra_keys`): last sale, lines with a code and revenue sum.

    Null names and categories are kept as their own groups, so the branch's reference
    time can still be taken over all of its rows. The three measures combine across
    partials (max, sum, sum), so partials of parts of a ledger add up exactly.
    """
    return ledger.groupBy(*extra_keys, *PRODUCT).agg(
        F.max("sale_time").alias("last_sale"),
        F.count("product_code").alias("frequency"),
        F.sum("revenue").alias("revenue_sum"),
    )


def combine_products(partials: DataFrame) -> DataFrame:
    """One row per product from product partials of parts of a ledger."""
    return partials.groupBy(*PRODUCT).agg(
        F.max("last_sale").alias("last_sale"),
        F.sum("frequency").alias("frequency"),
        F.coalesce(F.sum("revenue_sum"), F.lit(0)).alias("revenue_sum"),
    )


def rfm_from_partials(partials: DataFrame) -> DataFrame:
    """Combine product partials into the RFM table (see `product_rfm`)."""
    return rfm_of_products(combine_products(partials))


def rfm_of_products(groups: DataFrame) -> DataFrame:
    """The RFM table from one row per product; reads `groups` twice."""
    reference = groups.groupBy("branch_id").agg(F.max("last_sale").alias("reference_time"))
    per_product = groups.where(F.col("product_name").isNotNull() & F.col("category").isNotNull())
    return per_product.join(reference, "branch_id").select(
        *PRODUCT,
        whole_days("last_sale", "reference_time").cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("revenue_sum").cast("double").alias("monetary"),
    )


def product_rfm(ledger: DataFrame) -> DataFrame:
    """(branch_id, category, product_name, recency, frequency, monetary) per product.

    The reference time of a branch is its latest sale time over all rows, whatever
    their category or product, taken before any filter, so filtering categories later
    leaves recencies unchanged. Recency is whole days from the product's last sale to
    that time (null without any dated row); frequency counts lines with a product
    code; monetary sums revenue with nulls ignored (0 when all are null). Names and
    categories compare exactly and nulls drop out. One aggregation of the ledger; the
    second combines rows already grouped by the same keys and adds no shuffle.
    """
    return rfm_from_partials(product_partials(ledger))


def analysed(rfm: DataFrame, categories: Iterable[str] | None = ANALYSED_CATEGORIES) -> DataFrame:
    """Products of the analysed categories, matched exactly; None keeps every category."""
    if categories is None:
        return rfm
    return rfm.where(F.col("category").isin(list(categories)))


def _long(rfm: DataFrame) -> DataFrame:
    """(branch_id, category, product_name, measure, v) with one row per measure."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in MEASURES])
    )
    return rfm.select(*PRODUCT, stacked.alias("s")).select(*PRODUCT, "s.measure", "s.v")


def exact_quantiles(
    long: DataFrame, keys: Sequence[str], probs: Sequence[float] = QUINTILES, buckets: int = 256, whole: int = 100_000
) -> DataFrame:
    """Exact linearly interpolated quantiles of `v` per `keys`, without one-group buffers.

    For n sorted values and p, the edge is x_j + (h − j)(x_{j+1} − x_j) with
    h = 1 + (n − 1)p and j = floor(h). The x_j are found by distributed selection over the
    distinct values and their counts: a mergeable sketch (`percentile_approx`) gives each
    group about `buckets` ranges of distinct values; the counts per range and their running
    sum (a few hundred rows per group) locate the ranges holding the wanted ranks; only in
    those are the counts added up value by value, each range in its own window partition. So
    no task holds more than one range of one group, however large the group and however often
    one value occurs. Groups of up to `whole` distinct values are one range, without a sketch.
    Returns keys and `q` (array over probs).
    """
    keys = list(keys)
    # Read several times below; written once so its lineage runs once.
    long = materialize(long.groupBy(*keys, "v").agg(F.count("*").alias("times")))
    sizes = materialize(long.groupBy(*keys).agg(F.sum("times").alias("n"), F.count("*").alias("values")))
    large = sizes.where(F.col("values") > whole).select(*keys)
    if large.isEmpty():
        tagged = long.withColumn("bucket", F.lit(0))
    else:
        cuts = [i / buckets for i in range(1, buckets)]
        sketch = long.join(large, keys, "left_semi").groupBy(*keys).agg(
            F.percentile_approx("v", cuts, 10 * buckets).alias("cuts")
        )
        below = F.size(F.filter("cuts", lambda c: c < F.col("v")))
        tagged = long.join(sketch, keys, "left").select(
            *keys, "v", "times", F.when(F.col("cuts").isNull(), 0).otherwise(below).alias("bucket")
        )
    per_bucket = tagged.groupBy(*keys, "bucket").agg(F.sum("times").alias("cnt"))
    before = F.sum("cnt").over(
        Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    per_bucket = per_bucket.withColumn("before", F.coalesce(before, F.lit(0)))

    # Ranks needed per group: j and j + 1 for every p, clipped to n.
    h = [F.lit(1.0) + (F.col("n") - 1) * F.lit(float(p)) for p in probs]
    wanted = sizes.select(
        *keys,
        "n",
        F.array(*h).alias("h"),
        F.explode(
            F.array_distinct(
                F.array(*[F.least(F.floor(x) + d, F.col("n")).cast("bigint") for x in h for d in (0, 1)])
            )
        ).alias("rank"),
    )
    located = wanted.join(per_bucket, keys).where(
        (F.col("rank") > F.col("before")) & (F.col("rank") <= F.col("before") + F.col("cnt"))
    ).select(*keys, "bucket", "before", "rank")
    ranks = located.groupBy(*keys, "bucket", "before").agg(
        F.collect_list("rank").alias("ranks"), F.min("rank").alias("first"), F.max("rank").alias("final")
    )
    inside = tagged.join(ranks, [*keys, "bucket"])
    up_to = F.sum("times").over(Window.partitionBy(*keys, "bucket").orderBy("v"))
    last = inside.withColumn("last", F.col("before") + up_to)
    last = last.where((F.col("last") >= F.col("first")) & (F.col("last") - F.col("times") < F.col("final")))
    # Equal values hold the ranks up to `last`.
    held = F.filter("ranks", lambda r: (r <= F.col("last")) & (r > F.col("last") - F.col("times")))
    picked = last.select(*keys, "v", F.explode(held).alias("rank")).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("x")
    )
    out = sizes.select(*keys, "n", F.array(*h).alias("h")).join(picked, keys)

    def edge(i: int) -> Column:
        hh = F.col("h")[i]
        j = F.floor(hh).cast("bigint")
        lo = F.element_at("x", j)
        hi = F.element_at("x", F.least(j + 1, F.col("n")))
        return lo + (hh - j) * (hi - lo)

    return out.select(*keys, F.array(*[edge(i) for i in range(len(probs))]).alias("q"))


def quintile_edges(rfm: DataFrame, categories: Iterable[str] | None = ANALYSED_CATEGORIES) -> DataFrame:
    """Exact, linearly interpolated 20/40/60/80 % points of each measure per group.

    Computed by distributed selection (`exact_quantiles`), so a group of any size is
    spread over many tasks; `approx_quintile_edges` is the cheaper sketch-only answer.
    """
    long = _long(analysed(rfm, categories)).where(F.col("v").isNotNull())
    edges = exact_quantiles(long, [*GROUP, "measure"])
    return edges.select(*GROUP, "measure", *[F.col("q")[i].alias(f"q{i + 1}") for i in range(4)])


# Points of the distribution that approximate edges are read from.
GRID = 1000


def approx_quintile_edges(
    rfm: DataFrame, categories: Iterable[str] | None = ANALYSED_CATEGORIES, accuracy: int = 10000
) -> DataFrame:
    """Quintile edges from a mergeable quantile sketch, for very large groups.

    `percentile_approx` keeps a bounded summary per group. It is asked for `GRID` evenly
    spaced points, and each edge is interpolated between the two ranks around it: exact in
    groups of fewer than `GRID` products, within 0.2 % of the ranks in larger ones.
    """
    long = _long(analysed(rfm, categories)).where(F.col("v").isNotNull())
    points = long.groupBy(*GROUP, "measure").agg(
        F.percentile_approx("v", [i / GRID for i in range(GRID + 1)], accuracy).cast("array<double>").alias("points"),
        F.count("v").alias("n"),
    )

    def edge(p: float) -> Column:
        at = (F.col("n") - 1) * F.lit(float(p))
        low = F.floor(at)
        # The middle of a rank's share of the group, so that rounding can't reach the next one.
        value = lambda rank: F.element_at("points", (F.round((rank + 0.5) / F.col("n") * GRID) + 1).cast("int"))
        return value(low) + (at - low) * (value(F.least(low + 1, F.col("n") - 1)) - value(low))

    return points.select(*GROUP, "measure", *[edge(p).alias(f"q{i + 1}") for i, p in enumerate(QUINTILES)])


def _wide_edges(edges: DataFrame) -> DataFrame:
    """One row per group with the edge array of each measure: r_q, f_q, m_q."""
    return edges.groupBy(*GROUP).agg(
        *[
            F.first(
                F.when(F.col("measure") == m, F.array("q1", "q2", "q3", "q4")), ignorenulls=True
            ).alias(f"{m[0]}_q")
            for m in MEASURES
        ]
    )


def rfm_bands(
    rfm: DataFrame,
    edges: DataFrame,
    categories: Iterable[str] | None = ANALYSED_CATEGORIES,
    with_labels: bool = True,
) -> DataFrame:
    """Band 1..5 of each measure over (0, q1], (q1, q2], ..., (q4, ∞) of the product's group.

    Values ≤ 0 or null get no band, so a product sold at the reference time has no
    recency band; with tied edges the lowest matching band wins.
    """
    joined = analysed(rfm, categories).join(_wide_edges(edges), list(GROUP), "left")
    cols: list[Column] = []
    for m in MEASURES:
        cols.append(band(F.col(m), F.col(f"{m[0]}_q"), lower_bound=True).alias(f"{m[0]}_band"))
    out = joined.select(*PRODUCT, *cols)
    if not with_labels:
        return out
    return out.select(
        "*", *[band_label(F.col(f"{m[0]}_band"), LABELS[m]).alias(f"{m[0]}_label") for m in MEASURES]
    )


def category_summary(rfm: DataFrame, categories: Iterable[str] | None = ANALYSED_CATEGORIES) -> DataFrame:
    """Per group: products, total lines sold and mean recency, frequency and monetary value."""
    return analysed(rfm, categories).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("frequency").cast("bigint").alias("total_frequency"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
    )


def standardize_rfm(rfm: DataFrame, categories: Iterable[str] | None = ANALYSED_CATEGORIES) -> DataFrame:
    """Z-scores of the three measures within each group, the clustering features.

    Products without a recency are left out. Mean and population deviation (divide by
    n) per group come from one aggregate joined back; a constant measure gives 0.
    """
    products = analysed(rfm, categories).where(F.col("recency").isNotNull())
    stats = products.groupBy(*GROUP).agg(
        *[F.avg(F.col(m).cast("double")).alias(f"{m}_mean") for m in MEASURES],
        *[F.stddev_pop(F.col(m).cast("double")).alias(f"{m}_sd") for m in MEASURES],
    )

    def z(m: str) -> Column:
        sd = F.col(f"{m}_sd")
        return F.when(sd == 0, F.lit(0.0)).otherwise(
            (F.col(m).cast("double") - F.col(f"{m}_mean")) / sd
        ).alias(f"z_{m}")

    return products.join(stats, list(GROUP)).select(*PRODUCT, *[z(m) for m in MEASURES])


def approx_product_count(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct product names per branch and category value as written.

    HyperLogLog++ sketches merge across partitions, so the estimate costs one
    partial-then-final aggregation with a fixed-size buffer per group.
    """
    return (
        ledger.where(F.col("product_name").isNotNull() & F.col("category").isNotNull())
        .groupBy(*GROUP)
        .agg(F.approx_count_distinct("product_name", rsd).cast("double").alias("products"))
    )
