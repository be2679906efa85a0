"""Products over time and across spellings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reefcast.functions.dates import whole_days
from reefcast.operators import rfm as R
from reefcast.operators.ledger import ANALYSED_CATEGORIES
from reefcast.storage import broadcast_if_small, materialize

BANDS = ("r_band", "f_band", "m_band")


def product_band_history(ledger: DataFrame, categories: Iterable[str] = ANALYSED_CATEGORIES) -> DataFrame:
    """Each product's values and bands as they stood at the end of each year with sales.

    Returns (branch_id, year, category, product_name, recency, frequency, monetary, r_band,
    f_band, m_band, r_move, f_move, m_move) from a product's first year on. Only rows with a
    sale time count. A year's edges come from the products sold by then, and its moves are the
    bands less those of the branch's year before. The ledger is aggregated once per year and
    product; the years are then added up.
    """
    dated = ledger.where(F.col("sale_time").isNotNull()).withColumn("year", F.year("sale_time"))
    yearly = materialize(R.product_partials(dated, ["year"]))
    years = yearly.groupBy("branch_id", "year").agg(F.max("last_sale").alias("reference_time"))
    named = yearly.where(F.col("product_name").isNotNull() & F.col("category").isin(list(categories)))
    first = named.groupBy(*R.PRODUCT).agg(F.min("year").alias("first_year"))
    listed = first.join(broadcast_if_small(years), "branch_id").where("year >= first_year").drop("first_year")
    in_order = Window.partitionBy(*R.PRODUCT).orderBy("year")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = listed.join(named, [*R.PRODUCT, "year"], "left").select(
        *R.PRODUCT, "year", "reference_time",
        F.max("last_sale").over(so_far).alias("last_sale"),
        F.sum("frequency").over(so_far).alias("frequency"),
        F.sum("revenue_sum").over(so_far).alias("revenue_sum"),
    )
    # Branch and year together take the place of the branch, so every year has its own edges.
    values = materialize(totals.select(
        F.struct("branch_id", "year").alias("branch_id"), "category", "product_name",
        whole_days("last_sale", "reference_time").cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("revenue_sum").cast("double"), F.lit(0.0)).alias("monetary"),
    ))
    bands = R.rfm_bands(values, R.quintile_edges(values, categories), categories, with_labels=False)
    moves = [(F.col(b) - F.lag(b).over(in_order)).alias(f"{b[0]}_move") for b in BANDS]
    return values.join(bands, list(R.PRODUCT)).select(
        "branch_id.*", "category", "product_name", *R.MEASURES, *BANDS
    ).select("branch_id", "year", "category", "product_name", *R.MEASURES, *BANDS, *moves)


def unify_product_names(ledger: DataFrame) -> DataFrame:
    """Every spelling of a product with its main one.

    Spellings are pairs (category, product_name) as written; those that are equal without outer
    spaces and in lower case are one product. Returns the pair, its `lines`, the product's most
    frequent pair as `main_category` and `main_name` (ties: the lower category, then the lower
    name) and the `product_lines` of all its pairs. Rows without a name or category don't count.
    """
    pair = ("category", "product_name")
    spelled = ledger.where(F.col("category").isNotNull() & F.col("product_name").isNotNull()).groupBy(*pair).agg(F.count("*").alias("lines"))
    keyed = materialize(spelled.select("*", *[F.lower(F.trim(c)).alias(f"same_{c}") for c in pair]))
    same = [f"same_{c}" for c in pair]
    main = keyed.groupBy(*same).agg(
        F.min(F.struct((-F.col("lines")).alias("fewer"), *pair)).alias("main"), F.sum("lines").alias("product_lines")
    )
    return keyed.join(main, same).select(
        *pair, "lines", F.col("main.category").alias("main_category"), F.col("main.product_name").alias("main_name"), "product_lines"
    )
