"""The product page: RFM, bands, elbow-chosen k-means and named segments.

`build_product_page` declares every table of the page from the conformed ledger; the
Python-backed steps (cost curves and assignments) are checkpointed once so that the
tables that share them do not run the clustering again. `segment_products` is the
whole job: it reads the ledger once for all branches, runs every group in one job,
and writes the per-product segment table and its companions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcast.operators import clustering as cl
from reefcast.operators import rfm as R
from reefcast.operators import segments as sg
from reefcast.operators.ledger import ANALYSED_CATEGORIES
from reefcast.storage import materialize, write_table


SEGMENT_COLUMNS = (
    "branch_id", "category", "product_name", "recency", "frequency", "monetary",
    "r_band", "f_band", "m_band", "cluster", "legend", "status",
)


@dataclass(frozen=True)
class ProductPage:
    rfm: DataFrame
    edges: DataFrame
    bands: DataFrame
    summary: DataFrame
    z: DataFrame
    curve: DataFrame
    elbow: DataFrame
    status: DataFrame
    assigned: DataFrame
    profiles: DataFrame
    legends: DataFrame
    shares: DataFrame


def build_product_page(
    branches: DataFrame,
    ledger: DataFrame,
    categories: Iterable[str] = ANALYSED_CATEGORIES,
    share: bool = True,
) -> ProductPage:
    """All tables of the product page for every branch and analysed category."""
    categories = tuple(categories)
    rfm = R.product_rfm(ledger)
    if share:
        rfm = materialize(rfm)
    edges = R.quintile_edges(rfm, categories)
    if share:
        edges = materialize(edges)
    bands = R.rfm_bands(rfm, edges, categories)
    summary = R.category_summary(rfm, categories)
    z = R.standardize_rfm(rfm, categories)
    found = cl.clusterings(z)
    if share:
        found = materialize(found)
    curve = found.drop("centres")
    elbow = cl.elbow_k(curve)
    status = cl.segment_group_status(branches, rfm, elbow, categories)
    assigned = cl.kmeans_assign(z, found, elbow)
    if share:
        assigned = materialize(assigned)
    profiles = sg.cluster_profiles(assigned, rfm)
    legends = sg.segment_legends(profiles, edges)
    shares = sg.segment_shares(assigned, legends)
    return ProductPage(rfm, edges, bands, summary, z, curve, elbow, status, assigned, profiles, legends, shares)


def segment_table(page: ProductPage) -> DataFrame:
    """One row per clustered product: RFM, bands, cluster, legend and group status."""
    names = page.legends.select(*sg.SEGMENT, "legend")
    return (
        page.assigned.select(*R.PRODUCT, "cluster")
        .join(page.rfm, list(R.PRODUCT))
        .join(page.bands.select(*R.PRODUCT, "r_band", "f_band", "m_band"), list(R.PRODUCT), "left")
        .join(names, list(sg.SEGMENT), "left")
        .join(page.status.select(*R.GROUP, "status"), list(R.GROUP), "left")
        .select(
            *R.PRODUCT, "recency", "frequency", "monetary", "r_band", "f_band", "m_band",
            "cluster",
            F.coalesce(F.col("legend"), F.concat(F.lit("Cluster "), F.col("cluster").cast("string"))).alias("legend"),
            "status",
        )
    )


def segment_products(
    branches: DataFrame,
    ledger: DataFrame,
    out_dir: str | None = None,
    categories: Iterable[str] = ANALYSED_CATEGORIES,
) -> DataFrame:
    """The product page job; with `out_dir`, its tables are written there as new versions.

    Written: `segments` (per product, partitioned by branch), `cost_curves`,
    `legends`, `shares`, `category_summary` and `group_status`.
    """
    page = build_product_page(branches, ledger, categories)
    table = segment_table(page)
    if out_dir is not None:
        root = out_dir.rstrip("/")
        write_table(table, f"{root}/segments", partition_by=("branch_id",))
        write_table(page.curve, f"{root}/cost_curves")
        write_table(page.legends, f"{root}/legends")
        write_table(page.shares, f"{root}/shares")
        write_table(page.summary, f"{root}/category_summary")
        write_table(page.status, f"{root}/group_status")
    return table
