"""Keep the ledger, the weekly series and the product table current as workbooks arrive.

Arriving workbook listings (rows shaped like `workbooks`) are read as a file stream
from a landing folder; each micro-batch is merged into the ledger table by path with
`reefcast.plans.ingest.apply_workbook_batch`, however late its files come. After the
merge, the weekly means and the product RFM rows of the branches the batch touched
are recomputed and replace those branches' rows, so rows of superseded files stop
counting and late rows update the weeks they belong to.

Progress lives in the stream's checkpoint folder; a micro-batch replayed after a stop
is a no-op for files already applied, so a restart neither loses nor repeats a file.
The summaries are recomputed from per-path partial aggregates that the merge keeps
beside the ledger, never from a branch's whole ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reefcast.operators import rfm as R
from reefcast.operators import series as S
from reefcast.plans.ingest import DAILY_PARTIALS, PRODUCT_PARTIALS, apply_workbook_batch
from reefcast.storage import materialize, read_partitioned, replace_partitions

WORKBOOK_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_ts", T.TimestampNTZType()),
        T.StructField("loaded_ts", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("sheets", T.ArrayType(T.StringType())),
        T.StructField("headers", T.ArrayType(T.StringType())),
    ]
)

WEEKLY_TABLE = "weekly_profit"
RFM_TABLE = "product_rfm"


def refresh_derived(spark: SparkSession, table_dir: str, touched: DataFrame) -> None:
    """Recompute the weekly means and product RFM rows of the touched branches from the
    per-path partial aggregates, and replace just those branches' partitions.

    The partials hold one row per path and sale time, or per path and product, so the
    work follows the number of files and days or products, not the branch's ledger rows.
    """
    root = table_dir.rstrip("/")
    daily = read_partitioned(spark, f"{root}/{DAILY_PARTIALS}", "path")
    products = read_partitioned(spark, f"{root}/{PRODUCT_PARTIALS}", "path")
    if daily is not None:
        weekly = S.weekly_mean(S.combine_daily(daily.join(touched, "branch_id", "left_semi")))
        replace_partitions(weekly, f"{root}/{WEEKLY_TABLE}", "branch_id", replaced=touched, partition_by=())
    if products is not None:
        # Written, as there are far fewer products than partials, and the table reads them twice.
        combined = materialize(R.combine_products(products.join(touched, "branch_id", "left_semi")))
        rfm = R.rfm_of_products(combined)
        replace_partitions(rfm, f"{root}/{RFM_TABLE}", "branch_id", replaced=touched, partition_by=())


def start_ledger_stream(
    spark: SparkSession,
    branches: DataFrame,
    ledger_lines: DataFrame,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from `landing_dir` into the tables under `table_dir`.

    With `available_now` the query processes what has landed and stops; otherwise it
    keeps running and picks up new arrivals.
    """
    arrivals = (
        spark.readStream.schema(WORKBOOK_SCHEMA)
        .option("maxFilesPerTrigger", int(files_per_trigger))
        .parquet(landing_dir)
        .select(*WORKBOOK_SCHEMA.fieldNames())
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select(F.col("branch_id").cast("bigint").alias("branch_id")).distinct()
        apply_workbook_batch(spark, branches, ledger_lines, batch, table_dir)
        # Also when the merge had nothing left to do: a stop between merge and refresh
        # replays the batch, and the summaries still have to catch up with the ledger.
        refresh_derived(spark, table_dir, touched)

    writer = arrivals.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def weekly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stream's weekly table: (branch_id, week_end, value, n_days)."""
    df = read_partitioned(spark, f"{table_dir.rstrip('/')}/{WEEKLY_TABLE}", "branch_id")
    return df.select(F.col("branch_id").cast("bigint").alias("branch_id"), "week_end", "value", "n_days")


def rfm_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stream's product table: (branch_id, category, product_name, recency, frequency, monetary)."""
    df = read_partitioned(spark, f"{table_dir.rstrip('/')}/{RFM_TABLE}", "branch_id")
    return df.select(
        F.col("branch_id").cast("bigint").alias("branch_id"),
        "category", "product_name", "recency", "frequency", "monetary",
    )
