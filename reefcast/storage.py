"""Where jobs keep intermediate and written tables.

Lineage is cut with reliable checkpoints or written tables under the shared folder the
cluster names in `spark.checkpoint.dir`; nothing goes to a machine-local temporary
folder. Written tables are versioned: each write goes to a fresh version folder, and an
empty commit marker, created only after the data are complete, makes it the current
version. Nothing is renamed, overwritten or deleted, so a stop at any point leaves
either the old or the new table visible, never a mix.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
COMMITS = "_commits"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it under the shared checkpoint folder and read it back.

    Used for results that several outputs share (fitted models, cluster assignments),
    so the Python fit behind them runs once per job, its lineage is cut, and a lost
    executor re-reads the written table instead of fitting again. A plain RDD
    checkpoint would compute the plan twice (once for the action, once to write).
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/reefcast/materialized/{new_version()}"
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [str(status.getPath().getName()) for status in fs.listStatus(hpath)]


def _touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists, so a commit is never overwritten."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the latest committed version of a versioned table, or None."""
    table_dir = table_dir.rstrip("/")
    commits = sorted(_list_names(spark, f"{table_dir}/{COMMITS}"))
    return f"{table_dir}/v-{commits[-1]}" if commits else None


def write_table(
    df: DataFrame,
    table_dir: str,
    partition_by: tuple[str, ...] | list[str] = (),
) -> str:
    """Write `df` as a new version of the table at `table_dir` and commit it.

    The data land in `<table_dir>/v-<version>`; the commit marker
    `<table_dir>/_commits/<version>` is created only after the write succeeded, and
    readers take the latest marker. Returns the folder of the committed version.
    """
    table_dir = table_dir.rstrip("/")
    version = new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir}/v-{version}")
    _touch(df.sparkSession, f"{table_dir}/{COMMITS}/{version}")
    return f"{table_dir}/v-{version}"


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The committed version of a versioned table, or None when nothing is committed."""
    folder = current_version(spark, table_dir)
    return spark.read.parquet(folder) if folder else None


def has_marker(spark: SparkSession, path: str) -> bool:
    """Whether a marker file exists."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (a stage or batch that finished)."""
    _touch(spark, path)


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Names of the marker files in a folder, sorted."""
    return sorted(_list_names(spark, folder))


MANIFEST = "manifest"


def replace_partitions(
    df: DataFrame,
    table_dir: str,
    key: str,
    replaced: DataFrame | None = None,
    partition_by: tuple[str, ...] | None = None,
) -> str:
    """Replace the rows of the key values in `replaced` (None: those present in `df`).

    The rows are written once to a fresh `v-<version>` folder (partitioned by
    `partition_by`, default the key); the table's manifest (key value → version) is then
    committed as a new version in which only those key values point to the new folder.
    Rows of other key values are neither read nor rewritten. Key values listed in
    `replaced` but absent from `df` end up empty; `df` must hold no key value outside
    `replaced`. Naming the keys spares a second evaluation of `df` just to find them.
    Returns the new folder. With a `partition_by` every task writes a file for each of its
    values, so tables of many small replacements do better with none.
    """
    spark = df.sparkSession
    table_dir = table_dir.rstrip("/")
    version = new_version()
    parts = (key,) if partition_by is None else tuple(partition_by)
    writer = df.write.mode("errorifexists")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(f"{table_dir}/v-{version}")
    if replaced is not None:
        keys = replaced.select(key).distinct()
    else:
        keys = spark.read.parquet(f"{table_dir}/v-{version}").select(key).distinct()
    fresh = keys.select(_typed_key(key), F.lit(version).alias("version"))
    held = read_current(spark, f"{table_dir}/{MANIFEST}")
    if held is not None:
        fresh = held.join(fresh.select(key), key, "left_anti").unionByName(fresh)
    write_table(fresh, f"{table_dir}/{MANIFEST}")
    _compact(spark, table_dir, key, parts)
    return f"{table_dir}/v-{version}"


# A table written by many small replacements is rewritten as one version once its
# manifest points at more data versions than this, so reads stay a bounded union.
MAX_LIVE_VERSIONS = 16


def _compact(spark: SparkSession, table_dir: str, key: str, parts: tuple[str, ...]) -> None:
    # A manifest can only reach more live versions than it has commits, so look (one
    # small count) only every MAX_LIVE_VERSIONS commits; listing the commits is cheap.
    commits = len(_list_names(spark, f"{table_dir}/{MANIFEST}/{COMMITS}"))
    if commits % MAX_LIVE_VERSIONS != 0:
        return
    manifest = read_current(spark, f"{table_dir}/{MANIFEST}")
    if manifest.select("version").distinct().count() <= MAX_LIVE_VERSIONS:
        return
    rows = read_partitioned(spark, table_dir, key)
    if rows is None:
        return
    version = new_version()
    writer = rows.write.mode("errorifexists")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(f"{table_dir}/v-{version}")
    write_table(manifest.select(key, F.lit(version).alias("version")), f"{table_dir}/{MANIFEST}")


def _typed_key(key: str):
    """Keys named like ids are stored as bigint; partition folders read back as int."""
    return F.col(key).cast("bigint").alias(key) if key.endswith("_id") else F.col(key)


def read_partitioned(spark: SparkSession, table_dir: str, key: str) -> DataFrame | None:
    """Current rows of a table written with `replace_partitions`, or None.

    One scan per data version still referenced by the manifest (bounded by the number
    of commits, not of keys), each restricted to the key values it still owns.
    """
    table_dir = table_dir.rstrip("/")
    manifest = read_current(spark, f"{table_dir}/{MANIFEST}")
    if manifest is None:
        return None
    versions = [r["version"] for r in manifest.select("version").distinct().collect()]
    parts = []
    for v in sorted(versions):
        if not _has_data(spark, f"{table_dir}/v-{v}"):
            # An empty write leaves no data file; the keys it owns have no rows.
            continue
        owned = manifest.where(F.col("version") == v).select(key)
        rows = spark.read.parquet(f"{table_dir}/v-{v}")
        if "branch_id" in rows.columns:
            rows = rows.withColumn("branch_id", F.col("branch_id").cast("bigint"))
        rows = rows.withColumn(key, _typed_key(key))
        parts.append(rows.join(owned, key, "left_semi"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _has_data(spark: SparkSession, folder: str) -> bool:
    """Whether a written folder holds at least one Parquet data file."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        if str(files.next().getPath().getName()).endswith(".parquet"):
            return True
    return False


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/reefcast/{job}/{new_version()}"


# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """`df` marked for broadcast when a count proves it has at most `max_rows` rows.

    `bound` is a cheaper frame with at least as many rows as `df` (the input it was
    filtered from), counted instead. Beyond the bound the frame is returned unchanged
    and the join shuffles both sides (or AQE picks a strategy from runtime sizes). Use
    for per-file or per-branch tables whose size grows with the data but stays far
    below the ledger's.
    """
    n = (bound if bound is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def shuffle_parts(df: DataFrame) -> int:
    """The session's shuffle partitions; an exchange into a given number isn't coalesced."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread_groups(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Range-partition `df` by `keys` so that per-group Python work runs in parallel.

    Grouped kernels (model fits, clusterings) cost far more per row than the shuffle
    that feeds them, and the input is small, so adaptive execution would otherwise
    coalesce it into a few tasks holding many groups each. Range partitioning samples
    the keys, so a handful of groups land one per partition and many groups spread
    evenly; a repartition with an explicit count is not coalesced, and the following
    group-by reuses it.
    """
    spark = df.sparkSession
    cap = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionByRange(cap, *keys)

