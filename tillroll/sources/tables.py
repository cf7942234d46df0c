"""Reading and writing tables.

Jobs take DataFrames; these helpers are the only places that touch storage.
Paths always come from the caller.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight columns of the raw invoice-line source, by header name.
RAW_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def require_columns(df: DataFrame, columns, what: str = "source") -> DataFrame:
    """Fail when a named column is missing; select the named columns in order."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")
    return df.select(*columns)


def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed invoice-line table with its eight text columns, by name."""
    df = read_table(spark, base_dir, "invoice_lines")
    df = require_columns(df, RAW_COLUMNS, "invoice_lines")
    return df.select(*[df[c].cast("string").alias(c) for c in RAW_COLUMNS])


def ingest_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV with every column as text and no cleaning.

    A doubled quote inside a quoted field is one literal quote.  A missing
    file or a missing required column is an error.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return require_columns(df, RAW_COLUMNS, path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the shared folder the session names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a private scratch folder;
    a cluster session must name a shared folder, since executors can be lost
    and a machine-local folder would go with them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


_stored_folders: list[tuple[SparkSession, str]] = []


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and return a scan of it.

    Used where a result is read several times, or where an iteration would
    otherwise drag its whole history along: the upstream chain runs once, a
    lost executor replays nothing before the written table, and later reads
    take only the columns they need.  The folders of a process are removed
    when it ends.
    """
    spark = df.sparkSession
    if not _stored_folders:
        atexit.register(_remove_stored)
    folder = f"{ensure_checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    _stored_folders.append((spark, folder))
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _remove_stored() -> None:
    """Remove the folders that ``stored`` made in this process, if Spark still runs."""
    while _stored_folders:
        spark, folder = _stored_folders.pop()
        if spark.sparkContext._jsc is None:
            continue
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def parallelism(spark: SparkSession) -> int:
    """Partitions for work that is far larger than the table it starts from."""
    try:
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        configured = 200
    return max(configured, spark.sparkContext.defaultParallelism)


# Tables proven to hold at most this many rows may be broadcast.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of an already small
    (aggregated) table; beyond the bound the table is left to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
