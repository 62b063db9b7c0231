"""Session-level settings: the shared work folder for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES_CONF = "stratus.tables.dir"
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

#: Rows go to Python workers in batches of about this many bytes. Spark's default of 10,000 rows or 64 MB holds
#: whole texts several times over, in the executor and in each of its workers.
BATCH_BYTES = 4 << 20

#: Key lists up to this many rows (4 MB of long keys) are sent to every task; longer ones are shuffled.
BROADCAST_KEYS = 500_000

#: Rows of a few numbers that one task takes in a packed table.
PACKED_ROWS = 250_000

ROW_KEY = "stratus_row_key"


def small_batches(spark: SparkSession) -> None:
    """Let this session send rows to Python workers in batches of BATCH_BYTES."""
    spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without one gets a fresh folder of its own; on a cluster the setting
    must name shared storage, since executors may be lost at any time.

    Every job passes here first, so this also lets JSON objects repeat a key, as landed
    documents do; Spark's default is to refuse such documents. It also bounds the batches that
    Python workers get.
    """
    sc = spark.sparkContext
    small_batches(spark)
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        current = tempfile.mkdtemp(prefix="stratus-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current


def tables_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write: ``stratus.tables.dir``, else beside the
    checkpoints in the shared folder."""
    root = spark.conf.get(TABLES_CONF, None)
    if root:
        return root
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/stratus-tables"


def table_path(spark: SparkSession, name: str) -> str:
    return tables_dir(spark).rstrip("/") + "/" + name


#: Folder of the job that is running, "" outside of one.
_job_folder: ContextVar[str] = ContextVar("job_folder", default="")


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back, so that
    later steps neither recompute it nor depend on the executors that made it."""
    folder = _job_folder.get() or checkpoint_dir(df.sparkSession)
    path = f"{folder.rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame) -> DataFrame:
    """Stored rows of a few numbers in as many partitions as their count asks for. What fits in one
    partition is joined and grouped without a shuffle, however many partitions shuffles have."""
    return df.coalesce(1 + df.count() // PACKED_ROWS)


def tidied(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job whose stored intermediate results are removed as soon as its own result is written. Every
    call has a new folder for them; of nested jobs, the inner one's result goes when the outer one ends."""
    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        spark = SparkSession.active()
        folder = f"{(_job_folder.get() or checkpoint_dir(spark)).rstrip('/')}/job-{uuid.uuid4().hex}"
        outer = _job_folder.set(folder)
        try:
            try:
                result = job(*args, **kwargs)
            finally:
                _job_folder.reset(outer)
            return stored(result)
        finally:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return run


def content_key(*columns: str) -> Column:
    """A 64-bit number for what a row holds in ``columns``. Rows that are equal there have equal numbers, so a
    verdict on the content finds its rows again without a stored copy of them. Among a billion different
    contents, the chance that any two are confused is about three in a hundred."""
    return F.xxhash64(*[x for name in columns for x in (F.col(name), F.col(name).isNull())])


def joined(df: DataFrame, keyed: DataFrame, column: str, how: str = "inner") -> DataFrame:
    """Join ``df`` with a stored table of keys and at most a few small values. Its rows are
    counted first: few enough are broadcast, which leaves the rows of ``df`` where they are."""
    if keyed.count() <= BROADCAST_KEYS:
        keyed = F.broadcast(keyed)
    return df.join(keyed, column, how)


def matching(df: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``column`` is (``left_semi``) or is not (``left_anti``) among the
    stored one-column ``keys``."""
    return joined(df, keys.select(column), column, how)


def smallest(df: DataFrame, rows: int, order: str = "order") -> DataFrame:
    """At most ``rows`` rows with the smallest values of the number ``order``. The numbers alone are
    sorted first, so that no other column of a row leaves its task unless it is chosen."""
    least = df.select(order).orderBy(order).limit(rows).agg(F.max(order)).first()[0]
    return df.where(F.col(order) <= F.lit(least)).orderBy(order).limit(rows)
