"""Where catlens keeps intermediate and published tables.

Intermediate results are cut from their lineage with a reliable
``checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``, so a lost executor costs a re-read, not a
re-computation of the whole plan. Published tables are written as
versioned Parquet folders under a root the caller chooses, each followed
by a small pointer file; readers take the newest pointer, so a rerun
replaces what they see without deleting or appending to an earlier
version.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from catlens.constants import DIMENSIONS

log = logging.getLogger(__name__)

VERSIONS = "_versions"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the session names in ``spark.checkpoint.dir``, or
    the checkpoint folder set on its context, if either is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir() or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Published tables live here under stable names, so a rerun in a new
    session finds the earlier versions. Local sessions without one get a
    private temporary folder; cluster sessions must configure a folder
    every executor can reach.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        root = tempfile.mkdtemp(prefix="catlens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows go to a reliable checkpoint in the shared folder, so a lost
    executor costs a re-read. Spark removes the files once the frame is no
    longer referenced if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is set.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_root(spark: SparkSession, name: str, source: str) -> str:
    """Stable location of the table ``name`` made from ``source``, in the shared folder."""
    dataset = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/catlens/{dataset}/{name}"


def file_state(spark: SparkSession, path: str) -> str:
    """What tells one state of the files under ``path`` from another.

    It covers every file's name, size and time of change, so it differs after a
    file was added, replaced or removed, whatever its time. No file is opened,
    and Spark adds up the list, however long.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count(F.lit(1)), F.coalesce(F.sum(one), F.lit(0))).first()
    return hashlib.sha256(f"{n}:{total}".encode()).hexdigest()[:16]


def has_version(spark: SparkSession, root: str) -> bool:
    """Whether a complete version was published under ``root``."""
    try:
        return not spark.read.text(f"{root.rstrip('/')}/{VERSIONS}/*").isEmpty()
    except AnalysisException:
        return False


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` in the shared folder."""
    return f"{shared_root(spark)}/catlens-scratch/{name}-{uuid.uuid4().hex}"


def publish(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version under ``root`` and make it current.

    The version's data is written first; only then is its pointer added,
    so readers never see a half-written table. Nothing is deleted: each
    run adds a new version folder and a new pointer. Versions order by the
    UTC time of publication. Returns the version path.
    """
    spark = df.sparkSession
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    base = root.rstrip("/")
    path = f"{base}/data/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    pointer = spark.createDataFrame([(f"{version} {path}",)],
                                    StructType([StructField("value", StringType())]))
    pointer.coalesce(1).write.mode("errorifexists").text(f"{base}/{VERSIONS}/{version}")
    log.info("published %s", path)
    return path


def current_version(spark: SparkSession, root: str) -> str:
    """Path of the newest complete version under ``root``."""
    latest = (spark.read.text(f"{root.rstrip('/')}/{VERSIONS}/*")
              .agg(F.max("value")).first()[0])
    if latest is None:
        raise FileNotFoundError(f"no published version under {root}")
    return latest.split(" ", 1)[1]


# -- the combination count table -------------------------------------------

def count_table(records: DataFrame, dims: Sequence[str] = DIMENSIONS,
                weight: str | None = None) -> DataFrame:
    """One row per distinct combination of the dimension labels with ``n``.

    Every unsampled count, distribution or crosstab over these dimensions,
    filtered on them or not, can be answered from it by summing ``n``.
    With ``weight`` the input rows are pre-aggregated and their weights
    are summed.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (records.groupBy(*[records[d] for d in dims])
            .agg(measure.cast("long").alias("n")))


def store_count_table(records: DataFrame, root: str,
                      dims: Sequence[str] = DIMENSIONS, weight: str | None = None) -> str:
    """Publish the count table under ``root``; returns the version path."""
    return publish(count_table(records, dims, weight), root)


def read_count_table(spark: SparkSession, root: str) -> DataFrame:
    """The current stored count table under ``root``."""
    return spark.read.parquet(current_version(spark, root))


# -- the normalised record table, partitioned by term ------------------------

def write_normalized(normalized: DataFrame, root: str, partition: str,
                     dims: Sequence[str] = DIMENSIONS) -> str:
    """Publish normalised records partitioned by the ``partition`` label.

    Spark writes an empty partition value as its default (null) partition;
    normalised labels are never null, so :func:`read_normalized` maps that
    partition back to the empty label.

    The rows are rebalanced on the partition label before writing, so each
    term's rows reach a few tasks and each task writes few files; adaptive
    execution splits a term holding a large share of the rows across
    tasks and merges small ones.
    """
    return publish(normalized.select(*dims).hint("rebalance", partition), root, [partition])


def read_normalized(spark: SparkSession, root: str, partition: str,
                    dims: Sequence[str] = DIMENSIONS, version: str | None = None) -> DataFrame:
    """Read the current normalised table, or the ``version`` at that path, with every label as text.

    The schema is given, so partition values such as ``202410`` stay text,
    and filters on the partition label prune folders.
    """
    schema = StructType([StructField(d, StringType()) for d in dims])
    df = spark.read.schema(schema).parquet(version or current_version(spark, root))
    return df.select(*[
        F.coalesce(df[d], F.lit("")).alias(d) if d == partition else df[d]
        for d in dims])
