"""Where jobs write their tables, and the shared folder used to cut lineage.

On a cluster the shared folder is the one the cluster names in ``spark.checkpoint.dir``. Jobs read
that setting from the session. In local mode it may be unset (a laptop or a test); then each
application has its own folder under the session's warehouse directory.

Job runs write into fresh run folders. What others rely on is published: each kind of result has
one place, which always holds one whole edition. A new edition is written beside it and then takes
its place; the earlier one moves to ``<place>.earlier`` and stays there for whoever keeps the
storage in order, since no job deletes files that it did not make.
"""

from __future__ import annotations

import time
import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_DIR_CONF = "spark.wardline.outputDir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    fallback = f"{warehouse}/_wardline_shared/{sc.applicationId}"
    sc.setCheckpointDir(f"{fallback}/checkpoints")
    return fallback


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable (shared) target."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
    else:
        shared_dir(spark)


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/wardline-output"


def new_run_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    root = (output_dir or output_root(spark)).rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def published_place(spark: SparkSession, data_dir: str, name: str, output_dir: str | None = None) -> str:
    """The one place of a published result: in ``output_dir``, or in a folder for each data folder."""
    data = data_dir.rstrip("/")
    root = output_dir or f"{output_root(spark)}/published/{data.rsplit('/', 1)[-1]}-{zlib.crc32(data.encode()):08x}"
    return f"{root.rstrip('/')}/{name}"


def publish(spark: SparkSession, place: str, write: Callable[[str], object]) -> None:
    """Let ``write(folder)`` write a new edition and put it in ``place``.

    If writing fails, the earlier edition stays where it is; if the last step fails, it comes back.
    """
    edition = uuid.uuid4().hex
    staged = f"{place}.staged/{edition}"
    write(staged)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(place).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    earlier = path(f"{place}.earlier/{edition}")
    replaces = files.exists(path(place))
    if replaces:
        files.mkdirs(earlier.getParent())
        if not files.rename(path(place), earlier):
            raise OSError(f"{place} could not be replaced")
    if not files.rename(path(staged), path(place)):
        if replaces:
            files.rename(earlier, path(place))
        raise OSError(f"{staged} could not be published")


def publish_table(df: DataFrame, place: str) -> DataFrame:
    """Publish ``df`` as Parquet and return it as read back from ``place``."""
    publish(df.sparkSession, place, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def read_published(spark: SparkSession, place: str, schema: StructType | None = None) -> DataFrame | None:
    """The published table, or nothing if there is none yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(place)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    if not exists:
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(place)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing the folder, and return the table read back.

    Reading back cuts the lineage: later actions on the result scan the written files
    instead of recomputing the job.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
