"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "plantline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    ANSI mode stays on; operators guard their own divisions.  The session
    time zone is pinned to UTC because every timestamp in the plant data is UTC.
    Case mapping (``lower`` in the text tokenizer) uses the JVM rather than
    ICU: ICU's tables take 10-15 s to load in every new JVM, and both give the
    same result on the plant's text.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    cores = os.cpu_count() or 8
    builder = (
        builder
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("PLANTLINE_DRIVER_MEMORY", "16g"))
        .config("spark.sql.autoBroadcastJoinThreshold", str(32 * 1024 * 1024))
        .config("spark.sql.icu.caseMappings.enabled", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without the setting, as in tests, gets a fresh folder under the
    system's temporary directory.  On a cluster the setting must name a shared file
    system; without it this raises an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not (sc.master == "local" or sc.master.startswith("local[")):
        raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="plantline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored_columns(df: DataFrame) -> DataFrame:
    """``df`` saved once under the shared checkpoint folder, compressed by column, for later reads of some or all columns.

    For tables of many columns, whose checkpoints would hold eight bytes for every cell, empty ones too.
    """
    path = os.path.join(shared_checkpoint_dir(df.sparkSession), f"columns-{uuid.uuid4()}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_files(spark: SparkSession, path: str) -> tuple[bool, list[tuple[str, int, int]]]:
    """Whether ``path`` is a folder, and name, size and change time of its entries or of the file itself.

    Asks the file system that Spark reads the path from; a path that is not there has no entries.
    """
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(at):
        return False, []
    found = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(at)]
    return files.getFileStatus(at).isDirectory(), sorted(found)
