"""Session helpers: building a local session for tests and tools, and finding the
shared work folder that jobs use for staging, checkpoints and written layers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every daybook job relies on: ANSI typing with explicit try_* functions,
# adaptive execution for skewed joins and partition coalescing, and UTC wall clocks.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


#: Settings that jobs give to a session which doesn't have them yet.
#:
#: Typing a line of many columns makes one long generated function. The JVM never compiles
#: functions of over 8000 bytes; with this limit Spark generates shorter ones instead.
JOB_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def prepare(spark: SparkSession) -> None:
    """Give the session the settings of :data:`JOB_CONF`, except those that its configuration names."""
    named = {k for k, _ in spark.sparkContext.getConf().getAll()}
    for k, v in JOB_CONF.items():
        if k not in named:
            spark.conf.set(k, v)


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with daybook's defaults.

    ``checkpoint_dir`` is only applied when given; on a cluster the shared folder comes
    from ``spark.checkpoint.dir`` set by the platform.
    """
    builder = SparkSession.builder.master(master).appName("daybook")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write (layers, staging, checkpoints) put their output below it so
    that every executor sees the same files. Raises when the session names none.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; daybook needs a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder below the shared folder."""
    return f"{shared_dir(spark)}/daybook-{label}-{uuid.uuid4().hex[:12]}"
