"""Date-partitioned layers on a shared file system.

Layer paths follow ``<base>/<schema>/<table>/<partition column>=<day>/``. A day is
written by overwriting its partition directory, so writing a day again, also with no
rows, leaves only the new content. Publication goes through a run-unique staging
folder and a directory rename, so readers never see a half-written partition.

File-system calls use Hadoop's ``FileSystem`` through the session, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

# Spark's built-in Avro source, addressed by its class name (the short name needs the
# external module registered).
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def partition_values(spark: SparkSession, root: str, part_col: str) -> list[str]:
    """Values of the ``<part_col>=<value>`` folders directly below ``root``, sorted."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(part_col + "="):
            out.append(name.split("=", 1)[1])
    return sorted(out)


def layer_path(base: str, schema: str, table: str) -> str:
    return f"{base.rstrip('/')}/{schema}/{table}"


def partition_path(root: str, part_col: str, day) -> str:
    return f"{root.rstrip('/')}/{part_col}={day}"


def write_days(df: DataFrame, root: str, part_col: str, days: list | None = None,
               fmt: str = "parquet") -> list[str]:
    """Write ``df`` partitioned by ``part_col``, replacing each written day.

    Uses dynamic partition overwrite, so partitions of other days stay. Days listed in
    ``days`` that receive no rows are cleared as well. The days written are observed
    during the write itself (a bounded set of dates), not by a second pass.
    Returns the partition values written.
    """
    obs = Observation("days")
    observed = df.observe(obs, F.collect_set(F.col(part_col).cast("string")).alias("days"))
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).format(fmt).save(root))
    written = sorted(obs.get["days"] or [])
    for d in days or []:
        if str(d) not in written:
            write_partition(df.limit(0).drop(part_col), root, part_col, d, fmt)
    return written


def write_partition(df: DataFrame, root: str, part_col: str, day, fmt: str = "parquet") -> str:
    """Replace one day's partition with ``df`` (whose rows carry no partition column)."""
    path = partition_path(root, part_col, day)
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def read_layer(spark: SparkSession, root: str, fmt: str = "parquet", merge_schema: bool = False) -> DataFrame:
    r = spark.read.format(fmt)
    if merge_schema:
        r = r.option("mergeSchema", "true")
    return r.load(root)


def read_as_of(spark: SparkSession, root: str, part_col: str, day, fmt: str = "parquet",
               only_that_day: bool = False) -> DataFrame | None:
    """The partition with the greatest value on or before ``day`` (or exactly ``day``).

    Partition folders are listed, not scanned; the chosen partition is read through
    the layer root so that the filter prunes to it. Returns None when there is none.
    """
    d = str(day)
    vals = [v for v in partition_values(spark, root, part_col) if (v == d if only_that_day else v <= d)]
    if not vals:
        return None
    chosen = max(vals)
    df = spark.read.format(fmt).load(root)
    return df.where(F.col(part_col) == F.lit(chosen).cast(df.schema[part_col].dataType))


def publish_staged(spark: SparkSession, df: DataFrame, target_root: str, part_col: str, day,
                   staging_root: str, check=None, fmt: str = "parquet") -> tuple[bool, int]:
    """Stage one partition in a run-unique folder and publish it if ``check`` passes.

    Rows are counted while they are written (an observed metric). ``check`` receives
    the staged row count and returns a bool; without one the partition is published.
    Publication renames the staged folder into place; the replaced partition is moved
    into the staging folder first and removed with it. Returns ``(published, rows)``.
    """
    run = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    staged = f"{run}/{part_col}={day}"
    obs = Observation("staged")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").format(fmt).save(staged)
    n = int(obs.get["n"])
    ok = True if check is None else bool(check(n))
    fs, _ = _fs(spark, run)
    jvm = spark.sparkContext._jvm
    if ok:
        final = jvm.org.apache.hadoop.fs.Path(partition_path(target_root, part_col, day))
        fs.mkdirs(final.getParent())
        if fs.exists(final):
            fs.rename(final, jvm.org.apache.hadoop.fs.Path(f"{run}/replaced"))
        fs.rename(jvm.org.apache.hadoop.fs.Path(staged), final)
    fs.delete(jvm.org.apache.hadoop.fs.Path(run), True)
    return ok, n


def publish_dir(spark: SparkSession, staged: str | None, target_root: str, part_col: str, day,
                scratch: str) -> None:
    """Move a staged partition folder into place as ``<target_root>/<part_col>=<day>``.

    The replaced partition is first moved into ``scratch`` (a folder of this run) and
    removed from there, so readers see either the old or the new folder. ``staged`` may
    be None for a day without rows; the partition then becomes empty.
    """
    fs, _ = _fs(spark, target_root)
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    final = Path(partition_path(target_root, part_col, day))
    fs.mkdirs(final.getParent())
    trash = Path(f"{scratch.rstrip('/')}/{uuid.uuid4().hex}")
    fs.mkdirs(trash.getParent())
    if fs.exists(final):
        fs.rename(final, trash)
    if staged is not None and fs.exists(Path(staged)):
        fs.rename(Path(staged), final)
    else:
        fs.mkdirs(final)
    if fs.exists(trash):
        fs.delete(trash, True)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def mark_done(spark: SparkSession, path: str) -> None:
    """Create an empty progress marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(spark: SparkSession, database: str, table: str, root: str, part_col: str,
                   schema, comments: dict[str, str] | None = None, fmt: str = "parquet",
                   db_location: str | None = None, folders: dict[str, str] | None = None) -> str:
    """Make a layer a partitioned external SQL table with column comments.

    ``folders`` names each partition's folder; by default those are the partition folders
    below ``root``. A table that exists is never dropped: new columns are added, and each
    partition is switched to its folder in one step, so queries find it all the time.
    Partitions without a folder leave the table; their files stay. A column whose type has
    changed raises ValueError, as files written before could no longer be read.
    """
    comments = comments or {}
    name = f"`{database}`.`{table}`"

    def column(f):
        comment = comments.get(f.name)
        return f"`{f.name}` {f.dataType.simpleString()}" + (f" COMMENT {_text(comment)}" if comment else "")

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`" + (f" LOCATION {_text(db_location)}" if db_location else ""))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(map(column, schema.fields))}) USING {fmt} "
              f"PARTITIONED BY (`{part_col}`) LOCATION {_text(root)}")
    known = {f.name: f for f in spark.table(name).schema.fields}
    changed = [f.name for f in schema.fields if f.name in known and f.dataType != known[f.name].dataType]
    if changed:
        raise ValueError(f"{database}.{table} holds other types in {', '.join(changed)}")
    added = [column(f) for f in schema.fields if f.name not in known]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
    for c, comment in comments.items():
        if comment and c in known and known[c].metadata.get("comment") != comment:
            spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{c}` COMMENT {_text(comment)}")
    if folders is None:
        folders = {v: partition_path(root, part_col, v) for v in partition_values(spark, root, part_col)}
    switch_partitions(spark, name, part_col, folders)
    return f"{database}.{table}"


def switch_partitions(spark: SparkSession, name: str, part_col: str, folders: dict[str, str]) -> None:
    """Make ``folders`` the partitions of a registered table."""
    part = lambda value: f"PARTITION (`{part_col}` = {_text(value)})"
    present = {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for value in sorted(present & folders.keys()):
        spark.sql(f"ALTER TABLE {name} {part(value)} SET LOCATION {_text(folders[value])}")
    new = [f"{part(v)} LOCATION {_text(folders[v])}" for v in sorted(folders.keys() - present)]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(new)}")
    gone = [part(v) for v in sorted(present - folders.keys())]
    if gone:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(gone)}")


def write_avro(df: DataFrame, path: str, part_col: str | None = None) -> None:
    """Store a layer as Avro files."""
    w = df.write.mode("overwrite").format(AVRO)
    if part_col:
        w = w.partitionBy(part_col)
    w.save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO).load(path)


def as_date(v) -> date:
    return v if isinstance(v, date) else date.fromisoformat(str(v))
