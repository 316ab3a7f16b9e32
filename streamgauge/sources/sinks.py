"""Where results go: table folders, restart points and replace-style writes.

A replaced table is a folder of versions. Each write goes to a new version,
which readers see from the moment it commits, so a failure at any point leaves
the table as it was, and an empty result is a version like any other. Older
versions are left for the store's own clean-up rules. Tables that grow by
partition (days, stream batches) use Spark's dynamic partition overwrite.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLE_DIR_CONF = "spark.streamgauge.tableDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and restart points.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local session without one gets a fresh private
    folder; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamgauge-checkpoints-"))
    return sc.getCheckpointDir()


def table_dir(spark: SparkSession) -> str:
    """Root folder of the published tables: ``spark.streamgauge.tableDir`` or the warehouse."""
    root = spark.conf.get(TABLE_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{table_dir(spark)}/{name}"


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint root for one run's restart points."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def remove_run_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``run_folder`` named and this run has written, when nothing reads it any more."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", **options) -> None:
    """Overwrite only the partitions present in ``df``; others stay untouched."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet", **options) -> None:
    """Write ``df`` as the new content of the table at ``path``."""
    version = f"{path.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).options(**options).format(fmt).save(version)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the current content of a replaced table, if it was ever written."""
    return _last_committed(spark, path, "version=")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current rows of a replaced table; none if it was never written."""
    version = current_version(spark, path)
    return spark.read.schema(schema).parquet(version) if version else spark.createDataFrame([], schema)


def read_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table that grows by partition; none if nothing was ever written."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def write_jdbc_replace(df: DataFrame, url: str, table: str, properties: dict, batchsize: int = 10000) -> bool:
    """Replace a relational table's rows with ``df`` (truncate, keep the DDL).

    The result is computed and checked for rows first; an empty result leaves
    the table as it is. The store's own transaction rules decide whether the
    truncate and the insert are atomic.
    """
    staged = materialize(df)
    if staged.isEmpty():
        return False
    writer = staged.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("truncate", "true").option("batchsize", str(batchsize))
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def restart_root(spark: SparkSession) -> str:
    """A stable folder for restart points: ``spark.checkpoint.dir`` itself.

    The context's own checkpoint folder carries a per-application suffix, so
    restart points live beside it, where a new application finds them again.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = checkpoint_dir(spark).rstrip("/")
    return current.rsplit("/", 1)[0]


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: the folder itself, or a one-file glob for a single file."""
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """The folders in ``folder`` whose names start with ``prefix``, in name order."""
    if not path_exists(spark, folder):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    paths = [status.getPath() for status in found if status.isDirectory()]
    return sorted(path.toString() for path in paths if path.getName().startswith(prefix))


def _last_committed(spark: SparkSession, folder: str, prefix: str) -> str | None:
    return next((path for path in reversed(children(spark, folder, prefix)) if committed(spark, path)), None)


def committed_attempt(spark: SparkSession, stage: str) -> str | None:
    """The folder of a committed attempt under ``stage`` (``attempt=<id>`` subfolders), if any."""
    return _last_committed(spark, stage, "attempt=")


def new_attempt(stage: str) -> str:
    """A fresh attempt folder under ``stage``; earlier attempts are left as they are."""
    return f"{stage.rstrip('/')}/attempt={uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as parquet under the checkpoint folder and read it back.

    Like ``materialize`` it cuts the lineage and fixes nondeterministic
    columns, but stores columnar, compressed files.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
