"""Session helpers: a UTC session and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "skywave",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session pinned to UTC with adaptive execution on.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; buckets and dates are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that write state (tables, rollups, stream checkpoints) put it here
    when the caller gives no explicit path.  Raises when the setting is absent,
    since a machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit path")
        # A local session runs on one machine, so a private temporary folder is shared
        # by all of its tasks.  Clusters must name a shared folder instead.
        import tempfile
        path = tempfile.mkdtemp(prefix="skywave-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_subdir(base: str, label: str) -> str:
    """A new, unique folder name under ``base`` for one run of a job."""
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def list_committed(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``path`` starting with ``prefix`` whose Spark write
    committed (they hold a ``_SUCCESS`` marker).  Empty when ``path`` is absent."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return names


def list_subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``path`` starting with ``prefix`` (none if absent)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return [s.getPath().getName() for s in fs.listStatus(root)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)]
