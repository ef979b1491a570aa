"""Session settings and shared-storage helpers used by every job."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# The call log stores local wall-clock times without a zone; the engine keeps
# them as UTC instants so that time arithmetic is plain wall-clock arithmetic.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def ship_code() -> None:
    """Send this package's Python functions to executors with each job.

    Functions run by ``mapInPandas`` are otherwise pickled by reference, and
    a worker that cannot import the package (not installed on the cluster,
    or the driver found it through its own path) would fail the task.
    """
    import pyspark.cloudpickle as cloudpickle

    import embertide

    cloudpickle.register_pickle_by_value(embertide)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_code()
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local folder: on a cluster every
    executor must see what another one wrote.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    found = conf_dir or spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all "
            "executors before running jobs that write tables"
        )
    return found.rstrip("/")


def source_tag(*parts: str) -> str:
    """A short stable tag naming a set of inputs, used to key output folders."""
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:12]


# Bumped whenever the layout of resumable state changes, so a new layout
# never resumes from state an older one wrote.
STATE_LAYOUT = "v8"


def stable_output(spark: SparkSession, name: str, *inputs: str) -> str:
    """A folder that stays the same across reruns over the same inputs."""
    return f"{shared_dir(spark)}/embertide/{name}-{STATE_LAYOUT}-{source_tag(*inputs)}"


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output; nothing existing is overwritten."""
    return f"{shared_dir(spark)}/embertide/{name}/run-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new Parquet table at ``path`` (which must not exist)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage, so a lost executor never forces a recompute of the
    whole job, and it is how the jobs "write" their result tables.
    """
    path = fresh_output(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Write tables that only the next step reads, like ``materialize`` does.

    Each table replaces the one last written under its name, and that one is
    removed, as are the tables named in ``done``. So are shuffle files, once the table that they led to is there. A long
    chain of steps thus takes the room of its largest step, not of all together.
    """
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, "false")
    held: dict[str, str] = {}

    def write(df: DataFrame, name: str, *done: str) -> DataFrame:
        path = fresh_output(spark, name)
        write_parquet(df, path)
        for old in {name, *done} & held.keys():
            hpath, fs = _hadoop_path(spark, held.pop(old))
            fs.delete(hpath, True)
        held[name] = path
        return spark.read.parquet(path)

    spark.conf.set(cleanup, "true")
    try:
        yield write
    finally:
        spark.conf.set(cleanup, before)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def committed_writes(spark: SparkSession, table: str, pattern: str = "*") -> list[str]:
    """Folders under ``table`` that a finished write left, in order of name.

    A write that was cut off has no ``_SUCCESS`` file. Its folder stays as it
    is and is never read; the next try writes to a folder of its own.
    """
    hpath, fs = _hadoop_path(spark, f"{table}/{pattern}/_SUCCESS")
    return sorted(f.getPath().getParent().toString() for f in fs.globStatus(hpath) or [])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def source_signature(spark: SparkSession, path: str) -> str:
    """Size, file count and modification time of a file or folder, so that a
    table derived from it is rebuilt whenever it changes."""
    hpath, fs = _hadoop_path(spark, path)
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"


def derived_table(
    spark: SparkSession, name: str, source: str | list[str], build, partition_by: list[str] | None = None
) -> DataFrame:
    """A table derived from one or more ``source`` tables by ``build()``, written once to shared
    storage and reused by later jobs while the sources are unchanged.

    Every build writes to a folder of its own, and readers take a finished one.
    So a reader never sees a half-written table, and jobs that build the same
    table at once do not get in each other's way.
    """
    sources = [source] if isinstance(source, str) else source
    path = stable_output(spark, name, *sources, *[source_signature(spark, s) for s in sources])
    if not committed_writes(spark, path, "build=*"):
        write_parquet(build(), f"{path}/build={uuid.uuid4().hex}", partition_by)
    return spark.read.parquet(committed_writes(spark, path, "build=*")[0])
