"""File utilities and storage for intermediate results, on any Hadoop-compatible file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tallyfx.session import default_settings

# Materializing truncates lineage, so upstream shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_current_run: ContextVar[ExitStack | None] = ContextVar("run", default=None)


def glob_paths(spark: SparkSession, base_dir: str, *patterns: str) -> list[str]:
    """Return the sorted paths matching any glob pattern, relative to ``base_dir``. Patterns must have equal depth."""
    fs, glob = _get_fs_and_path(spark, f"{base_dir}/{{{','.join(patterns)}}}")
    if not (statuses := fs.globStatus(glob)):
        return []
    # Fetch all paths as one "{uri,uri}" string to avoid several JVM calls per path.
    apache = spark._jvm.org.apache
    joined_uris = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    paths = re.split(r",(?=[\w+.-]+:/)", joined_uris[1:-1])
    depth = patterns[0].count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits partition discovery to one task per core instead of one per directory."""
    num_tasks = spark.sparkContext.defaultParallelism
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"could not create {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A path of its own for one run, inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfx-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tallyfx/{label}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary directory for intermediate results, which are written to storage to survive executor loss.

    As a context manager, it is deleted on exit. It is the only thing that this library ever deletes.
    """

    def __init__(
        self, spark: SparkSession, inside: str | None = None, label: str = "scratch"
    ):
        self._spark = spark
        self._saved = 0
        self._path = (
            f"{inside}/{uuid.uuid4().hex}" if inside else new_work_folder(spark, label)
        )

    @classmethod
    def for_run(cls, spark: SparkSession, label: str = "scratch") -> Self:
        """Return a scratch directory that is deleted when the enclosing ``run_scope`` exits, or kept if there is none."""
        scratch = cls(spark, label=label)
        exit_stack = _current_run.get()
        return scratch if exit_stack is None else exit_stack.enter_context(scratch)

    @property
    def path(self) -> str:
        """The path of the scratch directory."""
        return self._path

    def save(self, frame: DataFrame, name: str | None = None) -> DataFrame:
        """Write the DataFrame and read it back, to compute it once, truncate its lineage and get size statistics."""
        self._saved += 1
        path = f"{self._path}/{name or self._saved}"
        with default_settings(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            frame.write.parquet(path)
        return self._spark.read.schema(frame.schema).parquet(path)

    def remove(self) -> None:
        """Delete the directory. DataFrames saved in it can no longer be read."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


@contextmanager
def run_scope() -> Iterator[None]:
    """Delete everything materialized in this context on exit. Write or collect results before leaving it."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_current_run.reset, _current_run.set(exit_stack))
        yield


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back. The files are kept until ``run_scope`` exits."""
    return ScratchFolder.for_run(frame.sparkSession).save(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Partitions cached on a lost executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
