"""File system utilities built on Spark's Hadoop configuration, plus scratch and staging storage."""

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

Stage = Callable[[DataFrame], DataFrame]

# Disables Spark's _SUCCESS marker, for writes that signal completion some other way.
NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_current_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)
# Per session: the number of active staging contexts and the original shuffle cleanup setting.
_staging_lock = threading.Lock()
_open_blocks = Counter()
_setting_before = {}


@lru_cache(maxsize=32)
def _java_class(jvm, name: str):
    return getattr(jvm, name)


def _hadoop_path(spark: SparkSession, path: str):
    return _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return name.startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    try:
        statuses = (
            file_system.listStatus(hadoop_path)
            if file_system.exists(hadoop_path)
            else []
        )
    except Py4JJavaError:
        # Another job may have deleted its folder after the existence check.
        if file_system.exists(hadoop_path):
            raise
        return []
    if not len(statuses):
        return []
    # Join the paths in the JVM so the number of Py4J calls does not grow with the listing.
    paths = _java_class(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    joined = (
        _java_class(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("/./")
    )
    return sorted(path.rpartition("/")[2] for path in joined.split("/./"))


def get_folder_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the total size in bytes and the number of files under a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def has_parquet_rows(spark: SparkSession, uri: str) -> bool:
    """Return whether a file from ``DataFrame.inputFiles`` has rows, using its Parquet footer."""
    jvm = spark._jvm
    package = "org.apache.parquet.hadoop"
    hadoop_path = _hadoop_path(spark, _java_class(jvm, "java.net.URI")(uri))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file = _java_class(jvm, f"{package}.util.HadoopInputFile").fromPath(
        hadoop_path, hadoop_conf
    )
    if is_hidden(hadoop_path.getName()) or not file.getLength():
        return False
    with closing(_java_class(jvm, f"{package}.ParquetFileReader").open(file)) as reader:
        return reader.getRecordCount() > 0


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.create(hadoop_path, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = _get_filesystem_and_path(spark, f"{path}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    move(spark, f"{path}.draft", path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()
    except Py4JJavaError:
        if file_system.exists(hadoop_path):
            raise
        return None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that must not exist yet."""
    (file_system, source_path), target_path = _get_filesystem_and_path(
        spark, source
    ), _hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def set_file_extension(spark: SparkSession, folder: str, ending: str) -> None:
    """Replace ``.txt`` with ``ending`` on a folder's part files, keeping any compression suffix."""
    for name in list_folder(spark, folder):
        stem, txt_extension, compression = name.rpartition(".txt")
        if txt_extension and name.startswith("part-"):
            move(spark, f"{folder}/{name}", f"{folder}/{stem}{ending}{compression}")


class ManagedFolder:
    """A uniquely named folder created by this run. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="snaplake-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when its :func:`scratch_scope` or the app exits."""
    folder = ManagedFolder(spark, shared_folder(spark), label)
    if (scope := _current_scratch_scope.get()) is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders and staged copies created in this context on exit.

    Intended for jobs that write their results to storage: a DataFrame created inside the context
    must not be read after it exits.
    """
    with ExitStack() as cleanup:
        cleanup.callback(
            _current_scratch_scope.reset, _current_scratch_scope.set(cleanup)
        )
        yield


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and return a DataFrame that reads it back.

    Unlike a cache, the copy survives executor loss and truncates the lineage. It also gives the
    planner accurate size statistics, so a small result is broadcast and a large one is not.
    """
    return _copied(df, scratch_folder(df.sparkSession, "stage"))


@contextmanager
def staged_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`staged`, but delete the copy on exit, as long-running jobs require."""
    folder = ManagedFolder(df.sparkSession, shared_folder(df.sparkSession), "stage")
    try:
        yield _copied(df, folder.path)
    finally:
        folder.remove()


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`staged` for intermediate results, which are deleted on exit.

    Inside the context Spark also deletes each step's shuffle files when the step finishes, so peak
    disk usage is that of the largest step rather than the sum of all steps.
    """
    with _enable_shuffle_cleanup(spark), ExitStack() as cleanup:
        yield lambda df: cleanup.enter_context(staged_briefly(df))


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the duration of the context.

    Contexts may overlap across threads, so the last one to exit restores the original setting.
    """
    with _staging_lock:
        _setting_before.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY))
        _open_blocks[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        with _staging_lock:
            _open_blocks[spark] -= 1
            if not _open_blocks[spark]:
                del _open_blocks[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, _setting_before.pop(spark))


def _copied(df: DataFrame, folder: str) -> DataFrame:
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
