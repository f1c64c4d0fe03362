"""Small-file I/O and directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Collection, Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the paths that exist. All paths must be on the same file system."""
    if not paths:
        return []
    file_system = _locate(spark, paths[0])[0]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return [path for path in paths if file_system.exists(path_class(path))]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it doesn't exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def iterate_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int, int]]:
    """Yield (path, size in bytes, mtime in ms) for a file, or each file directly in a folder."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    listing = file_system.listStatusIterator(hadoop_path)
    while listing.hasNext():
        if (status := listing.next()).isFile():
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()


def copy_file(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a file within or across file systems."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_locate(spark, path),
        *_locate(spark, new_path),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file or a manifest."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    write_bytes(spark, path, text.encode("utf-8"))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    file_system, target = _locate(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _locate(spark, path)[1], target
    ):
        raise OSError(f"could not rename {path} to {new_path}")


def move_folders(
    spark: SparkSession, parent: str, names: Collection[str], new_parent: str
) -> None:
    """Move folders to a new parent, merging into any existing folders of the same name."""
    if not names:
        return
    (file_system, source), (_, target) = _locate(spark, parent), _locate(
        spark, new_parent
    )
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    file_system.mkdirs(target)
    for name in names:
        moves = [
            (
                source_dir := path_class(source, name),
                target_dir := path_class(target, name),
            )
        ]
        if file_system.exists(target_dir):
            files = (status.getPath() for status in file_system.listStatus(source_dir))
            moves = [(file, path_class(target_dir, file.getName())) for file in files]
        if not all(file_system.rename(*move) for move in moves):
            raise OSError(f"could not move {parent}/{name} to {new_parent}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small new file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, path)


class TempFolder:
    """A uniquely named temporary folder under ``parent`` that only its creator can discard."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._path = f"{parent}/scratch-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        """The path of the temporary folder."""
        return self._path

    def discard(self) -> None:
        """Delete the folder and its contents."""
        file_system, hadoop_path = _locate(self._spark, self._path)
        file_system.delete(hadoop_path, True)
