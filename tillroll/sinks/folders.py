"""Inspect folders and read or write marker files on any file system that Spark can write to."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tillroll.session import join_path

# Formats without a transaction log, where only a marker file shows that a write completed.
FILE_FORMATS = ("parquet", "orc")
# zstd halves the size of hex digests, which Parquet's default codec cannot compress.
COMPRESSION = "zstd"


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, resolving a relative one against the working directory."""
    file_system, path = get_fs_and_path(spark, folder)
    return file_system.makeQualified(path).toString()


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, path = get_fs_and_path(spark, folder)
    return file_system.exists(path)


def is_fully_written(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a committed write."""
    return folder_exists(spark, join_path(folder, "_SUCCESS"))


def list_folder_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, or return an empty list if it is missing."""
    file_system, path = get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(path)]


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each non-hidden file's ``path``, ``length`` and ``modified`` time in microseconds."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.select(
        "path", "length", unix_micros("modificationTime").alias("modified")
    )


def detect_file_format(spark: SparkSession, folder: str) -> str | None:
    """Return which of ``FILE_FORMATS`` a table's part files use, or ``None`` if none match."""
    file_system, path = get_fs_and_path(spark, folder)
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if name.startswith("part-") and name.rpartition(".")[2] in FILE_FORMATS:
            return name.rpartition(".")[2]
        if "=" in name and (
            file_format := detect_file_format(spark, join_path(folder, name))
        ):
            return file_format
    return None


def read_committed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet or ORC table, raising ``LookupError`` if it is missing or incomplete."""
    if not is_fully_written(spark, folder):
        reason = "only partly written" if folder_exists(spark, folder) else "absent"
        raise LookupError(f"the table {folder} is {reason}")
    return spark.read.load(folder, detect_file_format(spark, folder) or FILE_FORMATS[0])


def check_safe_to_overwrite(spark: SparkSession, folder: str, *extensions: str) -> None:
    """Raise ``FileExistsError`` if an overwrite would delete anything but earlier Spark output."""
    if not folder_exists(spark, folder):
        return
    is_part_file = col("path").rlike(rf"/part-[^/]*\.({'|'.join(extensions)})$")
    if unexpected_file := list_data_files(spark, folder).filter(~is_part_file).first():
        raise FileExistsError(
            f"{folder} is not replaced, because it holds {unexpected_file.path}"
        )


def sibling_path(folder: str, suffix: str) -> str:
    """Return a path next to a table's folder, so that it survives an overwrite of the table."""
    return f"{str(folder).rstrip('/')}.{suffix}"


def write_marker(spark: SparkSession, marker_path: str, text: str) -> None:
    """Write a line of text to a marker file. An interrupted write leaves the file empty."""
    file_system, path = get_fs_and_path(spark, marker_path)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, marker_path: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    file_system, path = get_fs_and_path(spark, marker_path)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_or_create_layout_param(
    spark: SparkSession, marker_path: str, compute_value: Callable[[], int]
) -> int:
    """Return a table layout parameter, computing and persisting it on first use."""
    if not (value := read_marker(spark, marker_path)):
        write_marker(spark, marker_path, value := str(compute_value()))
    return int(value)


def get_fs_and_path(spark: SparkSession, folder: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(folder))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
