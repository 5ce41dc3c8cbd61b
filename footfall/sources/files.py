"""File utilities built on the Hadoop FileSystem API, to support any storage Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if ``target`` exists."""
    file_system, destination = resolve_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(f"cannot move {source} to {target}, which exists")
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(resolve_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def name_of(path: str) -> str:
    return path.rpartition("/")[2]
