"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_READS = 16


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names directly under ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def read_first_bytes(spark: SparkSession, uri: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` from the start of a file, given its ``DataFrame.inputFiles`` URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(max_bytes))


def group_by_schema(spark: SparkSession, uris: Iterable[str]) -> list[list[str]]:
    """Group Parquet file paths by the schema in their footers, without running a Spark job."""
    hadoop_path_cls = spark._jvm.org.apache.hadoop.fs.Path
    parquet = spark._jvm.org.apache.parquet
    read_footer = parquet.hadoop.ParquetFileReader.readFooter
    metadata_filter = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def read_schema(path: str) -> str:
        footer = read_footer(hadoop_conf, hadoop_path_cls(path), metadata_filter)
        return footer.getFileMetaData().getSchema().toString()

    paths = sorted(map(unquote, uris))
    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(MAX_CONCURRENT_READS) as pool:
        for path, schema in zip(paths, pool.map(read_schema, paths)):
            paths_by_schema[schema].append(path)
    return list(paths_by_schema.values())


def check_not_input(df: DataFrame, path: str) -> None:
    """Raise ``FileExistsError`` if any input file of ``df`` is under the output ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, path)
    output_prefix = fs.makeQualified(hadoop_path).toUri().getRawPath() + "/"
    if any(urlparse(uri).path.startswith(output_prefix) for uri in df.inputFiles()):
        raise FileExistsError(f"{path} is an input of the rows to be written")


def check_safe_to_overwrite(df: DataFrame, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains inputs of ``df`` or anything but Spark output."""
    names = list_child_names(df.sparkSession, path)
    if not all(name.startswith(("part-", "_", ".")) for name in names):
        raise FileExistsError(f"{path} holds files that are not an earlier output")
    if names:
        check_not_input(df, path)
