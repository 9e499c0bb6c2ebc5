"""Detect schema drift across Parquet files, where Spark silently reads missing columns as null."""

import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat_ws,
    explode,
    expr,
    format_string,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from tillroll.schemas import TableSchema, to_ddl, quoted

_FOOTER_READER_THREADS = 16
# For each type, a sentinel value that is not expected to appear in the input.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9182736455463728191L",
    "double": "-9.182736455463728E307D",
    "string": "'9182736455463728191 marks an absent column'",
    "binary": "X'9182736455463728191F'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0918-02-07 03:06:45.546372'",
}


def group_files_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Group files by table root and schema, reading only the schema from each footer."""
    if len(paths) == 1:
        return [list(paths)]
    apache = spark._jvm.org.apache
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    as_path = apache.hadoop.fs.Path
    read_footer = apache.parquet.hadoop.ParquetFileReader.readFooter
    schema_only = (
        apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    )

    def read_schema(path: str) -> str:
        footer = read_footer(hadoop_conf, as_path(path), schema_only)
        return footer.getFileMetaData().getSchema().getFields().toString()

    groups = defaultdict(list)
    with ThreadPoolExecutor(_FOOTER_READER_THREADS) as pool:
        for path, schema in zip(paths, pool.map(read_schema, paths), strict=True):
            groups[_table_root(path), schema].append(path)
    return list(groups.values())


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files by literal path, escaping any glob characters."""
    escaped_paths = (re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths)
    return spark.read.option("basePath", _table_root(paths[0])).parquet(*escaped_paths)


def _table_root(path: str) -> str:
    """Return a file's parent folder, or the table root if that folder is a partition."""
    return re.sub(r"(?<=\.parquet)(/[^/=]+=[^/]*)+$", "", path.rpartition("/")[0])


def read_validated_stream(
    reader: DataStreamReader, path: str, schema: TableSchema
) -> DataFrame:
    """Stream Parquet files, failing on the first file that is missing a column of ``schema``.

    Each column gets a sentinel default, which Spark fills in only when a file lacks the column.
    """
    spark_schema = StructType.fromDDL(to_ddl(schema))
    for field in spark_schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[schema[field.name]]
        }
    is_missing = {
        name: expr(f"{quoted(name)} = {_MISSING_COLUMN_SENTINELS[dtype]}")
        for name, dtype in schema.items()
    }
    missing_columns = concat_ws(
        ", ", *(when(condition, name) for name, condition in is_missing.items())
    )
    error_message = format_string(
        "%s lacks required columns: %s", "_metadata.file_path", missing_columns
    )
    # Avoid a filter here: the optimizer would duplicate it for every subset of renamed columns.
    check = explode(array(assert_true(missing_columns == "", error_message).isNull()))
    output_columns = (
        col(quoted(name)).alias(name, metadata={"checked": True}) for name in schema
    )
    return (
        reader.schema(spark_schema)
        .parquet(path)
        .withColumn("_checked", check)
        .select(*output_columns)
    )
