"""Read landing tables. Each is a file or folder named ``<table>.parquet`` under ``data_dir``."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NullType,
    NumericType,
    TimestampType,
)

from tillroll import schemas
from tillroll.operators.feeds import normalize_headers, union_feeds
from tillroll.schemas import TableSchema, SchemaError, quoted
from tillroll.session import join_path
from tillroll.sources.footers import (
    read_validated_stream,
    group_files_by_schema,
    read_files,
)

FEED_A_TABLE = "txn_feed_a"
FEED_B_TABLE = "txn_feed_b"
CATALOG_TABLE = "product_catalog"
UPDATES_TABLE = "product_updates"
ARRIVALS_TABLE = "txn_arrivals"
UPLOADS_TABLE = "bronze_workbooks"
OUTLET_UPLOADS_TABLE = "outlet_workbooks"
CITIES_TABLE = "city_directory"

# Approximate input size of each micro-batch when processing a backlog.
MICRO_BATCH_BYTES = 64 * 2**30

# For each declared type, the source types that may be cast to it.
_NARROWER_TYPES = {
    "bigint": (IntegralType,),
    "double": (NumericType,),
    "string": (IntegralType, DateType),
    "timestamp_ntz": (TimestampType,),
}


def conform_to_schema(
    df: DataFrame, schema: TableSchema, required: Iterable[str], source_name: str
) -> DataFrame:
    """Normalize column names, then cast and reorder the columns to match ``schema``.

    Columns not in the schema are appended unchanged. Raises ``SchemaError`` if a required column
    is missing or if casting a column could change its values.
    """
    df = normalize_headers(df)
    schemas.require_columns(df.columns, required, source_name)

    def build_cast_expr(name: str) -> str:
        actual_type = df.schema[name].dataType
        declared_type = schema[name]
        if actual_type.simpleString() == declared_type:
            return quoted(name)
        if not isinstance(
            actual_type, (NullType, *_NARROWER_TYPES.get(declared_type, ()))
        ):
            raise SchemaError(
                f"{source_name} holds {name} as {actual_type.simpleString()} instead of {declared_type}"
            )
        return f"CAST({quoted(name)} AS {declared_type}) AS {quoted(name)}"

    columns = df.columns
    declared_exprs = [build_cast_expr(name) for name in schema if name in columns]
    select_exprs = declared_exprs + [
        quoted(name) for name in columns if name not in schema
    ]
    return (
        df
        if select_exprs == list(map(quoted, columns))
        else df.selectExpr(*select_exprs)
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a landing table."""
    return join_path(data_dir, f"{table}.parquet")


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: TableSchema,
    required: Iterable[str] | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read a landing table, or only the given ``files``, and conform it to ``schema``.

    ``required`` defaults to all columns. Column order and name formatting may vary between files,
    but ``SchemaError`` is raised if one file lacks a column that another has.
    """
    required = schema if required is None else required
    full_df = spark.read.parquet(table_path(data_dir, table)) if files is None else None
    file_groups = group_files_by_schema(
        spark, files or [unquote(uri) for uri in full_df.inputFiles()]
    )
    if full_df is not None and len(file_groups) == 1:
        return conform_to_schema(full_df, schema, required, table)
    dfs_by_path = {paths[0]: read_files(spark, paths) for paths in file_groups}
    return union_feeds(
        {
            path: conform_to_schema(df, schema, required, path)
            for path, df in dfs_by_path.items()
        }
    )


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read each source system's transaction export, keyed by table name."""
    schema = schemas.TRANSACTION
    required = schemas.REQUIRED_TRANSACTION_COLUMNS
    return {
        table: read_table(spark, data_dir, table, schema, required)
        for table in (FEED_A_TABLE, FEED_B_TABLE)
    }


def read_transactions(
    spark: SparkSession, data_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read raw rows from both feeds, or only the given ``files``, without deduplicating."""
    if files is None:
        return union_feeds(read_feeds(spark, data_dir))
    required = schemas.REQUIRED_TRANSACTION_COLUMNS
    return read_table(
        spark, data_dir, FEED_A_TABLE, schemas.TRANSACTION, required, files
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained product catalog, which may have missing or duplicate IDs."""
    required = schemas.REQUIRED_PRODUCT_COLUMNS
    return read_table(spark, data_dir, CATALOG_TABLE, schemas.PRODUCT, required)


def read_product_updates(
    spark: SparkSession, data_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read the product catalog's change log."""
    return read_table(
        spark, data_dir, UPDATES_TABLE, schemas.PRODUCT_UPDATE, files=files
    )


def read_arrivals(
    spark: SparkSession, data_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read the landing log of individually sent transactions."""
    return read_table(spark, data_dir, ARRIVALS_TABLE, schemas.ARRIVAL, files=files)


def read_arriving_feed(
    spark: SparkSession, data_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read the landing log as a continuation of the feeds; optional columns may be missing."""
    required = (*schemas.LANDING, *schemas.REQUIRED_TRANSACTION_COLUMNS)
    return read_table(spark, data_dir, ARRIVALS_TABLE, schemas.ARRIVAL, required, files)


def read_uploads(
    spark: SparkSession, data_dir: str, table: str = UPLOADS_TABLE
) -> DataFrame:
    """Read the uploaded workbooks, one row per file."""
    return read_table(spark, data_dir, table, schemas.UPLOAD)


def read_city_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the region and coordinates of each known city."""
    return read_table(spark, data_dir, CITIES_TABLE, schemas.CITY)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, schema: TableSchema
) -> DataFrame:
    """Stream a landing table's existing and new files, each of which must have all columns."""
    # Spark's file stream source rejects a path to a single file, but accepts a glob matching one.
    pattern = join_path(data_dir, f"{table}[.]parquet")
    reader = spark.readStream.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    return read_validated_stream(reader, pattern, schema)


def stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing log as a stream."""
    return stream_table(spark, data_dir, ARRIVALS_TABLE, schemas.ARRIVAL)


def stream_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded workbooks as a stream."""
    return stream_table(spark, data_dir, UPLOADS_TABLE, schemas.UPLOAD)
