"""Read uploaded workbooks as DataFrames.

``read_sheets`` parses the files on the executors into chunks of sheet rows, each of which includes
its file's headers. Validation, casting and flattening are then narrow transformations of the
chunks, so cells are never shuffled, regardless of file size.
"""

from collections.abc import Iterable, Mapping

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll import schemas
from tillroll.functions.text import (
    clean_header,
    is_integer,
    is_number,
    parse_as,
    recode,
)
from tillroll.operators.feeds import union_all
from tillroll.schemas import TableSchema
from tillroll.sources import xlsx

ACCEPTED = "accepted"
MISMATCHED = "mismatched"
UNREADABLE = "unreadable"

# Inferred types from narrowest to widest; a column gets the widest that any of its values needs.
INFERRED_TYPES = ("bigint", "double", "string")
# These columns are identifiers, not numbers: reading a phone number as a double changes its hash.
_STRING_ONLY_COLUMNS = ("email", "phone")
_TARGET_SPLITS_PER_CORE = 4

# Serialize the parser with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_workbook_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read ``.xlsx`` files as an uploads table, given a file, folder or glob per source system."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.[xX][lL][sS][xX]"
    )
    return union_all(
        reader.load(str(path)).select(
            xxhash64(lit(source), "path").alias("file_id"),
            col("path").alias("file_name"),
            lit(source).alias("source_system"),
            col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
            col("content").alias("file_bytes"),
        )
        for source, path in paths.items()
    )


def read_sheets(uploads: DataFrame) -> DataFrame:
    """Parse the first sheet of each upload into chunks of rows.

    Columns: ``file_id``, ``source_system``, ``readable``, ``chunk_num`` (from 0), ``rows``, and
    ``headers``, a map from column number to cleaned header. Every file has a chunk 0.
    """
    files = uploads.select("file_id", "source_system", "file_bytes")
    # Parsing costs far more per byte than a shuffle, so if the input has few splits (some of which
    # may be empty), repartition it evenly across all cores first.
    num_cores = uploads.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < num_cores * _TARGET_SPLITS_PER_CORE:
        files = files.repartition(num_cores, "file_id")
    headers = transform_values("first_row", lambda _, cell: clean_header(cell["value"]))
    chunks = files.mapInArrow(
        xlsx.unpack_uploads, from_arrow_schema(xlsx.SHEET_CHUNK_SCHEMA)
    )
    return chunks.withColumn("headers", headers).drop("first_row")


def explode_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, including header cells, with its column name."""
    rows = sheets.select("file_id", "source_system", "headers", inline("rows"))
    return rows.select("*", explode("cells").alias("col_num", "cell")).select(
        "file_id",
        "source_system",
        "row_num",
        "col_num",
        try_element_at("headers", "col_num").alias("column_name"),
        col("cell.kind").alias("cell_kind"),
        col("cell.value").alias("cell_value"),
    )


def validate_headers(
    sheets: DataFrame,
    feed_columns: Iterable[str] = schemas.TRANSACTION,
    product_columns: Iterable[str] = schemas.PRODUCT,
) -> DataFrame:
    """Add each file's validation ``status``, ``missing_columns`` and ``extra_columns``.

    A file is accepted if it has every expected column exactly once and no others.
    """
    actual = map_values("headers")
    is_product_file = col("source_system") == schemas.PRODUCTS
    expected = when(is_product_file, lit(list(product_columns))).otherwise(
        lit(list(feed_columns))
    )
    duplicates = F.filter(
        actual, lambda name, index: array_position(actual, name) <= index
    )
    status = (
        when(~col("readable"), UNREADABLE)
        .when(sort_array(actual) == sort_array(expected), ACCEPTED)
        .otherwise(MISMATCHED)
    )
    return sheets.withColumns(
        {
            "status": status,
            "missing_columns": sort_array(array_except(expected, actual)),
            "extra_columns": sort_array(
                array_union(array_except(actual, expected), duplicates)
            ),
        }
    )


def build_header_report(validated_sheets: DataFrame) -> DataFrame:
    """Return one row per validated file, with its column lists as comma-separated strings."""

    def join_names(names: Column | str) -> Column:
        return when(col("readable"), array_join(names, ","))

    return validated_sheets.where(col("chunk_num") == 0).select(
        "file_id",
        "status",
        join_names(map_values("headers")).alias("headers"),
        join_names("missing_columns").alias("missing_columns"),
        join_names("extra_columns").alias("extra_columns"),
    )


def extract_typed_rows(validated_sheets: DataFrame, schema: TableSchema) -> DataFrame:
    """Return the data rows of accepted files cast to ``schema``. Failed casts become null."""
    col_nums = map_keys("headers")
    names = map_values("headers")
    column_positions = transform(
        lit(list(schema)),
        lambda name: get(col_nums, array_position(names, name).cast("int") - 1),
    )
    rows = (
        validated_sheets.where(col("status") == ACCEPTED)
        .withColumn("places", column_positions)
        .select("file_id", "source_system", "places", inline("rows"))
        .where((col("row_num") > 1) & arrays_overlap("places", map_keys("cells")))
    )
    raw_values = [
        try_element_at("cells", get("places", index))["value"].alias(name)
        for index, name in enumerate(schema)
    ]
    return rows.select("file_id", "row_num", "source_system", *raw_values).withColumns(
        {
            name: parse_as(col(schemas.quoted(name)), dtype)
            for name, dtype in schema.items()
        }
    )


def find_cast_failures(validated_sheets: DataFrame, schema: TableSchema) -> DataFrame:
    """Return the cells of accepted files that ``extract_typed_rows`` casts to null."""
    value = col("cell_value")
    declared_type = col("declared_type")
    cast_checks = (
        when(declared_type == dtype, parse_as(value, dtype).isNotNull())
        for dtype in {*schema.values()}
    )
    return (
        explode_sheet_cells(validated_sheets.where(col("status") == ACCEPTED))
        .withColumn("declared_type", recode(col("column_name"), schema))
        .where((col("row_num") > 1) & ~coalesce(*cast_checks))
        .select("file_id", "row_num", "column_name", "declared_type", "cell_value")
    )


def infer_column_types(sheets: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each named column of each file."""
    return (
        explode_sheet_cells(sheets)
        .where(col("column_name").isNotNull())
        .groupBy("file_id", "source_system", "col_num", "column_name")
        .agg(count_if(col("row_num") > 1).alias("value_count"), _inferred_type())
    )


def get_most_common_headers(sheets: DataFrame) -> list[str]:
    """Return the most common header set. The lowest ``file_id`` breaks ties and sets the order."""
    names = array_distinct(map_values("headers"))
    most_common = (
        sheets.where((col("chunk_num") == 0) & (size(names) > 0))
        .groupBy(sort_array(names))
        .agg(count("*").alias("files"), F.min(struct("file_id", names)).alias("first"))
        .orderBy(desc("files"), "first")
        .first()
    )
    return most_common["first"][1] if most_common else []


def infer_types_by_source(sheets: DataFrame) -> dict[tuple[str, str], str]:
    """Infer the narrowest type of each non-empty column, keyed by source system and column name."""
    cells = explode_sheet_cells(sheets).where(
        (col("row_num") > 1) & col("column_name").isNotNull()
    )
    inferred_types = (
        cells.groupBy("source_system", "column_name").agg(_inferred_type()).collect()
    )
    return {(source, name): dtype for source, name, dtype in inferred_types}


def _inferred_type() -> Column:
    """Build an aggregate expression that infers a column's type from its cells."""
    value = col("cell_value")
    is_data_row = col("row_num") > 1
    type_index = when(is_integer(value), 0).when(is_number(value), 1).otherwise(2)
    widest_index = F.max(
        when(is_data_row & ~col("column_name").isin(*_STRING_ONLY_COLUMNS), type_index)
    )
    inferred = coalesce(get(lit(list(INFERRED_TYPES)), widest_index), lit("string"))
    return inferred.alias("inferred_type")
