"""Bronze layer: ingest uploaded workbooks into typed tables and diagnose schema mismatches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    get,
    lit,
    when,
)

from tillroll import schemas
from tillroll.rules import CONTACT_COLUMNS
from tillroll.schemas import TableSchema
from tillroll.scratch import ScratchSpace
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources import workbooks
from tillroll.sources.tables import read_uploads

TRANSACTIONS_TABLE = "bronze_transactions"
PRODUCTS_TABLE = "bronze_products"
REJECTED_TABLE = "rejected_workbooks"

# Lineage columns that trace a bronze row to its source file and row number.
LINEAGE_SCHEMA: TableSchema = {
    "file_id": "bigint",
    "row_num": "int",
    "source_system": "string",
}
# Columns generated by the refresh, which workbooks must therefore not contain.
_RESERVED_COLUMNS = {*LINEAGE_SCHEMA, *schemas.SILVER, "copies", "price_source"} - {
    *schemas.TRANSACTION
}


def is_transaction_upload() -> Column:
    """Return a predicate matching uploads from either transaction source system."""
    return col("source_system").isin(schemas.FEED_A, schemas.FEED_B)


def is_product_upload() -> Column:
    """Return a predicate matching product sheet uploads."""
    return col("source_system") == schemas.PRODUCTS


@dataclass(frozen=True)
class WorkbookSchemas:
    """Expected schemas for transaction and product workbooks."""

    feed: TableSchema
    product: TableSchema


DECLARED_SCHEMAS = WorkbookSchemas(schemas.TRANSACTION, schemas.PRODUCT)


def should_infer_type(column: str) -> bool:
    """Return whether to infer a column's type: true for IDs and columns unknown to cleaning."""
    is_known = column in schemas.TRANSACTION or column in CONTACT_COLUMNS
    return column in ("transaction_id", "product_id") or not is_known


def infer_schemas(sheets: DataFrame) -> WorkbookSchemas:
    """Infer schemas for workbooks with custom columns, such as a store code or string IDs.

    The most common headers for each workbook type become its expected headers. IDs and unknown
    columns get the narrowest type that fits their values across all matching files. Columns used in
    cleaning keep their declared type, so one malformed value cannot turn all prices into strings.
    """
    feed_headers = workbooks.get_most_common_headers(
        sheets.filter(is_transaction_upload())
    )
    product_headers = workbooks.get_most_common_headers(
        sheets.filter(is_product_upload())
    ) or list(schemas.PRODUCT)
    schemas.require_columns(
        feed_headers, schemas.REQUIRED_TRANSACTION_COLUMNS, "the transaction sheet"
    )
    schemas.require_columns(
        product_headers, schemas.REQUIRED_PRODUCT_COLUMNS, "the product sheet"
    )
    if conflicts := sorted(
        _RESERVED_COLUMNS & {*feed_headers} | {*LINEAGE_SCHEMA} & {*product_headers}
    ):
        raise schemas.SchemaError(
            f"the sheets use reserved column names: {', '.join(conflicts)}"
        )
    validated = workbooks.validate_headers(sheets, feed_headers, product_headers)
    inferred_types = workbooks.infer_types_by_source(
        validated.filter(col("status") == workbooks.ACCEPTED)
    )

    def resolve_type(name: str, *sources: str) -> str:
        if not should_infer_type(name):
            return schemas.TRANSACTION.get(name, "string")
        if name == "product_id":
            sources = (schemas.FEED_A, schemas.FEED_B, schemas.PRODUCTS)
        dtypes = [
            inferred_types[source, name]
            for source in sources
            if (source, name) in inferred_types
        ]
        return max(dtypes, key=workbooks.INFERRED_TYPES.index, default="string")

    return WorkbookSchemas(
        {
            name: resolve_type(name, schemas.FEED_A, schemas.FEED_B)
            for name in feed_headers
        },
        {name: resolve_type(name, schemas.PRODUCTS) for name in product_headers},
    )


class BronzeLoader:
    """Parse uploads once and load them into a warehouse, inferring schemas if ``layouts`` is None.

    Parsed cells contain unmasked contact details, so they are kept only while ``scratch`` is open.
    """

    def __init__(
        self,
        uploads: DataFrame,
        warehouse: Warehouse,
        scratch: ScratchSpace,
        layouts: WorkbookSchemas | None = DECLARED_SCHEMAS,
    ) -> None:
        sheets = scratch.keep(workbooks.read_sheets(uploads))
        self._files = uploads.drop("file_bytes")
        self._warehouse = warehouse
        self._layouts = layouts = layouts or infer_schemas(sheets)
        self._sheets = workbooks.validate_headers(sheets, layouts.feed, layouts.product)

    def set_aside_unusable(self) -> DataFrame:
        """Overwrite the rejected table with each unreadable or mismatched file and its ``reason``."""
        report = workbooks.build_header_report(self._sheets).withColumnRenamed(
            "status", "reason"
        )
        rejected = self._files.join(
            report.filter(col("reason") != workbooks.ACCEPTED), "file_id"
        )
        return self._warehouse.replace(REJECTED_TABLE, rejected)

    def land_transactions(self) -> DataFrame:
        """Overwrite the bronze transactions table without deduplicating rows or files."""
        df = workbooks.extract_typed_rows(
            self._sheets.filter(is_transaction_upload()), self._layouts.feed
        )
        return self._warehouse.replace(TRANSACTIONS_TABLE, df)

    def land_products(self) -> DataFrame:
        """Overwrite the bronze products table."""
        df = workbooks.extract_typed_rows(
            self._sheets.filter(is_product_upload()), self._layouts.product
        )
        return self._warehouse.replace(PRODUCTS_TABLE, df)


def detect_type_drift(column_types: DataFrame) -> DataFrame:
    """Count files by inferred type and find the common type for each source and column.

    An empty column carries no type information, so those files are counted separately.
    """
    dtypes = workbooks.INFERRED_TYPES
    dtype = when(col("value_count") > 0, col("inferred_type"))
    type_rank = array_position(lit(list(dtypes)), dtype).cast("int")
    per_file = column_types.groupBy("source_system", "column_name", "file_id").agg(
        F.max(type_rank).alias("width")
    )
    common_type = coalesce(get(lit(list(dtypes)), F.max("width") - 1), lit("string"))
    return per_file.groupBy("source_system", "column_name").agg(
        *(
            count_if(col("width") == rank).alias(f"{name}_files")
            for rank, name in enumerate(dtypes, start=1)
        ),
        count_if(col("width").isNull()).alias("empty_files"),
        common_type.alias("common_type"),
    )


def bronze_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Ingest both source systems' transaction workbooks into one typed table and return it."""
    uploads = read_uploads(spark, data_dir).filter(is_transaction_upload())
    with ScratchSpace(spark) as scratch:
        loader = BronzeLoader(uploads, Warehouse(spark, output_dir, namespace), scratch)
        loader.set_aside_unusable()
        return loader.land_transactions()


def workbook_cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cell values from the first sheet of each readable upload, regardless of schema."""
    cells = workbooks.explode_sheet_cells(
        workbooks.read_sheets(read_uploads(spark, data_dir))
    )
    return cells.select("file_id", "row_num", "col_num", "cell_kind", "cell_value")


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's normalized headers and whether they match the expected schema."""
    sheets = workbooks.read_sheets(read_uploads(spark, data_dir))
    return workbooks.build_header_report(workbooks.validate_headers(sheets))


def workbook_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each upload from its values."""
    sheets = workbooks.read_sheets(read_uploads(spark, data_dir))
    return workbooks.infer_column_types(sheets).drop("source_system")


def workbook_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type drift across each source's files and the type to declare for each column."""
    return detect_type_drift(
        workbooks.infer_column_types(
            workbooks.read_sheets(read_uploads(spark, data_dir))
        )
    )


def workbook_lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-empty cells that fail to cast and become null in bronze, such as a ``10%`` discount.

    Each cell is identified by file, row and column so that the sheet's owner can correct it.
    """
    sheets = workbooks.validate_headers(
        workbooks.read_sheets(read_uploads(spark, data_dir))
    )
    return workbooks.find_cast_failures(
        sheets, {**schemas.PRODUCT, **schemas.TRANSACTION}
    )
