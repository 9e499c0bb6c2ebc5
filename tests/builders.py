"""Builders for test rows, DataFrames and landing tables. Names and contacts are synthetic."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll import schemas
from tillroll.schemas import TableSchema
from tillroll.sources import tables

NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(28,2)": pa.decimal128(28, 2),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_TABLE_SCHEMAS = {
    tables.FEED_A_TABLE: schemas.TRANSACTION,
    tables.FEED_B_TABLE: dict(reversed(schemas.TRANSACTION.items())),
    tables.CATALOG_TABLE: schemas.PRODUCT,
    tables.UPDATES_TABLE: schemas.PRODUCT_UPDATE,
    tables.ARRIVALS_TABLE: schemas.ARRIVAL,
    tables.UPLOADS_TABLE: schemas.UPLOAD,
    tables.OUTLET_UPLOADS_TABLE: schemas.UPLOAD,
    tables.CITIES_TABLE: schemas.CITY,
}


def sale(transaction_id: int | None = 1, **changes) -> dict:
    """Build a valid raw transaction worth 10.00, with optional field overrides."""
    return {
        "transaction_id": transaction_id,
        "customer_name": "Ada Vale",
        "email": "ada@example.com",
        "phone": "5550100",
        "city": "Northby",
        "product_id": 1,
        "product_name": "Lamp",
        "category": "Furniture",
        "price": 10.0,
        "quantity": 1,
        "discount": 0.0,
        "payment_method": "Cash",
        "sales_channel": "Online",
        "transaction_date": "2024-01-15",
        "remarks": None,
    } | changes


def product(product_id: int | None = 1, price: float | None = 10.0, **changes) -> dict:
    """Build a product catalog row."""
    row = {"product_id": product_id, "product_name": "Lamp", "category": "Furniture"}
    return row | {"price": price} | changes


def update(update_id: int, day: str, price: float | None = 10.0, **changes) -> dict:
    """Build a product change log row."""
    metadata = {
        "update_id": update_id,
        "effective_date": date.fromisoformat(day),
        "is_removed": False,
    }
    return metadata | product(price=price) | changes


def make_arrival(
    arrival_id: int, iso_timestamp: str = "2025-01-01 12:00", **changes
) -> dict:
    """Build an arrival row with equal send and arrival times, with optional field overrides."""
    timestamp = datetime.fromisoformat(iso_timestamp)
    metadata = {
        "arrived_at": timestamp,
        "sent_at": timestamp,
        "source_system": schemas.FEED_A,
    }
    return {"arrival_id": arrival_id} | metadata | sale(arrival_id) | changes


def make_upload(
    file_id: int, content: bytes, source_system: str = schemas.FEED_A, **changes
) -> dict:
    """Build a row for the uploads table."""
    return {
        "file_id": file_id,
        "file_name": f"upload_{file_id}.xlsx",
        "source_system": source_system,
        "uploaded_at": datetime(2025, 1, 1),
        "file_bytes": content,
    } | changes


def make_silver_row(
    revenue: str | int = 10, day: str | None = "2024-01-15", **changes
) -> dict:
    """Build a silver row with calendar columns derived from ``day``."""
    row = sale() | {
        "email_masked": "ada",
        "revenue": Decimal(revenue),
        "transaction_date": None,
    }
    if day:
        transaction_date = date.fromisoformat(day)
        row |= {
            "transaction_date": transaction_date,
            "year": transaction_date.year,
            "month_num": transaction_date.month,
            "month_name": f"{transaction_date:%B}",
            "quarter": (transaction_date.month + 2) // 3,
            "day_of_week": f"{transaction_date:%A}",
        }
    return row | changes


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: TableSchema
) -> DataFrame:
    """Create a DataFrame from rows given as mappings or positional tuples."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schemas.to_ddl(schema))


def evaluate_column_function(
    spark: SparkSession, function, cases: Iterable[tuple], *dtypes: str
) -> list:
    """Evaluate a column function on each argument tuple, using the given SQL types."""
    schema = {f"argument_{i}": dtype for i, dtype in enumerate(dtypes)}
    result: Column = function(*map(col, schema))
    return [row[0] for row in create_df(spark, cases, schema).select(result).collect()]


def append_parquet_file(
    data_dir: Path,
    table: str,
    rows: Iterable[Mapping],
    schema: TableSchema | None = None,
) -> None:
    """Append one Parquet file to a landing table, optionally overriding its default schema."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = _to_arrow_table(rows, schema or _TABLE_SCHEMAS[table])
    pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")


def schema_without(schema: TableSchema, *columns: str) -> TableSchema:
    """Return a copy of the schema without the given columns."""
    return {name: dtype for name, dtype in schema.items() if name not in columns}


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all landing tables and return their directory. Unspecified tables are empty."""
    for table in _TABLE_SCHEMAS:
        append_parquet_file(data_dir, table, rows_by_table.get(table, ()))
    return str(data_dir)


def _to_arrow_table(rows: Iterable[Mapping | tuple], schema: TableSchema) -> pa.Table:
    records = [
        r if isinstance(r, Mapping) else dict(zip(schema, r, strict=True)) for r in rows
    ]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()
    )
    return pa.Table.from_pylist(records, arrow_schema)
