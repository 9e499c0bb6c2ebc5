"""Table schemas, declared as mappings from column name to Spark SQL type."""

from collections.abc import Iterable, Mapping

TableSchema = Mapping[str, str]

TRANSACTION: TableSchema = {
    "transaction_id": "bigint",
    "customer_name": "string",
    "email": "string",
    "phone": "string",
    "city": "string",
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "price": "double",
    "quantity": "bigint",
    "discount": "double",
    "payment_method": "string",
    "sales_channel": "string",
    "transaction_date": "string",
    "remarks": "string",
}

# All other columns are optional in a feed.
REQUIRED_TRANSACTION_COLUMNS = (
    "email",
    "city",
    "product_id",
    "product_name",
    "category",
    "price",
    "quantity",
    "transaction_date",
)

PRODUCT: TableSchema = {
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "price": "double",
}

REQUIRED_PRODUCT_COLUMNS = ("product_id", "price")

PRODUCT_UPDATE: TableSchema = {
    "update_id": "bigint",
    "effective_date": "date",
    **PRODUCT,
    "is_removed": "boolean",
}

LANDING: TableSchema = {
    "arrival_id": "bigint",
    "arrived_at": "timestamp_ntz",
    "sent_at": "timestamp_ntz",
    "source_system": "string",
}

ARRIVAL: TableSchema = {**LANDING, **TRANSACTION}

UPLOAD: TableSchema = {
    "file_id": "bigint",
    "file_name": "string",
    "source_system": "string",
    "uploaded_at": "timestamp_ntz",
    "file_bytes": "binary",
}

CITY: TableSchema = {
    "city": "string",
    "region_name": "string",
    "country_name": "string",
    "latitude": "double",
    "longitude": "double",
}

# Silver schema when the feeds include every ``TRANSACTION`` column.
SILVER: TableSchema = {
    "product_id": "bigint",
    "transaction_id": "bigint",
    "customer_name": "string",
    "city": "string",
    "product_name": "string",
    "category": "string",
    "price": "double",
    "quantity": "bigint",
    "discount": "double",
    "payment_method": "string",
    "sales_channel": "string",
    "remarks": "string",
    "transaction_date": "date",
    "year": "int",
    "month_num": "int",
    "month_name": "string",
    "quarter": "int",
    "day_of_week": "string",
    "email_masked": "string",
    "phone_masked": "string",
    "revenue": "decimal(18,2)",
}

# Extra columns that identify the raw source row in an incrementally loaded silver table.
ROW_IDENTITY: TableSchema = {"fingerprint": "binary", "sale_day": "int"}

# Values of ``source_system`` in uploads and arrivals.
FEED_A = "feed_a"
FEED_B = "feed_b"
PRODUCTS = "products"


class SchemaError(ValueError):
    """Raised when an input does not have the columns a job requires."""


def quoted(name: str) -> str:
    """Quote a Spark SQL identifier so it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``SchemaError`` if any required column is missing."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise SchemaError(f"{source_name} lacks required columns: {', '.join(missing)}")
