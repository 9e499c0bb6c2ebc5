"""Row-level cleaning stages. All are shuffle-free and support streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.functions.dates import calendar_columns, resolve_date
from tillroll.functions.digests import mask_contact
from tillroll.functions.text import clean_label
from tillroll.rules import DEFAULT_RULES, CleaningRules
from tillroll.schemas import quoted

# These columns are matched or parsed downstream, so their case must be preserved.
_PASSTHROUGH_COLUMNS = ("product_id", "transaction_date")


def filter_sales(transactions: DataFrame) -> DataFrame:
    """Filter out returns, voids and rows with a null quantity."""
    if "quantity" not in transactions.columns:
        return transactions
    return transactions.filter(col("quantity") > 0)


def with_clean_text(
    transactions: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Fill missing labels, trim and title-case text, and expand abbreviated categories."""
    excluded_columns = {*_PASSTHROUGH_COLUMNS, *rules.contact_columns}
    return transactions.withColumns(
        {
            name: clean_label(col(quoted(name)), name, rules)
            for name, dtype in transactions.dtypes
            if dtype == "string" and name not in excluded_columns
        }
    )


def with_dates(
    transactions: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse ``transaction_date`` as a date, setting unparseable values to null."""
    parsed_date = resolve_date(col("transaction_date"), rules.date_formats)
    return transactions.withColumn("transaction_date", parsed_date)


def with_calendar(transactions: DataFrame) -> DataFrame:
    """Add year, month, quarter and weekday columns from the parsed ``transaction_date``."""
    return transactions.withColumns(calendar_columns(col("transaction_date")))


def with_masked_contacts(
    rows: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Replace each contact column present in the input with ``<column>_masked``."""
    contact_columns = [name for name in rules.contact_columns if name in rows.columns]
    masked = {
        f"{name}_masked": mask_contact(col(quoted(name))) for name in contact_columns
    }
    return rows.withColumns(masked).drop(*contact_columns)
