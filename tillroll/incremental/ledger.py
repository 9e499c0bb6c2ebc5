"""Index processed raw rows to deduplicate across batches, however late a duplicate arrives.

Silver columns are cleaned and masked, so they cannot identify raw duplicates. Each row instead
carries a 32-byte fingerprint of its raw source row, and an index stores all fingerprints.
Duplicates share a date, so the index is sorted by sale day and lookups skip days not in the batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date, zeroifnull

from tillroll import schemas
from tillroll.functions.digests import row_fingerprint
from tillroll.plans.silver import clean_and_price
from tillroll.rules import CleaningRules
from tillroll.schemas import ROW_IDENTITY, TableSchema
from tillroll.sinks.key_index import KeyIndex


def build_fingerprinted_silver(
    deduped_df: DataFrame,
    catalog_df: DataFrame,
    rules: CleaningRules,
    key_source: DataFrame,
    raw_schema: TableSchema = schemas.TRANSACTION,
) -> DataFrame:
    """Run ``clean_and_price``, adding the raw ``fingerprint`` and ``sale_day`` (0 if undated)."""
    fingerprinted_df = deduped_df.withColumn(
        "fingerprint", row_fingerprint(raw_schema.items())
    )
    sale_day = zeroifnull(unix_date("transaction_date"))
    return clean_and_price(fingerprinted_df, catalog_df, rules, key_source).withColumn(
        "sale_day", sale_day
    )


def create_row_index(
    spark: SparkSession, index_dir: str, extra_columns: TableSchema | None = None
) -> KeyIndex:
    """Create an index of raw row fingerprints, optionally storing ``extra_columns`` for each."""
    return KeyIndex(
        spark,
        index_dir,
        {**ROW_IDENTITY, **(extra_columns or {})},
        ["fingerprint"],
        "sale_day",
    )
