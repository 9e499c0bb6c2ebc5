"""Incrementally load new transactions into the silver table and the monthly gold table."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, zeroifnull

from tillroll import schemas
from tillroll.functions.money import TOTAL_TYPE, or_zero
from tillroll.incremental.journal import LoadJournal
from tillroll.incremental.ledger import build_fingerprinted_silver, create_row_index
from tillroll.operators.joins import broadcast_if_small
from tillroll.plans.gold import BY_MONTH
from tillroll.plans.silver import SILVER_TABLE, derive_silver_schema, without_copies
from tillroll.rules import DEFAULT_RULES, CleaningRules
from tillroll.schemas import ROW_IDENTITY, TableSchema, SchemaError
from tillroll.scratch import ScratchSpace
from tillroll.session import get_job_folder, join_path
from tillroll.sinks.batches import BatchTable, RunningTotals
from tillroll.sinks.folders import (
    sibling_path,
    list_data_files,
    read_marker,
    write_marker,
)
from tillroll.sinks.rewrite import check_no_unfinished_rewrite
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources import tables


class SilverLoader:
    """Appends batches to a silver table, producing the same result as a full refresh.

    All batches must have the columns of the ``raw`` schema. A loader that only feeds an aggregate
    can pass ``columns`` to store a subset of the silver columns.
    """

    def __init__(
        self,
        table_dir: str,
        catalog_df: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
        columns: Iterable[str] | None = None,
        raw: TableSchema = schemas.TRANSACTION,
    ) -> None:
        schema = derive_silver_schema(raw, rules)
        self._spark = catalog_df.sparkSession
        self._folder = table_dir
        self._layout = {
            **{name: schema[name] for name in columns or schema},
            **ROW_IDENTITY,
        }
        self._table = BatchTable(self._spark, table_dir, self._layout)
        self._ledger = create_row_index(self._spark, sibling_path(table_dir, "ledger"))
        self._catalog = catalog_df
        self._rules = rules
        self._raw = raw
        # Shuffling by customer is only worth the cost if hashed contact columns are stored.
        self._by_customer = any(
            f"{name}_masked" in self._layout for name in rules.contact_columns
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate raw rows within and across batches, then clean and append them to silver."""
        check_no_unfinished_rewrite(self._spark, self._folder)
        batch_df = batch_df.drop(
            *(name for name in schemas.LANDING if name not in self._raw)
        )
        if mismatched := sorted(set(batch_df.columns) ^ set(self._raw)):
            raise SchemaError(
                f"a batch and its table differ in columns: {', '.join(mismatched)}"
            )
        deduped_df = without_copies(batch_df, self._by_customer)
        silver_df = build_fingerprinted_silver(
            deduped_df, self._catalog, self._rules, batch_df, self._raw
        )
        with ScratchSpace(self._spark) as scratch:
            if batch_id > 0:
                silver_df = scratch.keep(
                    silver_df.select(*map(schemas.quoted, self._layout))
                )
                duplicates_df = self._ledger.matching(
                    silver_df, before=batch_id
                ).select("fingerprint")
                # Without a broadcast hint, Spark shuffles the whole batch for the anti join.
                duplicates_df = broadcast_if_small(scratch.keep(duplicates_df))
                silver_df = silver_df.join(duplicates_df, "fingerprint", "left_anti")
            self._table.write(silver_df, batch_id)
        self._ledger.add(self._table.batch(batch_id), batch_id)

    def settle(self) -> None:
        """Mark all committed batches as final (never replayed), so they can be compacted."""
        write_marker(
            self._spark,
            sibling_path(self._folder, "settled"),
            str(self._table.committed_count()),
        )

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the rows appended by the given batch."""
        return self._table.batch(batch_id).drop(*ROW_IDENTITY)

    def rows(self) -> DataFrame:
        """Return the stored silver rows."""
        check_no_unfinished_rewrite(self._spark, self._folder)
        return self._table.rows().drop(*ROW_IDENTITY)


def get_settled_batch_count(spark: SparkSession, table_dir: str) -> int:
    """Return the batch count recorded by the last ``SilverLoader.settle`` call, or 0 if none."""
    return int(read_marker(spark, sibling_path(table_dir, "settled")) or 0)


class MonthlyTrendLoader:
    """Updates the monthly gold table with each batch, accepting late data for any month."""

    def __init__(
        self,
        warehouse: Warehouse,
        catalog_df: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
        raw: TableSchema = schemas.TRANSACTION,
    ) -> None:
        key_schema = {"year": "int", "month_num": "int", "month_name": "string"}
        measure_schema = {"monthly_revenue": TOTAL_TYPE, "transaction_count": "bigint"}
        self._sales = SilverLoader(
            warehouse.path("sales"), catalog_df, rules, [*key_schema, "revenue"], raw
        )
        self._totals = RunningTotals(
            warehouse, BY_MONTH.name, key_schema, measure_schema
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch of raw rows to the monthly totals and publish the table."""
        self._sales.apply(batch_df, batch_id)
        self._totals.add(BY_MONTH.aggregate(self._sales.added_by(batch_id)), batch_id)

    def growth(self) -> DataFrame:
        """Return each month's current totals and their change since the first batch."""
        month_key = struct("year", "month_num").alias("month")
        baseline_df = self._totals.opening().select(
            month_key, struct("monthly_revenue", "transaction_count").alias("then")
        )
        revenue_delta = col("monthly_revenue") - or_zero("then.monthly_revenue")
        count_delta = col("transaction_count") - zeroifnull("then.transaction_count")
        current_df = self._totals.rows().drop("month_name")
        return (
            current_df.select("*", month_key)
            .join(baseline_df, "month", "left")
            .select(
                *current_df.columns,
                revenue_delta.cast(TOTAL_TYPE).alias("added_revenue"),
                count_delta.alias("added_transactions"),
            )
        )


def load_silver(
    spark: SparkSession, data_dir: str, job_dir: str, batches: int = 3
) -> SilverLoader:
    """Load new input files into the silver table under ``job_dir`` and return its loader."""
    raw_schema = _infer_raw_schema(spark, data_dir)
    catalog_df = tables.read_catalog(spark, data_dir)
    loader = SilverLoader(join_path(job_dir, SILVER_TABLE), catalog_df, raw=raw_schema)
    _load_new_files(spark, data_dir, job_dir, loader.apply, batches)
    loader.settle()
    return loader


def _infer_raw_schema(spark: SparkSession, data_dir: str) -> TableSchema:
    """Infer the raw schema from one feed file. All files are validated against it on load."""
    feed_df = spark.read.parquet(tables.table_path(data_dir, tables.FEED_A_TABLE))
    required = schemas.REQUIRED_TRANSACTION_COLUMNS
    return dict(
        tables.conform_to_schema(
            feed_df, schemas.TRANSACTION, required, tables.FEED_A_TABLE
        ).dtypes
    )


def _load_new_files(
    spark: SparkSession,
    data_dir: str,
    job_dir: str,
    apply_batch: Callable[[DataFrame, int], None],
    batches: int,
) -> None:
    feed_a_files, feed_b_files, arrival_files = (
        list_data_files(spark, tables.table_path(data_dir, table))
        for table in (tables.FEED_A_TABLE, tables.FEED_B_TABLE, tables.ARRIVALS_TABLE)
    )
    journal = LoadJournal(spark, job_dir, apply_batch)
    journal.load(
        feed_a_files.union(feed_b_files),
        partial(tables.read_transactions, spark, data_dir),
    )
    journal.catch_up(
        arrival_files, partial(tables.read_arriving_feed, spark, data_dir), batches
    )


def incremental_silver_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Initialize silver from the feeds, load pending arrivals, and return the table.

    Rerunning with the same ``output_dir`` resumes after the last committed batch.
    """
    job_dir = get_job_folder(spark, output_dir, "incremental_silver")
    return load_silver(spark, data_dir, job_dir, batches).rows()


def incremental_gold_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Initialize the monthly table from the feeds, load arrivals, and return each month's change.

    Rerunning with the same ``output_dir`` resumes after the last committed batch.
    """
    job_dir = get_job_folder(spark, output_dir, "incremental_monthly")
    raw_schema = _infer_raw_schema(spark, data_dir)
    catalog_df = tables.read_catalog(spark, data_dir)
    loader = MonthlyTrendLoader(
        Warehouse(spark, job_dir, namespace), catalog_df, raw=raw_schema
    )
    _load_new_files(spark, data_dir, job_dir, loader.apply, batches)
    return loader.growth()
