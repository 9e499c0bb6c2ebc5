"""Incrementally update the silver table and revenue aggregates as transactions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, window

from tillroll import schemas
from tillroll.functions import measures
from tillroll.functions.money import TOTAL_TYPE
from tillroll.incremental.ledger import build_fingerprinted_silver, create_row_index
from tillroll.incremental.loads import SilverLoader
from tillroll.plans.gold import BY_CITY
from tillroll.plans.silver import SILVER_TABLE
from tillroll.rules import DEFAULT_RULES, CleaningRules
from tillroll.scratch import ScratchSpace
from tillroll.session import get_job_folder, join_path
from tillroll.sinks.batches import RunningTotals
from tillroll.sinks.key_index import KeyIndex
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.tables import read_catalog, stream_arrivals
from tillroll.streaming.runner import run_batches

SLIDING_REVENUE_TABLE = "sliding_channel_revenue"

_CITY_CUSTOMER_SCHEMA = {"city": "string", "email_masked": "string"}


class CityMetricsLoader:
    """Incrementally updates the gold city table from each micro-batch.

    Distinct counts are not additive, so the customers already counted in each city are stored and
    a batch adds only its new customers.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        catalog: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
    ) -> None:
        columns = [*_CITY_CUSTOMER_SCHEMA, "revenue"]
        self._sales = SilverLoader(warehouse.path("sales"), catalog, rules, columns)
        self._counted = KeyIndex(
            warehouse.spark,
            warehouse.path("customers"),
            _CITY_CUSTOMER_SCHEMA,
            list(_CITY_CUSTOMER_SCHEMA),
        )
        self._totals = RunningTotals(
            warehouse,
            BY_CITY.name,
            keys={"city": "string"},
            sums={
                "total_revenue": TOTAL_TYPE,
                "transaction_count": "bigint",
                "unique_customers": "bigint",
            },
        )

    def apply(self, arrivals: DataFrame, batch_id: int) -> None:
        """Add a batch of arrivals to the running totals for each city."""
        keys = list(_CITY_CUSTOMER_SCHEMA)
        self._sales.apply(arrivals, batch_id)
        sales = self._sales.added_by(batch_id)
        totals = sales.groupBy("city").agg(
            measures.total_revenue(), measures.transaction_count()
        )
        with ScratchSpace(sales.sparkSession) as scratch:
            customers = scratch.keep(sales.select(*keys).distinct())
            existing_customers = self._counted.matching(customers, before=batch_id)
            new_customers = scratch.keep(
                customers.join(existing_customers, keys, "left_anti")
            )
            self._counted.add(new_customers, batch_id)
            counts = new_customers.select("city", lit(1).alias("unique_customers"))
            self._totals.add(
                totals.unionByName(counts, allowMissingColumns=True), batch_id
            )

    def rows(self) -> DataFrame:
        """Return the current metrics for each city."""
        return self._totals.rows()


class SlidingRevenueLoader:
    """Aggregates revenue per channel and sliding window, by each sale's earliest arrival time.

    Batches may arrive out of order. If a duplicate of a counted sale has an earlier arrival time,
    the sale is retracted from its current windows and added to the earlier ones.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        catalog: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        self._catalog = catalog
        self._rules = rules
        self._window = window("arrived_at", length, slide)
        extra_columns = {"arrived_at": "timestamp_ntz"}
        self._ledger = create_row_index(
            warehouse.spark, warehouse.path("first_landings"), extra_columns
        )
        self._totals = RunningTotals(
            warehouse,
            SLIDING_REVENUE_TABLE,
            keys={"sales_channel": "string", "window_start": "timestamp_ntz"},
            sums={"total_revenue": TOTAL_TYPE, "transaction_count": "bigint"},
        )

    def apply(self, arrivals: DataFrame, batch_id: int) -> None:
        """Add a batch's new sales and reassign counted sales that now have an earlier arrival."""
        with ScratchSpace(arrivals.sparkSession) as scratch:
            self._count(arrivals, batch_id, scratch)

    def _count(self, arrivals: DataFrame, batch_id: int, scratch: ScratchSpace) -> None:
        first_arrival = F.min("arrived_at").alias("arrived_at")
        deduped = arrivals.groupBy(*schemas.TRANSACTION).agg(first_arrival)
        sales = scratch.keep(
            build_fingerprinted_silver(
                deduped, self._catalog, self._rules, key_source=arrivals
            )
            .groupBy(*schemas.ROW_IDENTITY, "arrived_at", "sales_channel")
            .agg(measures.total_revenue("revenue"), measures.transaction_count("rows"))
        )
        counted = (
            self._ledger.matching(sales, before=batch_id)
            .groupBy("fingerprint")
            .agg(F.min("arrived_at").alias("counted_at"))
        )
        is_earliest = coalesce(col("arrived_at") < col("counted_at"), lit(True))
        earliest = scratch.keep(
            sales.join(counted, "fingerprint", "left").filter(is_earliest)
        )
        self._ledger.add(earliest, batch_id)

        retractions = (
            earliest.dropna(subset=["counted_at"])
            .withColumn("arrived_at", col("counted_at"))
            .withColumns({"revenue": -col("revenue"), "rows": -col("rows")})
        )
        deltas = (
            earliest.unionByName(retractions)
            .groupBy("sales_channel", self._window)
            .agg(measures.total_revenue(), F.sum("rows").alias("transaction_count"))
        )
        self._totals.add(
            deltas.withColumn("window_start", col("window.start")), batch_id
        )

    def rows(self) -> DataFrame:
        """Return the channel totals for each non-empty window."""
        return self._totals.rows()


def stream_silver_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean, deduplicate, mask and price arrivals, and append them to a silver table."""
    folder = get_job_folder(spark, output_dir, "streamed_silver")
    loader = SilverLoader(
        join_path(folder, SILVER_TABLE), read_catalog(spark, data_dir)
    )
    run_batches(stream_arrivals(spark, data_dir), loader.apply, folder, every)
    loader.settle()
    return loader.rows()


def stream_gold_by_city(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each city's revenue, transaction count and exact distinct customer count."""
    folder = get_job_folder(spark, output_dir, "streamed_cities")
    loader = CityMetricsLoader(
        Warehouse(spark, folder, namespace), read_catalog(spark, data_dir)
    )
    run_batches(stream_arrivals(spark, data_dir), loader.apply, folder, every)
    return loader.rows()


def stream_sliding_channel_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain revenue per channel over 24-hour windows that slide every six hours."""
    folder = get_job_folder(spark, output_dir, "streamed_channels")
    warehouse = Warehouse(spark, folder, namespace)
    loader = SlidingRevenueLoader(warehouse, read_catalog(spark, data_dir))
    run_batches(stream_arrivals(spark, data_dir), loader.apply, folder, every)
    return loader.rows()
