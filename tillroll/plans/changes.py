"""Row-level silver changes between full refreshes, for auditing and downstream replication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, xxhash64

from tillroll.incremental.upserts import product_catalog_upsert
from tillroll.operators.feeds import union_feeds
from tillroll.operators.joins import candidate_rows
from tillroll.plans.silver import SILVER_TABLE, build_silver, build_silver_from_feeds
from tillroll.schemas import LANDING, quoted
from tillroll.session import materialize
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.tables import ARRIVALS_TABLE, read_arriving_feed, read_feeds

PREVIOUS_TABLE = f"{SILVER_TABLE}_previous"
CHANGES_TABLE = f"{SILVER_TABLE}_changes"


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between two snapshots, with both counts.

    Silver has no primary key, so rows are compared on all columns and an update appears as a delete
    plus an insert. Most rows are unchanged, so the first pass shuffles only 96-bit digests: a hash,
    and a weight that is added for one snapshot and subtracted for the other. Full rows are compared
    only where the net weight is nonzero. Both inputs are read twice, so they should be materialized.
    """
    before_label = "the earlier version"
    after_label = "the later version"
    combined = union_feeds({before_label: before, after_label: after}, "_version")
    is_after = col("_version") == after_label
    columns = [col(quoted(name)) for name in before.columns]
    hash_inputs = [*columns, *(column.isNull() for column in columns)]
    row_hash = xxhash64(*hash_inputs)
    weight = F.hash(*hash_inputs).cast("bigint") * 2 + 1
    net_weight = F.sum(when(is_after, weight).otherwise(-weight)).alias("balance")
    net_weights = combined.groupBy(row_hash.alias("hash")).agg(net_weight)
    changed_hashes = materialize(net_weights.filter(col("balance") != 0).select("hash"))
    row_counts = (
        candidate_rows(combined, row_hash, changed_hashes)
        .groupBy(*columns)
        .agg(
            count_if(~is_after).alias("copies_before"),
            count_if(is_after).alias("copies_after"),
        )
    )
    return row_counts.filter(col("copies_before") != col("copies_after"))


def publish_and_diff_silver(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Snapshot the current silver table, publish the new one and overwrite the changes table."""
    if not warehouse.attach(SILVER_TABLE):
        raise LookupError(
            f"no refresh has published {SILVER_TABLE} in {warehouse.location}"
        )
    before = warehouse.replace(PREVIOUS_TABLE, warehouse.table(SILVER_TABLE))
    after = warehouse.replace(SILVER_TABLE, silver)
    return warehouse.replace(CHANGES_TABLE, diff_rows(before, after))


def silver_changes_between_refreshes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Return the silver rows added or removed by a refresh with new arrivals and product updates."""
    warehouse = Warehouse(spark, output_dir, namespace)
    warehouse.replace(SILVER_TABLE, build_silver_from_feeds(spark, data_dir))
    arrivals = read_arriving_feed(spark, data_dir).drop(*LANDING)
    transactions = union_feeds(read_feeds(spark, data_dir) | {ARRIVALS_TABLE: arrivals})
    catalog = product_catalog_upsert(spark, data_dir, warehouse.location)
    return publish_and_diff_silver(build_silver(transactions, catalog), warehouse)
