"""Sessionize each customer's purchases into visits separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.dates import tumbling_window_index
from tillroll.functions.digests import mask_contact, normalize_contact
from tillroll.operators.cleaning import filter_sales
from tillroll.operators.joins import lookup_join, matching
from tillroll.scratch import ScratchSpace
from tillroll.session import get_job_folder, join_path
from tillroll.sinks.batches import DELETED_COLUMN, UpsertTable
from tillroll.sinks.key_index import KeyIndex, build_range_filter
from tillroll.sources.tables import stream_arrivals
from tillroll.streaming.runner import run_batches

_VISIT_SPAN_SCHEMA = {
    "email_masked": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
}
_VISIT_SCHEMA = {
    **_VISIT_SPAN_SCHEMA,
    "arrivals": "bigint",
    "transactions": "bigint",
    "revision": "bigint",
}
_PURCHASE_SLOT_SCHEMA = {
    "email_masked": "string",
    "transaction_id": "bigint",
    "slot": "bigint",
}
_PURCHASE_KEY = ["email_masked", "transaction_id"]
_SLOT_KEY = ["email_masked", "slot"]
_VISIT_KEY = ["email_masked", "visit_start"]

_PARTITION_SECONDS = 3 * 24 * 3600


class VisitTracker:
    """Maintains a visits table. Batches create or extend visits, and late arrivals can merge them.

    Time is bucketed into slots the length of the session gap. A customer's arrivals in one slot
    belong to the same visit, so they are pre-aggregated into one span before any window function
    runs. Even a continuously active house account thus has only one row per slot in a window.

    Distinct transactions are counted incrementally. An index records the slots in which a customer
    sent each transaction, and only those not yet indexed within a visit add to its count. Visits
    are partitioned by end time, so a batch reads and rewrites only those active in its time range.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30) -> None:
        self._pause_seconds = gap_minutes * 60
        self._pause = make_dt_interval(mins=lit(gap_minutes))
        self._marks = KeyIndex(
            spark,
            join_path(folder, "marks"),
            _PURCHASE_SLOT_SCHEMA,
            _PURCHASE_KEY,
            sort_by="transaction_id",
        )
        self._visits = UpsertTable(
            spark,
            join_path(folder, "visits"),
            _VISIT_SCHEMA,
            keys=["email_masked", "session_end"],
            version=["revision"],
            bucket=tumbling_window_index(col("session_end"), _PARTITION_SECONDS),
        )

    def apply(self, arrivals: DataFrame, batch_id: int) -> None:
        """Upsert the visits affected by a batch and delete those they supersede."""
        with ScratchSpace(arrivals.sparkSession) as scratch:
            activity = scratch.keep(self._reduce(arrivals))
            spans = scratch.keep(
                self._chain(activity, self._within_reach(activity, batch_id))
            )
            purchases = activity.select(*_PURCHASE_SLOT_SCHEMA).dropna(
                subset="transaction_id"
            )
            visits = spans.groupBy(*_VISIT_KEY).agg(
                F.max("session_end").alias("session_end"),
                F.sum("arrivals").alias("arrivals"),
                F.max("main.transactions").alias("transactions"),
            )
            upserts = (
                visits.join(
                    self._additions(spans, purchases, batch_id, scratch),
                    _VISIT_KEY,
                    "left",
                )
                .withColumn(
                    "transactions", zeroifnull("transactions") + zeroifnull("added")
                )
                .withColumns(
                    {"session_start": col("visit_start"), DELETED_COLUMN: lit(False)}
                )
            )
            superseded = spans.filter(
                ~col("is_new") & (col("session_end") < col("visit_end"))
            )
            tombstones = superseded.select(
                *_VISIT_SPAN_SCHEMA, lit(True).alias(DELETED_COLUMN)
            )
            changes = upserts.unionByName(tombstones, allowMissingColumns=True)
            revision = lit(batch_id).cast("bigint")
            self._visits.merge(changes.withColumn("revision", revision), batch_id)
            self._marks.add(purchases, batch_id)

    def rows(self) -> DataFrame:
        """Return all visits so far, including those that may still be open."""
        return self._visits.rows().drop("revision")

    def _reduce(self, arrivals: DataFrame) -> DataFrame:
        """Aggregate purchases to one row per identified customer, slot and transaction ID."""
        return (
            filter_sales(arrivals)
            .filter(
                col("sent_at").isNotNull() & normalize_contact(col("email")).isNotNull()
            )
            .groupBy(
                mask_contact(col("email")).alias("email_masked"),
                self._slot("sent_at").alias("slot"),
                "transaction_id",
            )
            .agg(
                F.min("sent_at").alias("session_start"),
                F.max("sent_at").alias("session_end"),
                count("*").alias("arrivals"),
            )
        )

    def _slot(self, timestamp_col: str) -> Column:
        return tumbling_window_index(col(timestamp_col), self._pause_seconds)

    def _within_reach(self, activity: DataFrame, batch_id: int) -> DataFrame:
        """Read stored visits for a batch's customers, pruning partitions too old to be affected."""
        bucket_expr = tumbling_window_index(
            F.min("session_start") - self._pause, _PARTITION_SECONDS
        )
        min_bucket = activity.agg(coalesce(bucket_expr, lit(2**62))).first()[0]
        visits = self._visits.rows(before=batch_id, from_bucket=min_bucket)
        return matching(
            visits, activity.select("email_masked").distinct(), ["email_masked"]
        )

    def _chain(self, activity: DataFrame, stored_visits: DataFrame) -> DataFrame:
        """Return the new spans and affected stored visits, each with its merged visit's bounds.

        ``main`` is the stored visit with the most transactions within the merged visit, if any.
        """
        start = col("session_start")
        end = col("session_end")
        new_spans = (
            activity.groupBy(*_SLOT_KEY)
            .agg(F.min(start), F.max(end), F.sum("arrivals"))
            .drop("slot")
        )
        customer_window = Window.partitionBy("email_masked").orderBy(start, "is_new")
        max_prev_end = F.max(end).over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        boundary = when(coalesce(start - max_prev_end > self._pause, lit(True)), start)
        visit_window = Window.partitionBy(*_VISIT_KEY)
        stored_span = when(~col("is_new"), struct("transactions", start, end))
        return (
            new_spans.toDF(*_VISIT_SPAN_SCHEMA, "arrivals")
            .withColumn("is_new", lit(True))
            .unionByName(
                stored_visits.withColumn("is_new", lit(False)), allowMissingColumns=True
            )
            .withColumn("opening", boundary)
            .withColumn("visit_start", F.max("opening").over(customer_window))
            .withColumns(
                {
                    "is_touched": bool_or("is_new").over(visit_window),
                    "visit_end": F.max(end).over(visit_window),
                    "main": F.max(stored_span).over(visit_window),
                }
            )
            .filter("is_touched")
        )

    def _additions(
        self,
        spans: DataFrame,
        purchases: DataFrame,
        batch_id: int,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Count each visit's distinct transactions not yet in its ``main`` span, as ``added``."""
        is_main = ~col("is_new") & (col("session_start") == col("main.session_start"))
        slot = explode(sequence(self._slot("session_start"), self._slot("session_end")))
        slots = scratch.keep(
            spans.filter(~is_main)
            .withColumn("slot", slot)
            .groupBy(*_SLOT_KEY, "visit_start", "main")
            .agg(bool_and("is_new").alias("is_new"))
        )
        merged_slots = slots.filter(~col("is_new")).select(*_SLOT_KEY)
        if not merged_slots.isEmpty():
            indexed = self._marks.rows(before=batch_id).filter(
                build_range_filter(merged_slots, "slot")
            )
            purchases = purchases.unionByName(
                lookup_join(indexed, merged_slots, _SLOT_KEY, "left_semi")
            )
        candidates = scratch.keep(
            lookup_join(purchases, slots, _SLOT_KEY, "inner")
            .drop("slot", "is_new")
            .distinct()
        )
        in_main = col("slot").between(
            self._slot("main.session_start"), self._slot("main.session_end")
        )
        counted = (
            self._marks.matching(candidates, batch_id)
            .join(candidates, _PURCHASE_KEY)
            .filter(in_main)
        )
        uncounted = candidates.join(
            counted, [*_PURCHASE_KEY, "visit_start"], "left_anti"
        )
        return uncounted.groupBy(*_VISIT_KEY).agg(count("*").alias("added"))


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each customer's arrivals into visits, a proxy for the missing order number."""
    folder = get_job_folder(spark, output_dir, "customer_visits")
    tracker = VisitTracker(spark, folder)
    run_batches(stream_arrivals(spark, data_dir), tracker.apply, folder, every)
    return tracker.rows()
