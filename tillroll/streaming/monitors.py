"""Monitor source system feeds for data quality, late arrivals and cross-feed duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    make_dt_interval,
    sequence,
    struct,
    trunc,
    when,
    window,
)

from tillroll import schemas
from tillroll.functions.dates import (
    month_index,
    tumbling_window_index,
    resolve_date,
    seconds_between,
)
from tillroll.functions.digests import row_fingerprint
from tillroll.functions.money import nan_to_null
from tillroll.operators.cleaning import with_dates
from tillroll.operators.joins import salted_join
from tillroll.session import get_job_folder, join_path
from tillroll.sinks.batches import BatchTable, UpsertTable
from tillroll.sources.tables import stream_arrivals
from tillroll.streaming.runner import run_batches, run_stream

_HOURLY_QUALITY_SCHEMA = {
    "source_system": "string",
    "hour_start": "timestamp_ntz",
    "arrivals": "bigint",
    "bad_quantity": "bigint",
    "missing_price": "bigint",
    "bad_discount": "bigint",
    "undated": "bigint",
}
_REPORT_SCHEMA = {
    "transaction_id": "bigint",
    "source_system": "string",
    "period": "bigint",
    "arrival_id": "bigint",
    "sent_at": "timestamp_ntz",
    "fingerprint": "binary",
}
_MATCH_SCHEMA = {
    "arrival_id_a": "bigint",
    "arrival_id_b": "bigint",
    "transaction_id": "bigint",
    "gap_seconds": "bigint",
    "identical": "boolean",
}


def compute_hourly_quality(arrivals: DataFrame) -> DataFrame:
    """Count arrivals and failures of each quality check per source system and arrival hour.

    Streaming state is only one small row per system and hour, so no watermark is set.
    """

    def count_invalid(is_valid: Column) -> Column:
        return count_if(~is_valid.eqNullSafe(True))

    return (
        arrivals.groupBy("source_system", window("arrived_at", "1 hour"))
        .agg(
            count("*").alias("arrivals"),
            count_invalid(col("quantity") > 0).alias("bad_quantity"),
            count_if(nan_to_null(col("price")).isNull()).alias("missing_price"),
            count_invalid(col("discount").between(0, 1)).alias("bad_discount"),
            count_if(resolve_date(col("transaction_date")).isNull()).alias("undated"),
        )
        .withColumn("hour_start", col("window.start"))
        .select(*_HOURLY_QUALITY_SCHEMA)
    )


def find_late_arrivals(arrivals: DataFrame, allowed_days: int = 1) -> DataFrame:
    """Return records that arrived more than ``allowed_days`` after their transaction date."""
    arrival_date = col("arrived_at").cast("date")
    sale_date = col("transaction_date")
    return (
        with_dates(arrivals)
        .select(
            "arrival_id",
            "source_system",
            "transaction_id",
            sale_date,
            datediff(arrival_date, sale_date).alias("days_late"),
            seconds_between(col("sent_at"), col("arrived_at")).alias("delay_seconds"),
            (sale_date < trunc(arrival_date, "month")).alias("earlier_month"),
        )
        .filter(col("days_late") > allowed_days)
    )


class CrossFeedMatcher:
    """Matches the two feeds' reports of a transaction sent within ``hours`` of each other.

    Reports are partitioned into periods of that length. A new report is compared only with those
    in its own and the two adjacent periods, regardless of how long ago they arrived.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 24) -> None:
        self._seconds = hours * 3600
        self._reports = BatchTable(
            spark, join_path(folder, "reports"), _REPORT_SCHEMA, ["period"]
        )
        self._matches = BatchTable(spark, join_path(folder, "matches"), _MATCH_SCHEMA)

    def apply(self, arrivals: DataFrame, batch_id: int) -> None:
        """Store a batch's reports and append the matches that involve at least one of them."""
        self._reports.write(self._as_reports(arrivals), batch_id)
        incoming = self._reports.batch(batch_id)
        periods = [row[0] for row in incoming.select("period").distinct().collect()]
        scan_periods = sorted(
            {period + offset for period in periods for offset in (-1, 0, 1)}
        )
        existing = self._reports.rows(before=batch_id).filter(
            col("period").isin(scan_periods)
        )
        self._matches.write(self._pair(incoming, existing), batch_id)

    def rows(self) -> DataFrame:
        """Return all matches found so far."""
        return self._matches.rows()

    def _as_reports(self, arrivals: DataFrame) -> DataFrame:
        return (
            arrivals.filter(col("source_system").isin(schemas.FEED_A, schemas.FEED_B))
            .dropna(subset=["transaction_id", "sent_at"])
            .withColumn("period", tumbling_window_index(col("sent_at"), self._seconds))
            .withColumn("fingerprint", row_fingerprint(schemas.TRANSACTION.items()))
        )

    def _pair(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        join_keys = ["transaction_id", "source_system", "period"]
        report = struct("arrival_id", "sent_at", "fingerprint")
        is_feed_a = col("source_system") == schemas.FEED_A
        probes = incoming.select(
            "transaction_id",
            when(is_feed_a, schemas.FEED_B)
            .otherwise(schemas.FEED_A)
            .alias("source_system"),
            explode(sequence(col("period") - 1, col("period") + 1)).alias("period"),
            report.alias("seeker"),
        )
        # Match reports within the same batch in one direction only, to avoid duplicate pairs.
        candidates = existing.unionByName(incoming.filter(is_feed_a)).select(
            *join_keys, report.alias("partner")
        )
        a = when(is_feed_a, col("partner")).otherwise(col("seeker"))
        b = when(is_feed_a, col("seeker")).otherwise(col("partner"))
        return (
            salted_join(
                probes, candidates, join_keys, "inner", spread_by=["seeker.arrival_id"]
            )
            .filter(
                F.abs(b.sent_at - a.sent_at)
                <= make_dt_interval(secs=lit(self._seconds))
            )
            .select(
                a.arrival_id,
                b.arrival_id,
                "transaction_id",
                seconds_between(a.sent_at, b.sent_at),
                a.fingerprint == b.fingerprint,
            )
            .toDF(*_MATCH_SCHEMA)
        )


def stream_hourly_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly data quality metrics per source system, to detect when a feed degrades."""
    folder = get_job_folder(spark, output_dir, "hourly_quality")
    # An hour's arrival count increases monotonically, so it doubles as the row version.
    table = UpsertTable(
        spark,
        folder,
        _HOURLY_QUALITY_SCHEMA,
        keys=["source_system", "hour_start"],
        version=["arrivals"],
        bucket=month_index(col("hour_start")),
    )
    run_batches(
        compute_hourly_quality(stream_arrivals(spark, data_dir)),
        table.merge,
        folder,
        every,
    )
    return table.rows()


def stream_late_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Collect arrivals that missed their day's nightly refresh, so the day can be restated."""
    folder = get_job_folder(spark, output_dir, "late_arrivals")
    late_rows = find_late_arrivals(stream_arrivals(spark, data_dir))
    path = join_path(folder, "late_rows")
    run_stream(
        late_rows.writeStream.format("parquet").option("path", path), folder, every
    )
    return spark.read.schema(late_rows.schema).parquet(path)


def stream_cross_feed_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match transactions sent by both feeds within a day, and flag whether they are identical."""
    folder = get_job_folder(spark, output_dir, "cross_feed")
    matcher = CrossFeedMatcher(spark, folder)
    run_batches(stream_arrivals(spark, data_dir), matcher.apply, folder, every)
    return matcher.rows()
