"""Ranks, running totals and quantiles over groups of any size.

A plain window processes an entire group in one task. These operators range-partition the rows
instead, evaluate the window within each partition, and adjust the few groups that cross a
partition boundary using their totals from the other partitions.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillroll.session import materialize

_RANGE_ID_COLUMN = "_slice"


def get_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered in ``position``. Each task emits only its local top n."""
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*").orderBy("position")


def get_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered in ``position``.

    Spark also applies the limit before the shuffle, so no task receives a large group in full.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def with_running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive ``running_total`` and the ``group_total`` of ``value_col``."""
    local_window = Window.partitionBy(_RANGE_ID_COLUMN, *group_by)
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partitioned = _assign_range_partitions(df, [*group_by, *order_by])
    return (
        _with_cross_partition_totals(
            partitioned, partitioned, group_by, F.sum(value_col), "_other"
        )
        .withColumns(
            {
                "running_total": F.sum(value_col).over(running_window)
                + col("_other.before"),
                "group_total": F.sum(value_col).over(local_window) + col("_other.all"),
            }
        )
        .drop(_RANGE_ID_COLUMN, "_other")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    *,
    name: str
) -> DataFrame:
    """Add a 1-based row number within each group as column ``name``."""
    numbered = with_running_total(
        df.withColumn("_one", lit(1)), "_one", order_by, group_by
    )
    return numbered.withColumnRenamed("running_total", name).drop("_one", "group_total")


def with_rank(
    df: DataFrame, value_col: str, key: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``rank`` in its group by descending ``value_col``, and the ``group_total``.

    Ties share a rank. ``key`` distinguishes tied rows so that large ties can span partitions.
    """
    local_window = Window.partitionBy(_RANGE_ID_COLUMN, *group_by)
    partitioned = _assign_range_partitions(df, [*group_by, desc(value_col), key])
    ranked = _with_cross_partition_totals(
        partitioned, partitioned, group_by, count("*"), "_rows"
    )
    ranked = _with_cross_partition_totals(
        ranked, partitioned, [*group_by, value_col], count("*"), "_ties"
    )
    ranked = _with_cross_partition_totals(
        ranked, partitioned, group_by, F.sum(value_col), "_sums"
    )
    rank_offset = col("_rows.before") - col("_ties.before")
    return ranked.withColumns(
        {
            "rank": F.rank().over(local_window.orderBy(desc(value_col))) + rank_offset,
            "group_total": F.sum(value_col).over(local_window) + col("_sums.all"),
        }
    ).drop(_RANGE_ID_COLUMN, "_rows", "_ties", "_sums")


def compute_exact_quantiles(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``row_count`` n and, per quantile q, the value at rank ceil(q * n)."""
    counts = df.groupBy(*group_by, value_col).agg(count("*").alias("_count"))
    cumulative_counts = with_running_total(counts, "_count", [value_col], group_by)

    def quantile_expr(q: Fraction) -> Column:
        rank = col("running_total")
        total = col("group_total")
        return F.min(when(rank * q.denominator >= total * q.numerator, col(value_col)))

    return cumulative_counts.groupBy(*group_by).agg(
        F.sum("_count").alias("row_count"),
        *(quantile_expr(q).alias(name) for name, q in quantiles.items()),
    )


def compute_medians(
    df: DataFrame, value_col: str, group_by: Sequence[str], name: str
) -> DataFrame:
    """Return each group's ``row_count`` and its lower median as column ``name``."""
    return compute_exact_quantiles(df, value_col, group_by, {name: Fraction(1, 2)})


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a range partition ID, materializing the result to keep the sampled boundaries stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def _with_cross_partition_totals(
    df: DataFrame,
    partitioned: DataFrame,
    group_by: Sequence[str],
    measure: Column,
    name: str,
) -> DataFrame:
    """Add a struct of group totals over preceding (``before``) and ``all`` other partitions.

    Only the first and last group of a partition can extend into another one, so the broadcast
    table has at most two rows per partition, regardless of the number of rows or groups.
    """
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(_RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    join_key = struct(_RANGE_ID_COLUMN, *group_by)
    boundary_totals = (
        partitioned.groupBy(_RANGE_ID_COLUMN, *group_by)
        .agg(measure.alias("_measure"))
        .select(
            join_key.alias("_part"),
            F.sum("_measure").over(preceding_window).alias("_before"),
            (F.sum("_measure").over(group_window) - col("_measure")).alias("_all"),
            count("*").over(group_window).alias("_parts"),
        )
        .filter(col("_parts") > 1)
        .drop("_parts")
    )
    offsets = struct(
        zeroifnull("_before").alias("before"), zeroifnull("_all").alias("all")
    )
    return (
        df.withColumn("_part", join_key)
        .join(broadcast(boundary_totals), "_part", "left")
        .withColumn(name, offsets)
        .drop("_part", "_before", "_all")
    )
