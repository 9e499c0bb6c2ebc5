"""Expand rows with counts into repeated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, xxhash64

from tillroll.session import get_parallelism

COPIES_PER_BLOCK = 10_000


def repeat_rows(
    df: DataFrame, repeat_count: Column, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row ``repeat_count`` times, adding a 1-based ``copy_number``.

    Rows with more than ``block`` copies are first split into blocks and repartitioned to avoid
    skew. The input is scanned twice, so it should be stored or materialized.
    """
    counted = df.withColumn("_times", repeat_count.cast("bigint")).filter(
        col("_times") > 0
    )
    one = lit(1).cast("bigint")
    single_block = counted.filter(col("_times") <= block).withColumn("_first", one)
    multi_block = (
        counted.filter(col("_times") > block)
        .withColumn("_first", explode(sequence(one, "_times", lit(block))))
        .withColumn("_hash", xxhash64("*"))
        .repartition(get_parallelism(df.sparkSession), "_hash")
        .drop("_hash")
    )
    copy_numbers = sequence("_first", least(col("_first") + block - 1, "_times"))
    repeated = single_block.unionByName(multi_block).withColumn(
        "copy_number", explode(copy_numbers)
    )
    return repeated.drop("_times", "_first")
