"""Tests for the on-disk size of stored tables."""

from pyspark.sql.functions import col, sha2

from tillroll.sinks.batches import BatchTable
from tillroll.sinks.warehouse import Warehouse


def test_sha256_digests_compress_to_near_32_bytes_each(spark, tmp_path):
    digests_df = spark.range(5000).select(
        sha2(col("id").cast("string"), 256).alias("digest")
    )
    Warehouse(spark, tmp_path).replace("published", digests_df)
    BatchTable(spark, str(tmp_path / "loaded"), {"digest": "string"}).write(
        digests_df, 0
    )
    for table in ("published", "loaded"):
        total_bytes = sum(
            file.stat().st_size for file in (tmp_path / table).rglob("*.parquet")
        )
        assert 32 < total_bytes / 5000 < 40
