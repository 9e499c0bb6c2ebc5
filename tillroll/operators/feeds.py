"""Combine feeds from multiple source systems."""

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillroll.functions.text import clean_column_name
from tillroll.schemas import SchemaError, quoted

Feeds = Mapping[str, DataFrame]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize column names, raising ``SchemaError`` if any of them collide."""
    names = [clean_column_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(f"columns occur more than once: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_feeds(feeds: Feeds, source_col: str | None = None) -> DataFrame:
    """Union all feeds, raising ``SchemaError`` if their column names differ.

    If ``source_col`` is given, record each row's feed name in that column.
    """
    all_columns = {name for feed in feeds.values() for name in feed.columns}
    mismatches = [
        f"{name} lacks {', '.join(sorted(missing))}"
        for name, feed in feeds.items()
        if (missing := all_columns - set(feed.columns))
    ]
    if mismatches:
        raise SchemaError(f"the feeds differ in column names: {'; '.join(mismatches)}")
    if source_col is None:
        return union_all(feeds.values())
    return union_all(
        feed.withColumn(source_col, lit(name)) for name, feed in feeds.items()
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("copies"))


def count_duplicates_by_feed(
    feeds: Feeds, count_columns: Mapping[str, str]
) -> DataFrame:
    """Count each distinct row per feed; ``count_columns`` maps feed names to output columns."""
    combined = union_feeds(feeds, "_feed")
    counts = [
        count_if(col("_feed") == feed).alias(count_columns[feed]) for feed in feeds
    ]
    return combined.groupBy(*map(quoted, combined.drop("_feed").columns)).agg(*counts)
