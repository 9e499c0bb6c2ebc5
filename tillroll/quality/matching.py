"""Entity resolution for customer emails and fuzzy matching for city names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    min_by,
    nullif,
    overlay,
    sequence,
    sha2,
    struct,
    unhex,
)

from tillroll.functions.digests import mask_contact, normalize_contact
from tillroll.operators.components import find_connected_components
from tillroll.operators.joins import lookup_join
from tillroll.quality.profiles import count_labels
from tillroll.rules import NO_CONTACT, UNKNOWN
from tillroll.session import materialize
from tillroll.sources.tables import read_transactions


def group_emails_by_phone(transactions: DataFrame) -> DataFrame:
    """Group emails connected by shared phone numbers, returning one row per masked email."""
    email, phone = col("email"), col("phone")
    contacts = (
        transactions.select(email, phone)
        .distinct()
        .filter(normalize_contact(email).isNotNull())
        .select(
            mask_contact(email).alias("email_masked"),
            nullif(mask_contact(phone), lit(NO_CONTACT)).alias("phone_masked"),
        )
    )
    members = find_connected_components(contacts, "email_masked", "phone_masked")
    return _with_group_aggregates(members).select(
        "email_masked", "group_id", "group_size"
    )


def group_spellings(counts: DataFrame, column: str) -> DataFrame:
    """Group similar spellings and add each group's ``canonical`` spelling and ``group_size``.

    ``counts`` holds distinct spellings with a ``row_count``. Spellings at edit distance 1 share a
    single-wildcard pattern: ``Pune``, ``Puna`` and ``Pun`` all match ``Pun_``. Conversely, any two
    that share a pattern are at edit distance 1, so using the patterns as match keys links exactly
    those spellings without pairwise comparisons.
    """
    counts = materialize(counts)
    spelling, length = col(column), F.length(column)
    position, width = col("place"), col("width")
    remainder = overlay(spelling, lit(""), position, width)
    match_keys = (
        counts.select(spelling, explode(sequence(lit(1), length + 1)).alias("place"))
        .withColumn("width", explode(lit([0, 1])))
        .select(
            spelling, unhex(sha2(concat_ws(":", position, remainder), 256)).alias("gap")
        )
    )
    members = find_connected_components(match_keys, column, "gap").join(counts, column)
    canonical = min_by(spelling, struct(-col("row_count"), spelling)).alias("canonical")
    return _with_group_aggregates(members, canonical).select(
        *counts.columns, "canonical", "group_size"
    )


def _with_group_aggregates(members: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Add ``group_size`` and the given group-level aggregates to each member."""
    members = materialize(members)
    groups = members.groupBy("group_id").agg(count("*").alias("group_size"), *agg_exprs)
    return lookup_join(members, materialize(groups), ["group_id"], "inner")


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group masked emails of the same customer or household to avoid double counting."""
    return group_emails_by_phone(read_transactions(spark, data_dir))


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a mapping from each city spelling to the most frequent spelling in its group."""
    city_counts = count_labels(read_transactions(spark, data_dir), "city")
    known_cities = city_counts.filter(~col("city").isin(UNKNOWN, ""))
    return group_spellings(known_cities, "city").withColumnRenamed(
        "canonical", "canonical_city"
    )
