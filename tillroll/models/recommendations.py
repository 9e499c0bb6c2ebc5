"""Recommend products bought by customers with similar preferences.

Customers and products are clustered by alternating label propagation. A product's score for a
customer is the share of their cluster that bought it, smoothed towards the share of all customers
who did. No step compares customers or products pairwise, so cost is linear in the purchases.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    desc,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.copies import repeat_rows
from tillroll.operators.joins import broadcast_if_small, lookup_join
from tillroll.operators.ordering import get_top_n_per_group, with_row_number
from tillroll.operators.selections import filter_complete_purchases
from tillroll.plans.silver import read_silver
from tillroll.scratch import ScratchSpace
from tillroll.session import materialize

_EMAIL = "email_masked"
_CUSTOMER = "customer"
_PRODUCT = "product_id"
# Smoothing prior: each cluster is scored as if it had this many additional average customers.
_AVG_CLUSTER_SIZE = 10


def recommend_products(
    history: DataFrame, count: int = 10, num_iterations: int = 2
) -> DataFrame:
    """Return the top ``count`` unpurchased products for each customer in the purchase history.

    ``num_iterations`` is the number of label propagation rounds.
    """
    customer_keys, purchases = _index_purchases(history)
    num_customers = max(customer_keys.count(), 1)
    reach = (F.count("*") / num_customers).alias("reach")
    products = materialize(purchases.groupBy(_PRODUCT).agg(reach))
    customers = _cluster_customers(purchases, products, num_iterations)

    # This ranking depth leaves enough candidates after already purchased products are excluded.
    customers = customers.withColumn("depth", col("ballots") + count)
    cluster_rankings = _rank_products_per_cluster(purchases, customers, products)
    candidate_ranks = repeat_rows(customers, col("depth")).withColumnRenamed(
        "copy_number", "place"
    )
    candidates = lookup_join(
        candidate_ranks, cluster_rankings, ["taste", "place"], "inner"
    )
    unpurchased = candidates.join(purchases, [_CUSTOMER, _PRODUCT], "left_anti")
    recommendations = get_top_n_per_group(unpurchased, [_CUSTOMER], ["place"], count)
    with_emails = recommendations.join(
        broadcast_if_small(customer_keys), _CUSTOMER, "left"
    )
    return with_emails.select(_EMAIL, "position", _PRODUCT, "score")


def _index_purchases(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a surrogate key per masked email, and the purchase ``days`` per key and product.

    The email digest is several times larger than the rest of a row and would inflate every shuffle.
    Both tables are materialized to keep the generated keys stable.
    """
    surrogate_key = when(col(_EMAIL).isNotNull(), monotonically_increasing_id())
    purchase_days = count_distinct("transaction_date").alias("days")
    with ScratchSpace(history.sparkSession) as scratch:
        history = scratch.keep(history.select(_EMAIL, _PRODUCT, "transaction_date"))
        customer_keys = materialize(
            history.select(_EMAIL).distinct().withColumn(_CUSTOMER, surrogate_key)
        )
        keyed_history = lookup_join(history, customer_keys, [_EMAIL])
        return customer_keys, materialize(
            keyed_history.groupBy(_CUSTOMER, _PRODUCT).agg(purchase_days)
        )


def _cluster_customers(
    purchases: DataFrame, products: DataFrame, num_iterations: int
) -> DataFrame:
    """Return each customer's cluster (``taste``) and distinct product count (``ballots``)."""
    # Down-weight best sellers, which say little about preferences. Integer sums are order-independent.
    idf = ceil(-1000 * log("reach")) + 1
    weighted = lookup_join(purchases, products, [_PRODUCT], "inner").withColumn(
        "rarity", idf
    )
    weighted = materialize(weighted.drop("reach"))
    weight = col("days") * col("rarity")

    customer_clusters = _assign_cluster_by_vote(
        weighted.withColumn("taste", col(_PRODUCT)), _CUSTOMER, weight
    )
    for _ in range(num_iterations):
        buyer_votes = lookup_join(
            purchases, customer_clusters.drop("ballots"), [_CUSTOMER], "inner"
        )
        product_clusters = _assign_cluster_by_vote(
            buyer_votes, _PRODUCT, col("days")
        ).drop("ballots")
        customer_clusters = _assign_cluster_by_vote(
            lookup_join(weighted, product_clusters, [_PRODUCT], "inner"),
            _CUSTOMER,
            weight,
        )
    return customer_clusters


def _assign_cluster_by_vote(
    votes: DataFrame, key_column: str, weight: Column
) -> DataFrame:
    """Materialize each key's highest-weighted cluster (``taste``) and total votes (``ballots``)."""
    vote_totals = votes.groupBy(key_column, "taste").agg(
        F.sum(weight).alias("weight"), F.count("*").alias("ballots")
    )
    top_cluster = max_by("taste", struct("weight", xxhash64("taste"))).alias("taste")
    return materialize(
        vote_totals.groupBy(key_column).agg(
            top_cluster, F.sum("ballots").alias("ballots")
        )
    )


def _rank_products_per_cluster(
    purchases: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank each cluster's products (``place``) by ``score``, up to its members' maximum ``depth``.

    A product that no member bought is scored by its reach alone, so it can only qualify if it is
    among the top ``depth`` products by reach. The rankings are therefore exact.
    """
    clusters = materialize(
        customers.groupBy("taste").agg(
            F.count("*").alias("members"), F.max("depth").alias("depth")
        )
    )
    popularity_ranking = materialize(
        with_row_number(products, [desc("reach"), _PRODUCT], name="copy_number")
    )
    candidate_ranks = repeat_rows(clusters, col("depth"))
    popular_candidates = lookup_join(
        candidate_ranks, popularity_ranking.drop("reach"), ["copy_number"], "inner"
    )
    cluster_purchases = lookup_join(
        purchases, customers.select(_CUSTOMER, "taste"), [_CUSTOMER], "inner"
    )
    buyer_counts = materialize(
        cluster_purchases.select("taste", _PRODUCT, lit(1).alias("buyers"))
        .unionByName(
            popular_candidates.select("taste", _PRODUCT, lit(0).alias("buyers"))
        )
        .groupBy("taste", _PRODUCT)
        .agg(F.sum("buyers").alias("buyers"))
    )

    with_reach = lookup_join(buyer_counts, products, [_PRODUCT], "inner")
    smoothed_buyers = col("buyers") + _AVG_CLUSTER_SIZE * col("reach")
    scored = lookup_join(
        with_reach, clusters, ["taste"], "inner", key_source=buyer_counts
    ).select(
        "taste",
        _PRODUCT,
        "depth",
        (smoothed_buyers / (col("members") + _AVG_CLUSTER_SIZE)).alias("score"),
    )
    ranked = with_row_number(scored, [desc("score"), _PRODUCT], ["taste"], name="place")
    return materialize(ranked.filter(col("place") <= col("depth")).drop("depth"))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Recommend ten new products for each masked customer, based on purchases before the cutoff."""
    silver = read_silver(spark, data_dir)
    return recommend_products(
        filter_complete_purchases(silver).filter(col("transaction_date") < cutoff)
    )
