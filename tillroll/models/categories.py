"""Predict a product's category from the words in its name."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, sha2, struct, when

from tillroll.plans.silver import read_silver
from tillroll.rules import UNKNOWN
from tillroll.session import materialize

_WORD_PATTERN = r"\p{L}{2,}"
# Words are hashed into this many features, so model size does not grow with the number of products.
_NUM_WORD_FEATURES = 2**14
# Names whose SHA-256 starts with one of these hex digits (3 in 16) are held out from training.
_HELD_OUT_DIGITS = ("0", "1", "2")


def label_product_names(silver: DataFrame) -> DataFrame:
    """Return each product name's most frequent known category, Unknown count and holdout flag."""
    category = col("category")
    row_count = col("count")
    most_frequent = F.min(
        when(~category.isin(UNKNOWN, ""), struct(-row_count, category))
    )
    return (
        silver.groupBy("product_name", "category")
        .count()
        .filter(col("product_name") != "")
        .groupBy("product_name")
        .agg(
            most_frequent["category"].alias("known_category"),
            F.sum(when(category == UNKNOWN, row_count).otherwise(0)).alias(
                "unknown_rows"
            ),
        )
        .withColumn(
            "held_out", sha2("product_name", 256).substr(1, 1).isin(*_HELD_OUT_DIGITS)
        )
    )


def predict_categories(silver: DataFrame) -> DataFrame:
    """Add a naive Bayes ``predicted_category`` to the output of ``label_product_names``."""
    labelled_names = materialize(label_product_names(silver))
    training_data = labelled_names.filter(
        ~col("held_out") & col("known_category").isNotNull()
    )
    if training_data.isEmpty():
        return labelled_names.withColumn("predicted_category", lit(None).cast("string"))

    indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
        training_data
    )
    stages = [
        RegexTokenizer(
            inputCol="product_name",
            outputCol="words",
            pattern=_WORD_PATTERN,
            gaps=False,
        ),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=_NUM_WORD_FEATURES
        ),
        NaiveBayes(),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(training_data))
    predicted_category = get(lit(indexer.labels), col("prediction").cast("int"))
    return model.transform(labelled_names).select(
        *labelled_names.columns, predicted_category.alias("predicted_category")
    )


def impute_unknown_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product name, so that Unknown revenue can be attributed."""
    return predict_categories(read_silver(spark, data_dir))
