"""Predict a product's category from its name by weighted voting over its tokens.

The model is a DataFrame of feature weights, so it scales with the catalogue and needs no fixed list
of categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.skew import lookup_join
from vendaval.frames import union_all
from vendaval.functions.aggregates import max_by_weight
from vendaval.sources.scratch import materialize

# An exact match on a training name outweighs any number of word features.
KNOWN_NAME_WEIGHT = 1e9
# Every name has this feature, so names with no known words fall back to the most common category.
FALLBACK_FEATURE = "any"
FALLBACK_WEIGHT = 1e-6


def fit(labels: DataFrame) -> DataFrame:
    """Learn a `category` and `weight` per feature (`clue`) from `lines` sold per name and category.

    Each name counts once, in its most frequent category, so best sellers and mislabelled lines do
    not bias the weights. A word's weight is the square of its category purity, which lets a product
    noun outweigh brands and adjectives that occur across categories.
    """
    names = materialize(
        labels.groupBy("product_name", F.col("product_category").alias("category"))
        .agg(F.sum("lines").alias("weight"))
        .groupBy("product_name")
        .agg(max_by_weight("category", "weight").alias("category"))
    )
    # Smooth the denominator so that a word seen once does not get a purity of 1.
    purity = F.max("weight") / (F.sum("weight") + 1)
    weight = F.when(F.col("clue") == FALLBACK_FEATURE, FALLBACK_WEIGHT).otherwise(
        purity**2
    )
    word_weights = (
        names.select(F.explode(_word_features()).alias("clue"), "category")
        .groupBy("clue", "category")
        .agg(F.count("*").alias("weight"))
        .groupBy("clue")
        .agg(
            max_by_weight("category", "weight").alias("category"),
            weight.alias("weight"),
        )
    )
    known_names = names.select(_name_feature().alias("clue"), "category")
    return union_all(
        [word_weights, known_names.withColumn("weight", F.lit(KNOWN_NAME_WEIGHT))]
    )


def predict(model: DataFrame, names: DataFrame) -> DataFrame:
    """Add `is_new` and `predicted_category` to a DataFrame with one row per `product_name`."""
    names = materialize(names)
    feature = F.explode(F.array_append(_word_features(), _name_feature())).alias("clue")
    predictions = (
        lookup_join(names.select("product_name", feature), model, ["clue"])
        .groupBy("product_name", "category")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("product_name")
        .agg(
            (F.max("weight") < KNOWN_NAME_WEIGHT).alias("is_new"),
            max_by_weight("category", "weight").alias("predicted_category"),
        )
    )
    return names.join(predictions, "product_name", "left").fillna({"is_new": True})


def evaluate(predictions: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute accuracy separately for new and known product names that have sales.

    A prediction is correct if the product has any sale in the predicted category.
    """
    is_correct = F.bool_or(
        F.col("product_category").eqNullSafe(F.col("predicted_category"))
    )
    return (
        fact.select("product_name", "product_category")
        .distinct()
        .join(predictions, "product_name")
        .groupBy("product_name", "is_new")
        .agg(is_correct.cast("double").alias("is_right"))
        .groupBy("is_new")
        .agg(F.count("*").alias("names"), F.avg("is_right").alias("share_right"))
    )


def _name_feature() -> Column:
    return F.concat(F.lit("name:"), "product_name")


def _word_features() -> Column:
    """Build features from a product name's distinct words and first word, plus the fallback.

    The first word gets its own feature because it usually identifies the product type.
    """
    words = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    unigrams = F.transform(
        F.array_distinct(words), lambda word: F.concat(F.lit("word:"), word)
    )
    first_word = F.concat_ws(":", F.lit("first"), F.get(words, 0))
    return F.concat(unigrams, F.array(first_word, F.lit(FALLBACK_FEATURE)))
