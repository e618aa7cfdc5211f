"""Name-based classification of customers as businesses (NIT) or individuals (CC)."""

from datetime import timedelta

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    right,
    try_element_at,
    when,
)

from wattlake.functions.text import folded_words
from wattlake.models.classifier import add_probability
from wattlake.sources.dated_table import date_span
from wattlake.sources.scratch import materialize

PERSON, BUSINESS = "CC", "NIT"
# Feature hashing keeps the model size independent of the vocabulary size.
FEATURE_COUNT = 2**15


def infer_id_types(customers: DataFrame, holdout_days: int = 28) -> DataFrame:
    """Predict the ID type of each distinct name and return it with the `known_type`, if any.

    Names first loaded in the last `holdout_days` days are excluded from training so they can be
    used to evaluate accuracy.
    """
    cutoff = date_span(customers)[1] - timedelta(holdout_days)
    person_count, business_count = (
        count_if(col("tipo_identificacion") == t) for t in (PERSON, BUSINESS)
    )
    names = (
        customers.filter(col("nombre").isNotNull())
        .groupBy("nombre")
        .agg(
            when(business_count > person_count, BUSINESS)
            .when(person_count > 0, PERSON)
            .alias("known_type"),
            (F.min("load_date") > cutoff).alias("is_held_out"),
        )
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_COUNT
    )
    tokenized = names.withColumn("words", folded_words("nombre")).withColumn(
        "terms", _extract_terms("words")
    )
    featurized = materialize(
        hashing_tf.setBinary(True).transform(tokenized).drop("words", "terms")
    )
    training_data = featurized.filter(
        ~col("is_held_out") & col("known_type").isNotNull()
    )
    scored = add_probability(
        featurized,
        training_data.withColumn("label", col("known_type") == BUSINESS),
        "nit_probability",
        balanced=True,
        standardization=False,
        regParam=0.001,
        maxIter=30,
    )
    predicted_type = when(col("nit_probability") >= 0.5, BUSINESS).otherwise(PERSON)
    return scored.select(
        *names.columns, "nit_probability", predicted_type.alias("predicted_type")
    )


def _extract_terms(words_col: str) -> Column:
    """Return name tokens, which signal industry and legal form, plus first/last token suffixes."""
    suffixes = [
        concat_ws(
            ":", lit(index), right(try_element_at(words_col, lit(index)), lit(length))
        )
        for index in (1, -1)
        for length in (2, 3)
    ]
    return concat(words_col, array(*suffixes))
