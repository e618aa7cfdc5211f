"""Logistic regression classifier shared by the scoring models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wattlake.sources.scratch import create_scratch_folder


def add_probability(
    df: DataFrame,
    training_data: DataFrame,
    output_col: str,
    *,
    balanced: bool = False,
    **model_params,
) -> DataFrame:
    """Fit a classifier on `training_data` and add the positive-class probability to `df`.

    `training_data` must have `features` and a boolean `label`. `balanced` gives both classes the
    same total weight. If either class has no examples, training is skipped and every row gets
    the Laplace-smoothed positive rate.
    """
    class_counts = {False: 0, True: 0} | dict(
        training_data.groupBy("label").count().collect()
    )
    total = sum(class_counts.values())
    if not all(class_counts.values()):
        return df.withColumn(output_col, lit((class_counts[True] + 1) / (total + 2)))
    class_size = when(col("label"), class_counts[True]).otherwise(class_counts[False])
    weighted_data = training_data.select(
        "features",
        col("label").cast("double"),
        (total / 2 / class_size if balanced else lit(1.0)).alias("weight"),
    )
    # Save and reload the model to drop its training summary and SparkSession reference. Otherwise
    # both are serialized into every task, which fails if the session has used an Observation.
    model_path = f"{create_scratch_folder(df.sparkSession, 'model')}/classifier"
    LogisticRegression(weightCol="weight", **model_params).fit(weighted_data).save(
        model_path
    )
    model = LogisticRegressionModel.load(model_path)
    probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))
