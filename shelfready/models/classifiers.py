"""Spark ML classifiers over token arrays.

Feature hashing keeps model size independent of the data, and scoring requires no shuffle.
Both classifiers read ``df`` multiple times, so materialize it first. Test rows (``is_test``) and
unlabelled rows are scored but excluded from training.
"""

import math

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.functions.text import to_sql_list

# Fixed size of the hashed feature space.
N_FEATURES = 1 << 15
# Naive Bayes scores classes independently, so large label sets are split across 32 MB models.
_CLASSES_PER_MODEL = 128


def with_predicted_class(
    df: DataFrame, label_col: str, output_col: str, smoothing: float
) -> DataFrame:
    """Add the most likely label given each row's ``tokens``, or null without training data.

    Distinct labels are collected to the driver, so they must be a bounded set such as short codes.
    """
    examples = _filter_training_rows(df, label_col)
    class_counts = dict(examples.groupBy(label_col).count().collect())
    classes = sorted(class_counts)
    if len(classes) < 2:
        return df.withColumn(
            output_col, F.lit(classes[0] if classes else None).cast("string")
        )

    n_models = math.ceil(len(classes) / _CLASSES_PER_MODEL)
    scored = df.withColumn(
        "best", F.lit(None).cast("struct<score: double, name: string>")
    )
    for model_index in range(n_models):
        model_classes = classes[model_index::n_models]
        class_names = F.expr(f"array({to_sql_list(*model_classes)})")
        label_index = F.array_position(class_names, F.col(label_col)) - 1
        indexed = examples.withColumn("label", label_index).where("label >= 0")
        model = NaiveBayes(smoothing=smoothing, probabilityCol="").fit(
            _hash_features(indexed)
        )
        # Priors are relative to each model's training subset. Rescale by the subset size to make
        # scores comparable across models.
        prior_scale = math.log(
            sum(class_counts[name] + smoothing for name in model_classes)
        )
        best = F.struct(
            (F.array_max(vector_to_array(F.col("rawPrediction"))) + prior_scale).alias(
                "score"
            ),
            F.get(class_names, F.col("prediction").cast("int")).alias("name"),
        )
        scored = model.transform(
            _hash_features(materialize(scored) if model_index else scored)
        )
        scored = scored.select(*df.columns, F.greatest("best", best).alias("best"))
    return scored.select(*df.columns, F.col("best.name").alias(output_col))


def with_score(
    df: DataFrame,
    label_col: str,
    fallback: Column,
    shrinkage: float,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Add ``score``, the probability that boolean ``label_col`` is true given the row's ``tokens``.

    Trains on ``examples`` weighted by ``n_examples`` if provided, otherwise on ``df``.
    ``shrinkage`` is the L2 penalty on the summed loss, so its effect decreases with more data.
    The score defaults to ``fallback`` unless the training data contains both classes.
    """
    if examples is None:
        examples = _filter_training_rows(df, label_col).withColumn(
            "n_examples", F.lit(1)
        )
    # Aggregate duplicate examples into weighted rows so each iteration scans far fewer rows.
    grouped = examples.groupBy("tokens", F.col(label_col).cast("int").alias("label"))
    examples = materialize(grouped.agg(F.sum("n_examples").alias("n")).where("n > 0"))
    class_counts = dict(examples.groupBy("label").sum("n").collect())
    if len(class_counts) < 2:
        return df.withColumn("score", fallback.cast("double"))

    reg_param = shrinkage / sum(class_counts.values())
    estimator = LogisticRegression(
        weightCol="n", regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
    )
    model = estimator.fit(_hash_features(examples))
    score = F.get(vector_to_array(F.col("probability")), 1)
    return model.transform(_hash_features(df)).select(*df.columns, score.alias("score"))


def build_feature_tokens(**features: str) -> Column:
    """Build one ``name=value`` token per SQL expression; null values also produce a token."""
    tokens = (
        f"concat_ws('=', '{name}', string({value}))" for name, value in features.items()
    )
    return F.expr(f"array({', '.join(tokens)})")


def _filter_training_rows(df: DataFrame, label_col: str) -> DataFrame:
    return df.where(f"{label_col} IS NOT NULL AND NOT is_test")


def _hash_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(numFeatures=N_FEATURES, binary=True)
    return hashing_tf.setInputCol("tokens").setOutputCol("features").transform(df)
