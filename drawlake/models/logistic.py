"""Logistic regression model shared by the account and submission bot scorers."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, zeroifnull

# Feature hashing keeps the vector size fixed regardless of categorical cardinality.
NUM_HASH_FEATURES = 1 << 12

# Scores are rounded to this many decimal places for model evaluation.
_SCORE_DECIMALS = 5


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], regularization: float
) -> PipelineModel:
    """Fit a model of the boolean ``label`` on numeric and string features. Null features are treated as missing.

    Two dummy rows with no features, one per class, keep the model well defined on a cold start,
    when there are no labels yet or only bot labels.
    """
    dummy_df = train_df.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").cast("double").alias("target")
    )
    labelled = train_df.select(
        *feature_cols, col("label").cast("double").alias("target")
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        ),
        LogisticRegression(
            labelCol="target", regParam=regularization, maxIter=30, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        labelled.unionByName(dummy_df, allowMissingColumns=True)
    )


def with_bot_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``bot_score``, the predicted probability of the positive class. Supports streaming DataFrames."""
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias("bot_score")
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics: the ``bots`` and ``humans`` counts and the ROC ``auc``.

    Rows are pre-aggregated by score to bound the size of the unpartitioned window. Ties count as 0.5.
    """
    per_score = scores.groupBy(
        F.round("bot_score", _SCORE_DECIMALS).alias("score")
    ).agg(count_if("label").alias("bots"), count_if(~col("label")).alias("humans"))
    negatives_below = F.sum("humans").over(Window.orderBy("score")) - col("humans") / 2
    num_pairs = F.sum("bots").cast("double") * F.sum("humans")
    return per_score.withColumn("beaten", negatives_below).agg(
        zeroifnull(F.sum("bots")).alias("bots"),
        zeroifnull(F.sum("humans")).alias("humans"),
        try_divide(F.sum(col("bots") * col("beaten")), num_pairs).alias("auc"),
    )
