"""Streaming bot scoring of submissions, using only per-request features."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, exp, log2, signum, unix_seconds

from drawlake.feeds.reviews import read_latest_decisions
from drawlake.models import logistic
from drawlake.models.accounts import CUT_OFF
from drawlake.models.clients import product_name
from drawlake.operators.joins import skew_join
from drawlake.sources.tables import read_table
from drawlake.storage import create_once, materialize
from drawlake.streaming.clean import submission_feed
from drawlake.streaming.job import StreamJob

FIELDS = (
    "account_id",
    "launch_id",
    "user_agent",
    "has_cookie",
    "device",
    "refused",
    "channel",
    "location",
)


def _features() -> dict[str, Column]:
    """Return the feature expressions for a submission and its launch. None of them identifies the account."""
    elapsed = unix_seconds("requested_at") - unix_seconds("opens_at")
    return {
        "client": product_name(col("user_agent")),
        "sales_channel": col("channel"),
        "order_of_delay": (signum(elapsed) * ceil(log2(F.abs(elapsed) + 1))).cast(
            "string"
        ),
        "promptness": exp(-F.abs(elapsed) / 30),
        "without_cookie": ~col("has_cookie"),
        "without_device": col("device").isNull(),
        "without_location": col("location").isNull(),
        "was_refused": col("refused"),
    }


def _with_features(submissions: DataFrame, calendar: DataFrame) -> DataFrame:
    return submissions.join(calendar, "launch_id", "left").withColumns(_features())


def train_scorer(labelled: DataFrame, calendar: DataFrame) -> PipelineModel:
    """Train a bot classifier on submissions with a boolean ``label``."""
    feature_cols = list(_features())
    train_df = materialize(
        _with_features(labelled, calendar).select(*feature_cols, "label"), "examples"
    )
    return logistic.fit(train_df, feature_cols, regularization=0.05)


def score_submissions(
    model: PipelineModel, submissions: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add ``bot_score`` to submissions. Stateless, so it supports streaming DataFrames."""
    return logistic.with_bot_score(model, _with_features(submissions, calendar)).select(
        *submissions.columns, "bot_score"
    )


def stream_bot_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Train on labelled submissions before ``cut_off``, then append a score for each submission from then on.

    The model is saved to the job directory on the first run and reused after a restart.
    """
    job = StreamJob(spark, work_dir)
    submissions = submission_feed(job, data_dir, *FIELDS)
    calendar = read_table(spark, data_dir, "launch_calendar")
    labels = read_latest_decisions(spark, data_dir).select(
        "account_id", col("is_bot").alias("label")
    )

    def train(path: str) -> None:
        historical = job.relayed("submissions").filter(col("requested_at") < cut_off)
        train_scorer(skew_join(historical, labels, ["account_id"]), calendar).save(path)

    create_once(spark, job.path("model"), train)
    recent = submissions.filter(col("requested_at") >= cut_off)
    scores = score_submissions(PipelineModel.load(job.path("model")), recent, calendar)
    labelled = skew_join(scores, labels, ["account_id"], "left")
    return job.append(
        "scores", labelled.select("trace_id", "account_id", "label", "bot_score")
    )
