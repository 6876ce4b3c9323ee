"""Learn the hosted model's sentiment from post text, with Spark ML.

Scoring every post with a remote service costs one call per post. The stored
mention scores already hold the service's answers, so a model fitted on them
can score new posts in Spark.

The scores behave like a ratio of positive to negative opinion words, so the
model has two stages:

1. a linear regression on L1-normalised token counts (all tokens) finds the
   tokens that carry opinion: those of at least ``min_df`` texts whose weight
   exceeds ``threshold``;
2. a second linear regression on L1-normalised counts of only those opinion
   tokens, which matches the ratio form (neutral words no longer dilute it).

Tokens are the lower-cased, whitespace-separated words of a text, so words
in any script and emoji are features too. They are hashed into a fixed number of
features, so no vocabulary is kept, whatever the number of texts. Predictions are clipped to
[-1, 1]. Fitting is deterministic: the held-out split is by a hash of the
post id, and both regressions are solved by L-BFGS.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer, VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModelSettings:
    features: int = 1 << 18
    min_df: int = 3
    threshold: float = 2.0
    reg_param: float = 1e-4
    holdout_fraction_pct: int = 20


def _token_counts(settings: ModelSettings) -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\s+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=settings.features),
    ]


def _regression(counts: str, settings: ModelSettings) -> list:
    return [
        Normalizer(inputCol=counts, outputCol="features", p=1.0),
        LinearRegression(featuresCol="features", labelCol="label", regParam=settings.reg_param, solver="l-bfgs"),
    ]


def fit_sentiment_model(train: DataFrame, settings: ModelSettings = ModelSettings()) -> PipelineModel:
    """Fit the two-stage model on ``text, label`` rows."""
    frequency = IDF(inputCol="counts", outputCol="weighted")
    first = Pipeline(stages=[*_token_counts(settings), frequency, *_regression("counts", settings)]).fit(train)
    frequent = np.array(first.stages[2].docFreq) >= settings.min_df
    opinion = np.flatnonzero(frequent & (np.abs(first.stages[-1].coefficients.toArray()) > settings.threshold))
    if not len(opinion):
        return Pipeline(stages=[*_token_counts(settings), *_regression("counts", settings)]).fit(train)
    chosen = VectorSlicer(inputCol="counts", outputCol="opinions", indices=opinion.tolist())
    return Pipeline(stages=[*_token_counts(settings), chosen, *_regression("opinions", settings)]).fit(train)


def predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add ``predicted`` in [-1, 1] to rows with a ``text`` column."""
    scored = model.transform(texts)
    clipped = F.greatest(F.least(F.col("prediction"), F.lit(1.0)), F.lit(-1.0))
    return scored.withColumn("predicted", clipped).drop("tokens", "counts", "opinions", "features", "prediction")


def training_rows(mentions: DataFrame) -> DataFrame:
    """Scored mentions as ``post_id, text, label``."""
    return mentions.where(F.col("twit_sentiment").isNotNull()).select(
        "post_id", F.col("twit_text").alias("text"), F.col("twit_sentiment").alias("label")
    )


def holdout_split(rows: DataFrame, pct: int) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by post id: ``(train, held_out)``."""
    bucket = F.pmod(F.xxhash64("post_id"), F.lit(100))
    return rows.where(bucket >= pct), rows.where(bucket < pct)


def fit_and_report(
    mentions: DataFrame, model_path: str, settings: ModelSettings = ModelSettings()
) -> tuple[PipelineModel, DataFrame]:
    """Fit on all scored mentions, save the model to a new ``model_path``, and report the held-out error.

    The report (``mae, rows, baseline_mae``) comes from a model fitted without
    the held-out fifth of the posts; ``baseline_mae`` is the error of always
    predicting the mean training label.
    """
    rows = training_rows(mentions)
    train, held = holdout_split(rows, settings.holdout_fraction_pct)
    probe = fit_sentiment_model(train, settings)
    mean_label = train.agg(F.avg("label")).first()[0]
    scored = predict(probe, held).withColumn("_baseline", F.lit(mean_label))
    report = scored.agg(
        F.avg(F.abs(F.col("label") - F.col("predicted"))).alias("mae"),
        F.avg(F.abs(F.col("label") - F.col("_baseline"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("rows"),
    )
    model = fit_sentiment_model(rows, settings)
    model.write().save(model_path)
    return model, report


def status_predictions(model: PipelineModel, statuses: DataFrame) -> DataFrame:
    """One prediction per distinct status post id, from its greatest text."""
    texts = statuses.groupBy("post_id").agg(F.max("twitter_status").alias("text"))
    return predict(model, texts).select("post_id", "predicted")
