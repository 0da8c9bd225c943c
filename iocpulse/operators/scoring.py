"""Maliciousness scores for indicators, learned from analyst verdicts.

Features come from how a token is mentioned (volume, spread over posts,
authors and hours, lifetime, burstiness) and from its text (kind, length,
share of digits).  Labels are the current verdicts 'malicious' (1) and
'benign' (0).  Every labelled token is scored by a model fitted on the other
four of five folds (cross-fitting), so no token's own label informs its
score; unlabelled tokens are scored by a model fitted on all labels.  Folds
come from a hash of the token, so equal inputs give equal scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iocpulse.functions import indicators as I

FEATURES = [
    "is_hash", "is_link", "is_windows_path", "is_unix_path",
    "log_mentions", "log_posts", "log_authors", "log_hours", "log_span_hours",
    "mentions_per_hour", "posts_per_author", "log_length", "digit_share",
]


def token_features(mentions: DataFrame) -> DataFrame:
    """One row per mentioned token with numeric features."""
    per = mentions.groupBy("token").agg(
        F.count(F.lit(1)).alias("m"),
        F.count_distinct("line_id").alias("p"),
        F.count_distinct("user_id").alias("a"),
        F.count_distinct(F.window("ts", "1 hour").start).alias("h"),
        ((F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))) / 3600.0).alias("span"),
    )
    t = F.col("token")
    return per.select(
        "token",
        *[c.cast("double").alias(n) for c, n in zip(
            [I.is_hash(t), I.is_link(t), I.is_windows_path(t), I.is_unix_path(t)],
            ["is_hash", "is_link", "is_windows_path", "is_unix_path"])],
        F.log1p("m").alias("log_mentions"),
        F.log1p("p").alias("log_posts"),
        F.log1p("a").alias("log_authors"),
        F.log1p("h").alias("log_hours"),
        F.log1p("span").alias("log_span_hours"),
        (F.col("m") / F.col("h")).cast("double").alias("mentions_per_hour"),
        (F.col("p") / F.greatest(F.col("a"), F.lit(1))).cast("double").alias("posts_per_author"),
        F.log1p(F.length(t)).alias("log_length"),
        (F.regexp_count(t, F.lit("[0-9]")) / F.length(t)).cast("double").alias("digit_share"),
    )


def _model(seed: int) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])


def score_tokens(features: DataFrame, labels: DataFrame, folds: int = 5, seed: int = 7) -> DataFrame:
    """p_malicious per token with `folds`-fold cross-fitting for the labelled ones.

    `labels` has token and label (1.0 malicious, 0.0 benign).
    """
    fold = F.pmod(F.xxhash64(F.col("token"), F.lit(seed)), F.lit(folds)).cast("int")
    data = features.join(labels, "token", "left").withColumn("fold", fold)
    data = data.checkpoint()
    labelled = data.where(F.col("label").isNotNull())
    prob = vector_to_array(F.col("probability"))[1]
    parts = []
    for k in range(folds):
        fitted = _model(seed).fit(labelled.where(F.col("fold") != k))
        scored = fitted.transform(labelled.where(F.col("fold") == k))
        parts.append(scored.select("token", prob.alias("p_malicious"), F.lit(True).alias("labelled")))
    full = _model(seed).fit(labelled)
    rest = full.transform(data.where(F.col("label").isNull()))
    parts.append(rest.select("token", prob.alias("p_malicious"), F.lit(False).alias("labelled")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def verdict_labels(current_verdicts: DataFrame) -> DataFrame:
    v = current_verdicts.where(F.col("verdict").isin("malicious", "benign"))
    return v.select("token", F.when(F.col("verdict") == "malicious", 1.0).otherwise(0.0).alias("label"))
