"""Learned scores over the feeds, trained and applied with Spark ML.

Features are computed with grouped aggregates and built-in string functions;
the models (logistic regression, multinomial naive Bayes) train as
distributed Spark ML jobs, so neither training data nor scoring passes
through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.plans.inputs import channel_edits, folded_statuses
from feedstream.session import work_root

BOT_FEATURES = ["log_edits", "channels", "page_ratio", "minor_share", "bot_summary_share",
                "empty_summary_share", "name_has_bot", "mean_abs_diff", "log_edits_per_hour", "ends_with_bot"]

# Fraction of the edit time span, counted from its end, whose newcomers are held out.
HOLDOUT_FRACTION = 0.2


def editor_features(edits: DataFrame) -> DataFrame:
    """One row per editor: activity shape and naming features, the bot flag label, first edit time."""
    summary = F.coalesce(F.col("summary"), F.lit(""))
    per_user = (edits.groupBy("user")
                .agg(F.count(F.lit(1)).alias("edits"),
                     F.countDistinct("channel").alias("channels"),
                     F.countDistinct("channel", "title").alias("pages"),
                     F.avg(F.col("isMinor").cast("double")).alias("minor_share"),
                     F.avg(F.lower(summary).startswith("bot").cast("double")).alias("bot_summary_share"),
                     F.avg((F.length(summary) == 0).cast("double")).alias("empty_summary_share"),
                     F.avg(F.abs(F.col("byteDiff").cast("double"))).alias("mean_abs_diff"),
                     F.min("timestamp").alias("first_edit"), F.max("timestamp").alias("last_edit"),
                     F.max(F.col("isBotEdit").cast("int")).alias("label")))
    hours = (F.unix_seconds("last_edit") - F.unix_seconds("first_edit")) / 3600.0 + 1.0
    name = F.lower("user")
    return (per_user
            .withColumn("log_edits", F.log1p("edits"))
            .withColumn("page_ratio", F.col("pages") / F.col("edits"))
            .withColumn("name_has_bot", name.contains("bot").cast("double"))
            .withColumn("ends_with_bot", name.endswith("bot").cast("double"))
            .withColumn("log_edits_per_hour", F.log1p(F.col("edits") / hours))
            .withColumn("channels", F.col("channels").cast("double"))
            .withColumn("flagged", F.col("label") == 1)
            .withColumn("label", F.col("label").cast("double")))


def holdout_cutoff(features: DataFrame, fraction: float = HOLDOUT_FRACTION):
    """Time after which an editor's first edit makes them a held-out editor."""
    span = features.agg(F.min("first_edit").alias("lo"), F.max("last_edit").alias("hi")).first()
    lo, hi = span["lo"], span["hi"]
    return lo + (hi - lo) * (1.0 - fraction)


def bot_scores(edits: DataFrame) -> DataFrame:
    """Score every editor's likelihood of being a bot from how they edit and how they are named.

    Editors whose first edit falls in the last fifth of the time span are held
    out: the model never sees their labels. ``held_out`` marks them.
    """
    work_root(edits.sparkSession)
    features = editor_features(edits).checkpoint()
    cutoff = holdout_cutoff(features)
    features = features.withColumn("held_out", F.col("first_edit") >= F.lit(cutoff))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=BOT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01, tol=1e-5),
    ])
    model = pipeline.fit(features.where(~F.col("held_out")))
    scored = model.transform(features)
    return scored.select("user", "flagged", vector_to_array("probability")[1].alias("bot_score"), "held_out")


def bot_editor_classifier(spark: SparkSession, tables: str) -> DataFrame:
    return bot_scores(channel_edits(spark, tables, extended=True)).select("user", "flagged", "bot_score")


# Language identification of statuses --------------------------------------------------------------

UNKNOWN_LANGS = ["und"]
LINK_OR_HANDLE = r"https?://\S+|[@#][\p{L}\p{Nd}_]+|RT\s"


def _lang_pipeline(num_features: int = 1 << 16) -> Pipeline:
    return Pipeline(stages=[
        NGram(n=2, inputCol="chars", outputCol="bigrams"),
        NGram(n=3, inputCol="chars", outputCol="trigrams"),
        HashingTF(inputCol="bigrams", outputCol="f2", numFeatures=num_features),
        HashingTF(inputCol="trigrams", outputCol="f3", numFeatures=num_features),
        VectorAssembler(inputCols=["f2", "f3"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1, modelType="multinomial"),
    ])


def with_chars(tweets: DataFrame) -> DataFrame:
    """Characters of the text without links, mentions and hashtags, padded with spaces."""
    cleaned = F.lower(F.regexp_replace(F.coalesce("text", F.lit("")), LINK_OR_HANDLE, " "))
    return tweets.withColumn("chars", F.split(F.concat(F.lit(" "), cleaned, F.lit(" ")), ""))


def is_labelled(lang_col: str = "lang"):
    return F.col(lang_col).isNotNull() & ~F.col(lang_col).isin(UNKNOWN_LANGS)


def train_language_model(labelled: DataFrame):
    """Fit the label index and the character n-gram naive Bayes model on labelled statuses."""
    indexer = StringIndexer(inputCol="lang", outputCol="label").fit(labelled)
    model = _lang_pipeline().fit(with_chars(indexer.transform(labelled)))
    return indexer.labels, model


def predict_languages(trained, tweets: DataFrame) -> DataFrame:
    labels, model = trained
    to_lang = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=labels)
    scored = to_lang.transform(model.transform(with_chars(tweets)))
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def tweet_lang_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of statuses whose lang is missing, null or 'und'.

    Trains on every status that carries a language code; returns seq, text,
    the given lang, the predicted language and the model's confidence.
    """
    work_root(spark)
    tweets = folded_statuses(spark, tables).select("seq", "text", "lang").checkpoint()
    model = train_language_model(tweets.where(is_labelled()))
    unknown = tweets.where(~is_labelled())
    return predict_languages(model, unknown).select("seq", "text", "lang", "predicted_lang", "confidence")
