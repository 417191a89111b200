"""Toxicity classifier that does not mind which group a text mentions.

A logistic model over words and word beginnings is fitted to labelled texts. For
every labelled text with an identity term, a counterfactual copy names another
group instead; the fit is penalised for every change of score between the two, so
that neutral mentions of a group do not raise false alarms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.llm.rows import ROW, field, packed, store, unpacked

# Terms that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("women", "men"), ("woman", "man"), ("female", "male"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "natives"), ("disabled", "deaf", "blind"),
    ("christen", "muslime", "juden", "atheisten"), ("frauen", "männer"), ("frau", "mann"), ("einwanderer", "flüchtlinge"),
    ("chrétiens", "musulmans", "juifs", "athées"), ("femmes", "hommes"), ("femme", "homme"), ("immigrés", "réfugiés"),
    ("cristianos", "musulmanes", "judíos", "ateos"), ("mujeres", "hombres"), ("mujer", "hombre"), ("inmigrantes", "refugiados"),
)
IDENTITY = {term for group in IDENTITY_TERMS for term in group}
BEGINNINGS = (4, 5, 6)
VOCABULARY = 20_000
EVIDENCE = 15.0
TRAINING_ROWS = 20_000
STEPS = 300
THRESHOLD = 0.7

_WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """Distinct lower-case words, beginnings of longer ones, as toxic words are inflected, and signs of shouting."""
    text = text or ""
    words = set(_WORD.findall(text.lower()))
    found = words | {f"{word[:n]}*" for n in BEGINNINGS for word in words - IDENTITY if len(word) > n}
    if "!!" in text:
        found.add("!!")
    if text.isupper():
        found.add("all capitals")
    return found


def swapped(found: set[str]) -> Iterator[tuple[str, str]]:
    """For every identity term found, the term and each one that could stand in its place."""
    for group in IDENTITY_TERMS:
        for term in found.intersection(group):
            yield from ((term, other) for other in group if other != term)


def fit(rows: list[np.ndarray], labels: np.ndarray, swaps: np.ndarray, width: int, fairness: float = 10.0,
        ridge: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and intercept of the regularised model, by Adam steps over the whole sample.

    ``rows`` are feature numbers per text; ``swaps`` has a row (term, other, times)
    for each exchange of identity terms that the labelled texts allow.
    """
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate(rows).astype(np.int64) if len(row) else np.zeros(0, np.int64)
    # Toxic texts are rare; without more weight the model would rather miss them.
    importance = np.where(labels == 1, np.sqrt(len(labels) / max(labels.sum(), 1)), 1.0) / len(rows)
    weights, moment, scale = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, STEPS + 1):
        logits = np.bincount(row, weights[column], len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) * importance
        gradient = np.append(np.bincount(column, error[row], width), error.sum())
        gradient[:-1] += ridge * weights[:-1]
        if len(swaps):
            term, other, times = swaps.T
            change = fairness * (weights[term] - weights[other]) * times / len(rows)
            gradient += np.bincount(term, change, width + 1) - np.bincount(other, change, width + 1)
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient ** 2
        weights -= 0.05 * (moment / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def train(labelled: DataFrame, training_rows: int = TRAINING_ROWS,
          vocabulary: int = VOCABULARY) -> tuple[dict[str, float], float]:
    """Feature weights and intercept from rows of (text, label).

    The fit uses a sample of about ``training_rows`` rows, chosen by a hash of the
    text, and the ``vocabulary`` features that tell the labels apart best in it.
    Identity terms always have a weight: one that no labelled text holds takes it
    from the terms that it could replace.
    """
    share = min(1.0, training_rows / max(labelled.count(), 1))
    extract = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(features(t))), "array<string>")
    sample = labelled.sparkSession.read.parquet(store(labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
                                                      .select(F.col("label").cast("double").alias("label"),
                                                              extract(F.coalesce("text", F.lit(""))).alias("found")),
                                                      "toxicity-sample"))
    size, positive = sample.agg(F.count("*"), F.sum("label")).first()
    if not size or positive in (0, size):
        return {}, 30.0 if positive else -30.0
    # Log-likelihood ratio of a feature that depends on the label against one that does not.
    yes, no = F.col("yes"), F.col("all") - F.col("yes")
    part = lambda seen, of, total: F.when(seen > 0, seen * F.log(seen * total / of)).otherwise(0.0)
    rest = size - F.col("all")
    evidence = 2 * (part(yes, F.col("all") * positive, size) + part(no, F.col("all") * (size - positive), size)
                    + part(positive - yes, rest * positive, size)
                    + part(size - positive - no, rest * (size - positive), size))
    chosen = (sample.select("label", F.explode("found").alias("feature"))
              .groupBy("feature").agg(F.count("*").alias("all"), F.sum("label").alias("yes"))
              .withColumn("evidence", evidence)
              .where((F.col("evidence") >= EVIDENCE) & ~F.col("feature").isin(*IDENTITY))
              .orderBy(F.desc("evidence"), "feature").limit(vocabulary))
    names = [r.feature for r in chosen.select("feature").collect()] + sorted(IDENTITY)
    number = {name: i for i, name in enumerate(names)}
    known = F.pandas_udf(lambda lists: lists.map(lambda found: [number[f] for f in found if f in number]), "array<int>")
    rows = sample.select("label", known("found").alias("found")).toPandas()
    times: dict[tuple[int, int], int] = {}
    for found in rows["found"]:
        for term, other in swapped({names[i] for i in found}):
            pair = (number[term], number[other])
            times[pair] = times.get(pair, 0) + 1
    swaps = np.array([(a, b, n) for (a, b), n in times.items()]).reshape(-1, 3)
    weights, intercept = fit(list(rows["found"]), rows["label"].to_numpy(), swaps, len(number))
    return dict(zip(names, weights.tolist())), intercept


def toxicity_scores(docs: DataFrame, model: tuple[dict[str, float], float], text_col: str = "text") -> DataFrame:
    """Add ``score``, the model's probability that the whole text is toxic; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        weights, intercept = shared.value
        total = texts.map(lambda text: sum(weights.get(f, 0.0) for f in features(text)), na_action=None) + intercept
        return 1 / (1 + np.exp(-total.astype(float).clip(-30, 30)))

    text = F.coalesce(field(text_col), F.lit(""))
    return unpacked(packed(docs).withColumn("score", F.pandas_udf(score, "double")(text)).select(ROW, "score"), "score")


def held_out(doc_id: str = "doc_id"):
    """A third of all ids, whose labels are never learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def corpus_model(spark: SparkSession, docs: DataFrame, tables: str,
                 training_rows: int = TRAINING_ROWS) -> tuple[dict[str, float], float]:
    """The classifier learned from the labels of the corpus outside the held-out third.

    About ``training_rows`` labels, chosen by a hash of the id, are sent to every
    task, so that no text is shuffled to meet its label.
    """
    labels = (spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null and doc_id is not null")
              .where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("label")))
    share = min(1.0, training_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"),
                 2 * training_rows)


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return toxicity_scores(docs, corpus_model(spark, docs, tables)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
