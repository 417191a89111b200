"""Find secrets such as keys, tokens and passwords, and sort out look-alikes by a random forest.

Long mixed runs of characters are candidates, and so is every value assigned to a
name such as password, whatever its length and characters. Each is described by its length,
its character transitions, how much of it is made of dictionary words, the path it
comes from and the words around it. A random forest trained on labelled findings
scores every candidate. Everything runs in built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.llm.located import located
from feedstream.llm.rows import store
from feedstream.operators.edits import evaluated_once

# Names that secrets are assigned to, and the assignment up to the value or its quote.
NAME = r"(?i:api[_-]?key|passwd|password|passphrase|pwd|credentials?|secret|token|(?:access|private|secret)[_-]?key)"
ASSIGNMENT = NAME + r"[\"']?\s{0,2}(?:=>|[:=]{1,2})\s{0,2}"
# The first look behind is cheap and rules out most places.
ASSIGNED_VALUE = (rf"(?<=[:=>\s\"'])(?:(?<={ASSIGNMENT}\")[^\"\n]++|(?<={ASSIGNMENT}')[^'\n]++"
                  rf"|(?<={ASSIGNMENT})[^\s\"',;](?:[^\s\"']*[^\s\"',;])?)")
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
RUN_SIGN = r"[0-9][A-Za-z0-9+/_-]{3}|[A-Za-z0-9+/_-]{3}[0-9]"
BEFORE = r"([\p{L}_]+)[^\p{L}]{0,4}$"
CONTEXT_REACH = 40
FEATURES = ["length", "digits", "uppers", "letter_digit_turns", "case_turns", "distinct", "dictionary",
            "path_odds", "before_odds", "after_odds"]
TRAINING_ROWS = 100_000

# Openings of issued keys.
ISSUED = r"^(?:AKIA[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{24,}|xox[abprs]-[A-Za-z0-9-]{10,})$"
ASSIGNED = ASSIGNMENT + r"[\"']?$"


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               path_col: str | None = "source") -> DataFrame:
    """One row per candidate: id, start, end, value, path, lead (text before) and the words around it."""
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    text = F.coalesce(text_col, F.lit(""))
    # Few texts assign anything, and looking for assigned values takes four times as long.
    matches = F.when(text.rlike(ASSIGNMENT), located(text, f"{ASSIGNED_VALUE}|{RUN}", F.lit(True))).otherwise(
        located(text, RUN, text.rlike(RUN_SIGN)))
    found = evaluated_once(docs.select(
        F.col(id_col).alias("id"), path.alias("path"), F.col(text_col).alias("text"), matches.alias("found"))).where(F.size("found") > 0)
    # The name of an assignment may itself be long enough for a match, so the text before comes from the document.
    reach = F.least("start", F.lit(CONTEXT_REACH))
    lead = F.substring(F.col("text"), F.col("start") - reach + 1, reach)
    follow = F.substring(F.col("text"), F.col("end") + 1, F.lit(CONTEXT_REACH))
    return (found.select("id", "path", "text", F.inline("found")).withColumn("lead", lead)
            .where(F.col("value").rlike("[0-9]") | F.col("lead").rlike(ASSIGNED))
            .select("id", "path", "start", "end", "value", "lead",
                    F.lower(F.regexp_extract("lead", BEFORE, 1)).alias("word_before"),
                    F.lower(F.regexp_extract(follow, r"^[^\p{L}]{0,4}([\p{L}_]+)", 1)).alias("word_after")))


def format_labels(found: DataFrame) -> DataFrame:
    """Label findings whose format or assignment settles them: 1 for secrets, 0 for plain numbers and words.

    Assigned values without a digit, and code that looks a value up, may be anything and are left to the forest.
    """
    plain = F.col("value").rlike(r"^[0-9]+$|^[a-z]+(?:[_/-][a-z]+)*[0-9]{0,2}$")
    assigned = F.col("lead").rlike(ASSIGNED)
    literal = F.col("value").rlike("[0-9]") & ~F.col("value").rlike(r"[(\[{<$]")
    secret = F.col("value").rlike(ISSUED) | assigned & literal
    return found.withColumn("label", F.when(secret, 1.0).when(plain & ~assigned, 0.0))


def _dictionary(docs: DataFrame, text_col: str, found: DataFrame) -> DataFrame:
    """Letter runs of the candidates that are words of at least three documents' lines elsewhere in the corpus."""
    runs = found.select(F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"\p{L}{4,}"), F.lit(0))).alias("word"))
    words = docs.select(F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word"))
    return (words.join(runs.distinct(), "word", "left_semi")
            .groupBy("word").count().where("count >= 3").select("word"))


def _odds(labelled: DataFrame, column: str) -> DataFrame:
    """Smoothed log odds of a secret for each value of a context column, from labelled findings."""
    return (labelled.groupBy(column).agg(F.sum("label").alias("yes"), F.count("label").alias("all"))
            .select(column, F.log((F.col("yes") + 1) / (F.col("all") - F.col("yes") + 1)).alias(f"{column}_odds")))


def _turns(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)) / F.length(value)


def described(found: DataFrame, dictionary: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add the forest's features to findings that have a ``finding`` number."""
    value = F.col("value")
    runs = found.select("finding", F.explode(F.regexp_extract_all(
        F.lower("value"), F.lit(r"\p{L}{4,}"), F.lit(0))).alias("word"))
    covered = (runs.join(dictionary, "word").groupBy("finding")
               .agg(F.sum(F.length("word")).alias("covered")))
    features = (found.join(covered, "finding", "left")
                .withColumn("length", F.length(value).cast("double"))
                .withColumn("digits", _turns(value, "[0-9]"))
                .withColumn("uppers", _turns(value, "[A-Z]"))
                .withColumn("letter_digit_turns", _turns(value, "(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"))
                .withColumn("case_turns", _turns(value, "(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"))
                .withColumn("distinct", F.size(F.array_distinct(F.split(value, ""))) / F.length(value))
                .withColumn("dictionary", F.coalesce("covered", F.lit(0)) / F.length(value)))
    for column, name in (("path", "path_odds"), ("word_before", "before_odds"), ("word_after", "after_odds")):
        odds = _odds(labelled, column).withColumnRenamed(f"{column}_odds", name)
        features = features.join(odds, column, "left").fillna(0.0, [name])
    return features


def secret_findings(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id",
                    text_col: str = "text", path_col: str | None = "source",
                    training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per candidate: id, start, end, value, ``score`` (0 to 1) and ``secret`` (score of at least 0.5).

    ``labelled`` holds findings as ``candidates`` returns them, with a ``label`` of 0
    or 1; without it, findings that their format settles are the labels. The forest
    is fitted on at most about ``training_rows`` of them and scores every candidate.
    If all labels agree there is nothing to separate, and their mean is the score
    (0 without labels). Null and empty texts have no candidates.
    """
    spark = docs.sparkSession
    found = spark.read.parquet(store(
        format_labels(candidates(docs, id_col, text_col, path_col))
        .withColumn("finding", F.monotonically_increasing_id()), "secret-candidates"))
    given = labelled.withColumn("finding", -1 - F.monotonically_increasing_id()) if labelled is not None else found
    given = given.where("label is not null")
    dictionary = spark.read.parquet(store(_dictionary(docs, text_col, found), "secret-dictionary"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    counts = given.agg(F.count("label").alias("all"), F.avg("label").alias("mean")).first()
    if counts["mean"] in (None, 0.0, 1.0):
        scored = found.withColumn("score", F.lit(counts["mean"] or 0.0))
    else:
        keep = F.pmod(F.xxhash64("value", "word_before", "word_after"), F.lit(1_000_000))
        sample = given.where(keep < min(1.0, training_rows / counts["all"]) * 1_000_000)
        forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7, featuresCol="features", labelCol="label")
        model = forest.fit(assembler.transform(described(sample, dictionary, given)).select("features", "label"))
        scored = (model.transform(assembler.transform(described(found, dictionary, given)))
                  .withColumn("score", vector_to_array("probability")[1]))
    return scored.select(F.col("id").alias(id_col), "start", "end", "value", "score",
                         (F.col("score") >= 0.5).alias("secret"))


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    return secret_findings(spark.read.parquet(f"{tables}/documents.parquet"))
