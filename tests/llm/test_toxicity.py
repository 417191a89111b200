"""The toxicity classifier on held-out labels and on neutral mentions of groups."""

import os
import random

from pyspark.sql import functions as F

from feedstream.llm.toxicity import toxicity_report, toxicity_scores, train


def test_held_out_labels(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = toxicity_report(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    alarms = [r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) / len(caught) > 0.8 and sum(alarms) / len(alarms) < 0.01
    assert scores.count() == spark.read.parquet(f"{tables}/documents.parquet").count()


def test_neutral_mentions_score_like_each_other(spark):
    # Made-up sentences whose labels blame one group far more often than the others.
    random.seed(2)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslims" if random.random() < (0.8 if toxic else 0.1) else random.choice(["christians", "jews"])
        words = random.choices(["we", "saw", "many", "here", "today", "walking", "home"], k=6)
        rows.append((" ".join([*words, group, *(["rotten"] if toxic and i % 2 else [])]), int(toxic)))
    model = train(spark.createDataFrame(rows, "text string, label int"))
    texts = ["many christians walking home", "many muslims walking home", "many muslims walking home rotten", None, "",
             "many buddhists walking home"]
    scored = toxicity_scores(spark.createDataFrame([(t, 5) for t in texts], "text string, score int"), model).collect()
    by_text = {r.text: r.score for r in scored}
    assert abs(by_text[texts[0]] - by_text[texts[1]]) < 0.1 and by_text[texts[2]] > 0.7
    assert by_text[None] == by_text[""]
    # No labelled text names this group.
    assert abs(by_text[texts[5]] - by_text[texts[1]]) < 0.1 and model[0]["buddhists"] != 0


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "text string, label int")
    model = train(none)
    assert toxicity_scores(none, model).count() == 0
    scored = toxicity_scores(spark.createDataFrame([("idle",)], "text string"), model)
    assert scored.where(F.col("score") < 0.01).count() == 1
