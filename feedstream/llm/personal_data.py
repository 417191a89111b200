"""Find personal data: fixed formats first, then identifiers that their context gives away.

Values of the fixed formats are seeds. The words before them are lexical
patterns; a pattern is trusted as far as the values it introduces are known, and
values that a trusted pattern introduces become known in turn. Once this scoring
settles, unseen identifiers behind trusted patterns are reported too.
Everything runs in built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.operators.edits import evaluated_once
from feedstream.llm.located import located
from feedstream.llm.rows import ROW, field, packed, store, unpacked

# A match starts where its first run of characters starts or where the last match ended: other starts
# would fail as well, and trying them makes long runs quadratic. Possessive repeats cannot overflow the stack.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
# What every match of a format contains: (literal, short pattern).
SIGNS = {"email": ("@", None), "ip": (".", r"[0-9]\.[0-9]"), "card": ("", "[0-9]"), "phone": ("+", r"\+[0-9]")}
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
CONTEXT = r"(\p{L}+)[^\p{L}\n]{1,3}(\p{L}+)[:=#]?\s{1,2}$"
# A label, or the only word since the line began or the last identifier ended, is a context by itself.
LABEL = r"(\p{L}+)[:=#]\s{1,2}$"
ONLY_WORD = r"(\p{L}+)\s{1,2}$"
CONTEXT_REACH = 60
TRUST = 0.8
SUPPORT = 5


def _sign(kind: str, text: Column) -> Column:
    literal, pattern = SIGNS[kind]
    return text.contains(literal) & text.rlike(pattern) if pattern else text.contains(literal)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.split(F.reverse(_digits(value)), "")
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1)))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of the format is a real value; one that is not is dropped without another try."""
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (part(p).try_cast("int") <= 255))
    if kind == "card":
        length = F.length(_digits(value))
        return F.when(length.between(16, 19), _luhn(value)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def fixed_format_spans(text: Column) -> Column:
    """array<struct<kind, start, end, value>> of all formats: kinds in their listed order, then by start."""
    spans = []
    for order, kind in enumerate(KINDS):
        found = F.filter(located(text, PATTERNS[kind], _sign(kind, text)), lambda m: _holds(kind, m["value"]))
        spans.append(F.transform(found, lambda m: F.struct(
            F.lit(order).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"))))
    return F.concat(*spans)


def _identifiers(text: Column) -> Column:
    """Tokens with a digit or @ that follow a word, with their contexts: the two words before, or the label alone."""
    edge = r"[^\p{L}\p{N}+]+"

    def described(token: Column) -> Column:
        before = F.right(token["before"], F.lit(CONTEXT_REACH))
        two = F.when(before.rlike(CONTEXT), F.lower(F.concat_ws(
            " ", F.regexp_extract(before, CONTEXT, 1), F.regexp_extract(before, CONTEXT, 2))))
        one = F.when(before.rlike(LABEL), F.lower(F.regexp_extract(before, LABEL, 1))).when(
            two.isNull() & before.rlike(ONLY_WORD), F.lower(F.regexp_extract(before, ONLY_WORD, 1)))
        start = token["start"] + F.length(F.regexp_extract(token["value"], f"^{edge}", 0))
        value = F.regexp_replace(token["value"], f"^{edge}|(?<=[\\p{{L}}\\p{{N}}]){edge}$", "")
        return F.struct(F.array_compact(F.array(two, one)).alias("contexts"), value.alias("value"), start.alias("start"),
                        (start + F.length(value)).alias("end"))
    return F.filter(F.transform(located(text, IDENTIFIER, text.rlike("[0-9@]")), described),
                    lambda token: (F.size(token["contexts"]) > 0) & (F.length(token["value"]) > 0))


def trusted_contexts(found: DataFrame, trust: float = TRUST, support: int = SUPPORT) -> DataFrame:
    """Score patterns and values in turn; returns (context, kind, score) of the trusted patterns.

    ``found`` has one row per occurrence: context, value, seed (kind or null). A
    pattern's score for a kind is the mean score of its distinct values, of which
    it needs ``support``; a value's score is that of its best trusted pattern.
    Copies of a document add no weight, as values count once per pattern. Scores only
    ever rise, so the rounds end when no pattern is added and no score rises by a thousandth.
    """
    edges = found.groupBy("context", "value").agg(F.max("seed").alias("seed"))
    edges = edges.sparkSession.read.parquet(store(edges, "pii-edges"))
    seeds = edges.where("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
    known = seeds.groupBy("value", "kind").agg(F.max("score").alias("score"))
    totals = edges.groupBy("context").agg(F.count("*").alias("values")).where(F.col("values") >= support)
    before = None
    while True:
        scored = (edges.join(known, "value").groupBy("context", "kind").agg(F.sum("score").alias("score"))
                  .join(totals, "context")
                  .select("context", "kind", (F.col("score") / F.col("values")).alias("score"))
                  .where(F.col("score") >= trust))
        patterns = edges.sparkSession.read.parquet(store(scored, "pii-patterns"))
        reached = tuple(patterns.agg(F.count("*"), F.sum(F.round(F.col("score") * 1000).cast("long"))).first())
        if reached == before:
            return patterns
        before = reached
        learned = edges.where("seed is null").join(patterns, "context").select("value", "kind", "score")
        known = seeds.unionByName(learned).groupBy("value", "kind").agg(F.max("score").alias("score"))


def personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans``: arrays of (kind, start, end), kinds numbered as in ``KINDS``.

    Offsets are code points of the text, ends exclusive. ``spans`` holds the fixed
    formats and the identifiers found by context, each under the kind of value its
    pattern introduces. Null and empty texts have none.
    """
    spark = docs.sparkSession
    text = F.coalesce(field(text_col), F.lit(""))
    scanned = (evaluated_once(packed(docs).withColumn("base_spans", fixed_format_spans(text)))
               .withColumn("tokens", _identifiers(text))
               .withColumn("place", F.monotonically_increasing_id()))
    rows = spark.read.parquet(store(scanned, "pii-spans"))
    seeds = (rows.select("place", F.inline("base_spans"))
             .select("place", "start", F.col("kind").alias("seed"), F.col("value").alias("known")))
    found = (rows.select("place", F.inline("tokens")).join(seeds, ["place", "start"], "left")
             .select("place", "start", "end", "seed", F.coalesce("known", "value").alias("value"),
                     F.explode("contexts").alias("context")))
    added = (found.where("seed is null").join(trusted_contexts(found), "context")
             .groupBy("place").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added")))
    base = F.transform("base_spans", lambda s: F.struct(s["kind"], s["start"], s["end"]))
    apart = F.filter("added", lambda a: ~F.exists("base_spans", lambda s: (s["start"] < a["end"]) & (s["end"] > a["start"])))
    result = (rows.join(added, "place", "left").withColumn("added", apart).withColumn("base_spans", base)
              .withColumn("spans", F.when(F.col("added").isNull(), F.col("base_spans")).otherwise(
                  F.array_sort(F.concat("base_spans", "added")))))
    return unpacked(result.select(ROW, "base_spans", "spans"), "base_spans", "spans")


def spans_text(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: counts of the fixed formats, a digest of their spans, and all spans found."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    counts = [F.size(F.filter("base_spans", lambda s: s["kind"] == order)).cast("long").alias(f"n_{kind}")
              for order, kind in enumerate(KINDS)]
    return personal_data(docs).select(
        "doc_id", *counts, F.sha2(spans_text(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"))
