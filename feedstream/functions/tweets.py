"""Column expressions that decode one social-stream JSON message.

Each line is parsed once into a VARIANT (``try_parse_json``); the fields are
then read with ``variant_get`` paths, all on the JVM. A line that is not JSON
yields a null variant and is classed as malformed rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level keys that mark a notice instead of a status, in the order they are tested.
NOTICE_KINDS = ["delete", "limit", "scrub_geo", "warning"]

# All kinds a landed line can take.
LINE_KINDS = ["status"] + NOTICE_KINDS + ["malformed"]

# created_at as 'Www Mmm dd HH:mm:ss +hhmm yyyy'; the weekday word is ignored.
CREATED_AT_SHAPE = r"^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# '#' then letters, digits (any script) or '_', not preceded by one of those.
HASHTAG_PATTERN = r"(?<![\p{L}\p{Nd}_])#([\p{L}\p{Nd}_]+)"

# '@' then 1 to 15 ASCII letters, digits or '_', not preceded by a letter, digit or '_'.
MENTION_PATTERN = r"(?<![\p{L}\p{Nd}_])@([A-Za-z0-9_]{1,15})"

# The next number of a JSON text, after any strings and other characters since the last one.
NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\(?s:.)[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'

LINE_END = "end of the landed line"

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse(line: Column) -> Column:
    """The line's JSON value as a VARIANT; null if the line is no JSON or holds anything after that value.

    The parser stops at the end of the first value. So the line is read as the first element of an array, and only
    counts if the mark written behind it is the second one. Both elements are always looked at, because the parse
    is shared between them only outside conditions.
    """
    both = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{LINE_END}"]')))
    whole = F.try_variant_get(both, "$[1]", "string") == LINE_END
    return F.get(F.array(F.variant_get(both, "$[0]", "variant")), whole.cast("int") - 1)


def member(doc: Column, path: str) -> Column:
    """The variant at a JSON path; SQL null when the path is absent."""
    return F.variant_get(doc, path, "variant")


def has_member(doc: Column, path: str) -> Column:
    return member(doc, path).isNotNull()


def present(doc: Column, path: str) -> Column:
    """The member exists and is not JSON null."""
    value = member(doc, path)
    return value.isNotNull() & ~F.is_variant_null(value)


def string_member(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "string")


def numbers_as_strings(line: Column) -> Column:
    """The same JSON text with every number in quotes, which keeps its digits as they were written."""
    return F.regexp_replace(line, NUMBER_PATTERN, '$1"$2"')


def written_member(doc: Column, path: str) -> Column:
    """A string or number member as written, from a document parsed after ``numbers_as_strings``; else null."""
    return F.when(F.schema_of_variant(member(doc, path)) == "STRING", string_member(doc, path))


def written_integer(doc: Column, path: str) -> Column:
    """The 64-bit value of a member written as digits only, quoted or not; else null."""
    written = written_member(doc, path)
    return F.when(written.rlike("^-?[0-9]+$") & ~written.endswith("\n"), written.try_cast("bigint"))


def line_kind(doc: Column) -> Column:
    text_type = F.schema_of_variant(member(doc, "$.text"))
    kind = F.when(F.coalesce(text_type == "STRING", F.lit(False)), F.lit("status"))
    for notice in NOTICE_KINDS:
        kind = kind.when(has_member(doc, f"$.{notice}"), F.lit(notice))
    return kind.otherwise(F.lit("malformed"))


def integer_member(doc: Column, path: str) -> Column:
    """A 64-bit integer member, null when absent or of any other JSON type."""
    value = member(doc, path)
    return F.when(F.schema_of_variant(value).isin(INTEGER_TYPES),
                  F.try_variant_get(doc, path, "bigint"))


def created_date(created_at: Column) -> Column:
    """Creation time as a UTC instant to the second; null for any other shape."""
    shaped = F.coalesce(created_at.rlike(CREATED_AT_SHAPE), F.lit(False))
    return F.when(shaped, F.try_to_timestamp(F.substring(created_at, 5, 64), F.lit(CREATED_AT_FORMAT)))


def is_retweet(doc: Column) -> Column:
    return present(doc, "$.retweeted_status")


def hashtags(text: Column) -> Column:
    """Distinct lower-case hashtags of a text, without '#'."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1), F.lower))


def mentions(text: Column) -> Column:
    """Distinct lower-case mentioned account names of a text, without '@'."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 1), F.lower))
