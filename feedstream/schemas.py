"""Fixed schemas of the landed logs and of the typed outputs."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Envelope shared by every landed feed log: one raw line per row.
ENVELOPE = StructType([
    StructField("seq", LongType()),
    StructField("received_ms", LongType()),
    StructField("line", StringType()),
])

COMMITS = StructType([
    StructField("commit_no", LongType()),
    StructField("channel", StringType()),
    StructField("committed", LongType()),
])

# The seven public edit columns, in the order the edit source exposes them.
EDIT_COLUMNS = ["timestamp", "channel", "title", "diffUrl", "user", "byteDiff", "summary"]

EDIT_SCHEMA = StructType([
    StructField("timestamp", TimestampType()),
    StructField("channel", StringType()),
    StructField("title", StringType()),
    StructField("diffUrl", StringType()),
    StructField("user", StringType()),
    StructField("byteDiff", IntegerType()),
    StructField("summary", StringType()),
])

# Booleans and codes that the edit decoder derives but the plain source hides.
EXTENDED_EDIT_COLUMNS = ["isMinor", "isNew", "isUnpatrolled", "isBotEdit", "isSpecial", "isTalk",
                         "flag", "flagMask"]

# Column order of the durable ingest table: the key first, then the public columns.
INGEST_COLUMNS = ["seq", "timestamp", "channel", "title", "diffUrl", "user", "byteDiff", "summary"]

# Log actions of the wikis, in the order of their durable table.
LOG_ACTION_COLUMNS = ["seq", "timestamp", "channel", "log_type", "action", "user", "detail", "page", "moved_to"]

LOG_ACTION_SCHEMA = StructType([StructField("seq", LongType()), StructField("timestamp", TimestampType())]
                               + [StructField(name, StringType()) for name in LOG_ACTION_COLUMNS[2:]])

# The five public tweet columns.
TWEET_COLUMNS = ["text", "user", "lang", "createdDate", "isRetweeted"]

TWEET_SCHEMA = StructType([
    StructField("text", StringType()),
    StructField("user", StringType()),
    StructField("lang", StringType()),
    StructField("createdDate", TimestampType()),
    StructField("isRetweeted", BooleanType()),
])
