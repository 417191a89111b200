"""Reference SQL (DuckDB dialect) stating what the batch reports return.

Each constant answers one report over views named after the landed tables
(``irc_log``, ``tweet_log``, ``commits``). The tests run them in DuckDB and
compare with the Spark jobs. The edit grammar is restated with explicit
character classes so that DuckDB's regular expressions (RE2) match exactly
what Java's ``.``, ``\\s`` and ``\\d`` match in Spark.
"""

# '.' in Java: any character but \n, \r, U+0085, U+2028, U+2029; '\s': space, \t, \n, \x0B, \f, \r.
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_SPACE = r"[\t\n\x0B\f\r ]"
_EDIT_RE = (r"\[\[(D*)\]\]S(D*)S(D*)S\*S(D*)S\*S\(\+?(D[0-9]*)\)S(D*)"
            .replace("D", _DOT).replace("S", _SPACE))

EDIT_CTES = r"""
log AS (SELECT DISTINCT seq, received_ms, line FROM irc_log),
msgs AS (
  SELECT seq, received_ms,
    regexp_extract(line, '^(?::[^ ]* )?(?i:PRIVMSG) ([^ ]+) :', 1) AS channel,
    regexp_extract(line, '^(?::[^ ]* )?(?i:PRIVMSG) [^ ]+ :((?s:.*))', 1) AS message
  FROM log WHERE regexp_matches(line, '^(?::[^ ]* )?(?i:PRIVMSG) [^ ]+ :')),
plain AS (
  SELECT *, regexp_replace(message, '\x03(?:[0-9]{1,2}(?:,[0-9]{1,2})?)?|[\x02\x0f\x16\x1d\x1f]', '', 'g')
    AS message_plain FROM msgs),
parsed AS (
  SELECT *, regexp_matches(message_plain, '@EDIT@') AS matched,
    regexp_extract(message_plain, '@EDIT@', ['title', 'flags', 'diffUrl', 'usr', 'size_token', 'summary']) AS g
  FROM plain),
fields AS (
  SELECT seq, received_ms, channel, message, matched,
    g.title AS title, g.flags AS flags, g.diffUrl AS diffUrl, g.usr AS "user", g.size_token AS size_token,
    g.summary AS summary,
    CASE WHEN regexp_full_match(g.size_token, '[+-]?[0-9]+') THEN TRY_CAST(g.size_token AS INTEGER) END
      AS byteDiff
  FROM parsed),
judged AS (
  SELECT *, CASE WHEN channel IS NULL OR message IS NULL THEN 'null_field'
    WHEN NOT matched THEN 'no_match' WHEN byteDiff IS NULL THEN 'bad_byte_diff' END AS reason
  FROM fields),
edits AS (
  SELECT seq, received_ms, make_timestamp(received_ms * 1000) AS ts, channel, title, flags, diffUrl, "user",
    byteDiff, summary,
    contains(flags, 'M') AS isMinor, contains(flags, 'N') AS isNew, contains(flags, '!') AS isUnpatrolled,
    contains(flags, 'B') AS isBotEdit, starts_with(title, 'Special:') AS isSpecial,
    starts_with(title, 'Talk:') AS isTalk
  FROM judged WHERE reason IS NULL),
coded AS (
  SELECT *,
    CASE WHEN isTalk THEN 32 WHEN isSpecial THEN 16 WHEN isBotEdit THEN 8 WHEN isUnpatrolled THEN 4
      WHEN isNew THEN 2 WHEN isMinor THEN 1 ELSE 0 END AS flag,
    (isMinor::INT) + 2 * (isNew::INT) + 4 * (isUnpatrolled::INT) + 8 * (isBotEdit::INT)
      + 16 * (isSpecial::INT) + 32 * (isTalk::INT) AS flagMask
  FROM edits),
ce AS (
  SELECT *, lower(channel) AS lc, CAST(ts AS DATE) AS day, date_trunc('hour', ts) AS hour FROM coded)
""".replace("@EDIT@", _EDIT_RE)


def _with(body: str) -> str:
    return "WITH " + EDIT_CTES.strip() + "\n" + body.strip()


IRC_MESSAGE_FILTER_SQL = _with("SELECT seq, received_ms, channel, message FROM msgs")

CHANNEL_FILTER_SQL = _with(
    "SELECT seq, received_ms, channel, message FROM msgs WHERE lower(channel) = '#en.wikipedia'")

IRC_STRIP_FORMATTING_SQL = _with("SELECT seq, channel, message_plain FROM plain")

EDIT_PARSE_SQL = _with(
    'SELECT seq, channel, title, flags, diffUrl, "user", size_token, summary FROM fields WHERE matched')

EDIT_BYTE_DIFF_SQL = _with(
    "SELECT seq, size_token, byteDiff, byteDiff IS NOT NULL AS valid FROM fields WHERE matched")

EDIT_VALIDATE_SQL = _with("SELECT seq, channel, reason, message FROM judged WHERE reason IS NOT NULL")

EDIT_FLAGS_SQL = _with("SELECT seq, flags, isMinor, isNew, isUnpatrolled, isBotEdit FROM coded")

EDIT_NAMESPACE_SQL = _with("SELECT seq, title, isSpecial, isTalk FROM coded")

EDIT_FLAG_CODE_SQL = _with("SELECT seq, flag, flagMask FROM coded")

ARRIVAL_TIMESTAMP_SQL = "SELECT DISTINCT seq, make_timestamp(received_ms * 1000) AS timestamp FROM irc_log"

ALL_CHANNEL_EDIT_INGEST_SQL = _with(
    'SELECT seq, ts AS timestamp, channel, title, diffUrl, "user", byteDiff, summary FROM coded')

EXTENDED_EDIT_INGEST_SQL = _with(
    'SELECT seq, ts AS timestamp, channel, title, diffUrl, "user", byteDiff, summary, isMinor, isNew, '
    "isUnpatrolled, isBotEdit, isSpecial, isTalk, flag, flagMask FROM coded")

EN_EDIT_STREAM_TABLE_SQL = _with(
    'SELECT ts AS timestamp, channel, title, diffUrl, "user", byteDiff, summary FROM coded '
    "WHERE lower(channel) = '#en.wikipedia'")

TABLE_COUNT_SQL = _with("SELECT count(*) AS rows FROM coded WHERE lower(channel) = '#en.wikipedia'")

INGEST_COUNTER_SQL = _with("SELECT 'edits' AS name, count(*) AS accepted FROM coded")

ASSIGN_OFFSETS_SQL = _with("SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS event_offset FROM coded")

ROUND_ROBIN_PARTITION_SQL = _with("""
SELECT seq, event_offset, CAST(event_offset % 5 AS INTEGER) AS partition
FROM (SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS event_offset FROM coded)""")

NUMBERED_EDIT_STREAM_SQL = _with("""
SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS event_offset, ts AS timestamp, channel, title, diffUrl,
  "user", byteDiff, summary
FROM coded WHERE lower(channel) = '#en.wikipedia'""")

LANDED_LOG_DEDUP_SQL = "SELECT DISTINCT seq, received_ms, line FROM irc_log"

LATE_ARRIVALS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT seq, received_ms FROM irc_log),
m AS (SELECT seq, received_ms,
  max(received_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ms FROM d)
SELECT seq, received_ms, prior_max_ms, prior_max_ms - received_ms AS lateness_ms
FROM m WHERE received_ms < prior_max_ms"""

FEED_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT seq, received_ms FROM irc_log),
l AS (SELECT received_ms, lag(received_ms) OVER (ORDER BY received_ms, seq) AS prev FROM d)
SELECT make_timestamp(prev * 1000) AS gap_start, make_timestamp(received_ms * 1000) AS gap_end,
  received_ms - prev AS gap_ms
FROM l WHERE received_ms - prev > 300000"""

COMMIT_ORDER_AUDIT_SQL = """
WITH a AS (SELECT commit_no, channel, committed,
  coalesce(max(committed) OVER (PARTITION BY channel ORDER BY commit_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS high_water FROM commits)
SELECT commit_no, channel, committed, high_water, committed < high_water AS out_of_order FROM a"""

TRIM_COMMITTED_SQL = _with("""
, marks AS (SELECT lower(channel) AS lc, max(committed) AS mark FROM commits GROUP BY 1)
SELECT seq, channel, ts AS timestamp FROM ce LEFT JOIN marks USING (lc) WHERE seq > coalesce(mark, -1)""")

CHANNEL_BACKLOG_SIZE_SQL = _with("""
, marks AS (SELECT lower(channel) AS lc, max(committed) AS mark FROM commits GROUP BY 1)
SELECT lc AS channel, max(coalesce(mark, -1)) AS mark,
  count(*) FILTER (WHERE seq > coalesce(mark, -1)) AS pending,
  min(ts) FILTER (WHERE seq > coalesce(mark, -1)) AS oldest_pending, count(*) AS total
FROM ce LEFT JOIN marks USING (lc) GROUP BY lc""")

EDIT_REJECT_RATE_PER_CHANNEL_HOUR_SQL = _with("""
SELECT lower(channel) AS channel, date_trunc('hour', make_timestamp(received_ms * 1000)) AS hour,
  count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS edits,
  count(*) FILTER (WHERE reason = 'no_match') AS no_match,
  count(*) FILTER (WHERE reason = 'bad_byte_diff') AS bad_byte_diff,
  count(*) FILTER (WHERE reason = 'null_field') AS null_field,
  (count(*) - count(*) FILTER (WHERE reason IS NULL)) / count(*) AS reject_share
FROM judged GROUP BY 1, 2""")

EDITS_PER_CHANNEL_MINUTE_SQL = _with("""
SELECT lc AS channel, date_trunc('minute', ts) AS minute, count(*) AS edits, count(DISTINCT "user") AS editors
FROM ce GROUP BY 1, 2""")

EDIT_VOLUME_PER_CHANNEL_HOUR_SQL = _with("""
SELECT lc AS channel, hour, count(*) AS edits,
  coalesce(sum(byteDiff) FILTER (WHERE byteDiff > 0), 0)::BIGINT AS bytes_added,
  coalesce(sum(-byteDiff) FILTER (WHERE byteDiff < 0), 0)::BIGINT AS bytes_removed,
  sum(byteDiff)::BIGINT AS net_bytes, count(*) FILTER (WHERE byteDiff = 0) AS zero_edits
FROM ce GROUP BY 1, 2""")

TOP_TITLES_PER_CHANNEL_DAY_SQL = _with("""
, c AS (SELECT lc AS channel, day, title, count(*) AS edits, count(DISTINCT "user") AS editors
  FROM ce GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY channel, day ORDER BY edits DESC, title ASC) AS rank FROM c)
SELECT channel, day, CAST(rank AS INTEGER) AS rank, title, edits, editors FROM r WHERE rank <= 10""")

TOP_EDITORS_PER_CHANNEL_DAY_SQL = _with("""
, c AS (SELECT lc AS channel, day, "user", count(*) AS edits, sum(byteDiff)::BIGINT AS net_bytes,
  count(DISTINCT title) AS pages FROM ce GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY channel, day ORDER BY edits DESC, "user" ASC) AS rank FROM c)
SELECT channel, day, CAST(rank AS INTEGER) AS rank, "user", edits, net_bytes, pages FROM r WHERE rank <= 10""")

BOT_SHARE_PER_CHANNEL_HOUR_SQL = _with("""
SELECT lc AS channel, hour, count(*) AS edits, count(*) FILTER (WHERE isBotEdit) AS bot_edits,
  count(*) FILTER (WHERE isBotEdit) / count(*) AS bot_share
FROM ce GROUP BY 1, 2""")

FLAG_MASK_DISTRIBUTION_SQL = _with("""
, c AS (SELECT lc AS channel, flagMask, max(flag) AS flag, count(*) AS edits FROM ce GROUP BY 1, 2)
SELECT channel, flagMask, flag, edits, edits / sum(edits) OVER (PARTITION BY channel) AS share FROM c""")

NEW_PAGE_FEED_SQL = _with("""
SELECT seq, ts AS timestamp, lc AS channel, title, "user", byteDiff, isBotEdit, isUnpatrolled
FROM ce WHERE isNew""")

NAMESPACE_BREAKDOWN_SQL = _with("""
SELECT lc AS channel, regexp_extract(title, '^([^:]+):', 1) AS namespace, count(*) AS edits,
  count(DISTINCT title) AS pages, count(DISTINCT "user") AS editors
FROM ce GROUP BY 1, 2""")

ANONYMOUS_EDIT_SHARE_SQL = _with("""
, a AS (SELECT *, (regexp_full_match("user",
    '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
  OR (regexp_full_match("user", '[0-9A-Fa-f:]+') AND length("user") - length(replace("user", ':', '')) >= 2))
  AS anon FROM ce)
SELECT lc AS channel, day, count(*) AS edits, count(*) FILTER (WHERE anon) AS anonymous_edits,
  count(*) FILTER (WHERE anon) / count(*) AS anonymous_share,
  count(DISTINCT "user") FILTER (WHERE anon) AS anonymous_users
FROM a GROUP BY 1, 2""")

DISTINCT_EDITORS_PER_CHANNEL_DAY_SQL = _with("""
SELECT lc AS channel, day, count(DISTINCT "user") AS editors, count(*) AS edits FROM ce GROUP BY 1, 2""")

CHANNEL_DAILY_RANKING_SQL = _with("""
, c AS (SELECT day, lc AS channel, count(*) AS edits FROM ce GROUP BY 1, 2)
SELECT day, channel, edits, CAST(dense_rank() OVER (PARTITION BY day ORDER BY edits DESC) AS INTEGER) AS rank,
  edits / sum(edits) OVER (PARTITION BY day) AS share FROM c""")

NEW_EDITORS_PER_CHANNEL_DAY_SQL = _with("""
, f AS (SELECT lc, "user", min(day) AS first_day FROM ce GROUP BY 1, 2)
SELECT lc AS channel, day, count(DISTINCT "user") AS editors,
  count(DISTINCT "user") FILTER (WHERE day = first_day) AS new_editors,
  count(DISTINCT "user") - count(DISTINCT "user") FILTER (WHERE day = first_day) AS returning_editors,
  count(*) FILTER (WHERE day = first_day) AS new_editor_edits
FROM ce JOIN f USING (lc, "user") GROUP BY 1, 2""")

CROSS_WIKI_EDITORS_SQL = _with("""
SELECT "user", count(DISTINCT lc) AS channels, count(*) AS edits, count(*) FILTER (WHERE isBotEdit) AS bot_edits,
  min(ts) AS first_seen, max(ts) AS last_seen
FROM ce GROUP BY 1 HAVING count(DISTINCT lc) >= 3""")

PAGE_EDIT_BURSTS_SQL = _with("""
, w AS (SELECT *, date_trunc('hour', ts) + INTERVAL 10 MINUTE * floor(minute(ts) / 10) AS window_start FROM ce)
SELECT lc AS channel, title, window_start, count(*) AS edits, count(DISTINCT "user") AS editors,
  sum(byteDiff)::BIGINT AS net_bytes
FROM w GROUP BY 1, 2, 3 HAVING count(*) >= 5 AND count(DISTINCT "user") >= 2""")

EDITOR_SESSIONS_SQL = _with("""
, o AS (SELECT *, lag(ts) OVER (PARTITION BY lc, "user" ORDER BY ts, seq) AS prev FROM ce),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
  OVER (PARTITION BY lc, "user" ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT lc AS channel, "user", min(ts) AS session_start, max(ts) AS session_end, count(*) AS edits,
  sum(byteDiff)::BIGINT AS net_bytes, count(DISTINCT title) AS pages
FROM s GROUP BY lc, "user", sid""")

EDITOR_SESSIONS_CROSS_CHANNEL_SQL = _with("""
, o AS (SELECT *, lag(ts) OVER (PARTITION BY "user" ORDER BY ts, seq) AS prev FROM ce),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
  OVER (PARTITION BY "user" ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT "user", min(ts) AS session_start, max(ts) AS session_end, count(*) AS edits,
  count(DISTINCT lc) AS channels, count(DISTINCT (lc, title)) AS pages, sum(byteDiff)::BIGINT AS net_bytes
FROM s GROUP BY "user", sid""")

NEW_PAGE_FOLLOWUP_EDITS_SQL = _with("""
, c AS (SELECT seq, lc, title, ts, "user" FROM ce WHERE isNew)
SELECT c.seq, c.lc AS channel, c.title, c.ts AS created, c."user" AS creator,
  count(f.seq) AS followups,
  count(DISTINCT f."user") FILTER (WHERE f."user" <> c."user") AS other_editors
FROM c LEFT JOIN ce f ON f.lc = c.lc AND f.title = c.title AND f.seq > c.seq
  AND f.ts <= c.ts + INTERVAL 60 MINUTE
GROUP BY c.seq, c.lc, c.title, c.ts, c."user"
""")

EDIT_RATE_ANOMALIES_SQL = _with("""
, h AS (SELECT lc, hour, count(*) AS edits FROM ce GROUP BY 1, 2),
span AS (SELECT lc, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY 1),
grid AS (SELECT lc, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span),
f AS (SELECT g.lc, g.hour, coalesce(h.edits, 0) AS edits FROM grid g LEFT JOIN h USING (lc, hour)),
s AS (SELECT *, count(*) OVER w AS n, avg(edits) OVER w AS baseline_mean, stddev_pop(edits) OVER w AS baseline_std
  FROM f WINDOW w AS (PARTITION BY lc ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT lc AS channel, hour, edits, baseline_mean, baseline_std, (edits - baseline_mean) / baseline_std AS z
FROM s WHERE n = 24 AND baseline_std > 0 AND (edits - baseline_mean) / baseline_std > 3""")

PAGE_LATEST_STATE_UPSERT_SQL = _with("""
SELECT lc AS channel, title, max(seq) AS last_seq, arg_max(ts, seq) AS last_timestamp,
  arg_max("user", seq) AS last_user, arg_max(byteDiff, seq) AS last_byteDiff, arg_max(summary, seq) AS last_summary,
  count(*) AS edits, sum(byteDiff)::BIGINT AS net_bytes, min(ts) AS first_seen
FROM ce GROUP BY 1, 2""")

EDITOR_ACTIVITY_UPSERT_SQL = _with("""
SELECT "user", min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS edits,
  count(*) FILTER (WHERE isBotEdit) AS bot_edits, sum(byteDiff)::BIGINT AS net_bytes, count(DISTINCT lc) AS channels
FROM ce GROUP BY 1""")

LATE_EDIT_WATERMARK_DROPS_SQL = _with("""
, p AS (SELECT seq, max(received_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  AS prior_max_ms FROM ce)
SELECT lc AS channel, hour, count(*) AS edits,
  count(*) FILTER (WHERE ce.received_ms < p.prior_max_ms - 600000) AS dropped,
  count(*) FILTER (WHERE ce.received_ms < p.prior_max_ms - 600000) / count(*) AS dropped_share
FROM ce JOIN p USING (seq) GROUP BY 1, 2""")

TWEET_CTES = r"""
tl AS (SELECT DISTINCT seq, received_ms, line FROM tweet_log),
tj AS (SELECT seq, received_ms, CASE WHEN json_valid(line) THEN line END AS j FROM tl),
tk AS (
  SELECT seq, received_ms, j,
    CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
      WHEN json_type(j, '$.text') = 'VARCHAR' THEN 'status'
      WHEN json_exists(j, '$.delete') THEN 'delete' WHEN json_exists(j, '$.limit') THEN 'limit'
      WHEN json_exists(j, '$.scrub_geo') THEN 'scrub_geo' WHEN json_exists(j, '$.warning') THEN 'warning'
      ELSE 'malformed' END AS kind
  FROM tj),
st AS (
  SELECT seq, received_ms,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.id' AS BIGINT) END AS status_id,
    j ->> '$.text' AS text, j ->> '$.user.screen_name' AS "user", j ->> '$.lang' AS lang,
    CASE WHEN regexp_full_match(j ->> '$.created_at',
        '[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
      THEN timezone('UTC', try_strptime(substr(j ->> '$.created_at', 5), '%b %d %H:%M:%S %z %Y')) END
      AS createdDate,
    coalesce(json_type(j, '$.retweeted_status') <> 'NULL', false) AS isRetweeted,
    CASE WHEN json_type(j, '$.retweeted_status.id') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(j ->> '$.retweeted_status.id' AS BIGINT) END AS original_id,
    j ->> '$.retweeted_status.user.screen_name' AS original_user
  FROM tk WHERE kind = 'status'),
folded AS (
  SELECT * FROM st QUALIFY row_number() OVER (
    PARTITION BY status_id, CASE WHEN status_id IS NULL THEN seq END ORDER BY seq) = 1)
"""


def _tweets(body: str) -> str:
    return "WITH " + TWEET_CTES.strip() + "\n" + body.strip()


TWEET_STATUS_FILTER_SQL = _tweets("SELECT seq, kind FROM tk")

TWEET_PROJECTION_SQL = _tweets('SELECT seq, text, "user", lang, createdDate, isRetweeted FROM st')

TWEET_LANG_FILTER_SQL = _tweets(
    'SELECT seq, text, "user", lang, createdDate, isRetweeted FROM st WHERE lang = \'en\'')

TWEET_INGEST_SQL = _tweets('SELECT seq, status_id, text, "user", lang, createdDate, isRetweeted FROM st')

TWEET_CONSOLE_STREAM_SQL = _tweets('SELECT text, "user", lang, createdDate, isRetweeted FROM st')

NUMBERED_TWEET_STREAM_SQL = _tweets("""
SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS event_offset, text, "user", lang, createdDate, isRetweeted
FROM st""")

TWEETS_PER_LANG_MINUTE_SQL = _tweets("""
SELECT lang, date_trunc('minute', createdDate) AS minute, count(*) AS tweets,
  count(*) FILTER (WHERE isRetweeted) AS retweets
FROM folded WHERE createdDate IS NOT NULL GROUP BY 1, 2""")

RETWEET_SHARE_PER_LANG_HOUR_SQL = _tweets("""
SELECT lang, date_trunc('hour', createdDate) AS hour, count(*) AS tweets,
  count(*) FILTER (WHERE isRetweeted) AS retweets, count(*) FILTER (WHERE isRetweeted) / count(*) AS retweet_share
FROM folded WHERE createdDate IS NOT NULL GROUP BY 1, 2""")

TOP_TWEETERS_PER_DAY_SQL = _tweets("""
, c AS (SELECT CAST(createdDate AS DATE) AS day, lower("user") AS "user", count(*) AS tweets,
  count(*) FILTER (WHERE isRetweeted) AS retweets
  FROM folded WHERE createdDate IS NOT NULL AND "user" IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY tweets DESC, "user" ASC) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, "user", tweets, retweets FROM r WHERE rank <= 10""")

STATUS_REDELIVERY_REPORT_SQL = _tweets("""
SELECT status_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS deliveries, arg_min("user", seq) AS "user"
FROM st WHERE status_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2""")

TWEETS_AFTER_DELETIONS_SQL = _tweets("""
, deleted AS (SELECT DISTINCT TRY_CAST(j ->> '$.delete.status.id' AS BIGINT) AS id FROM tk
  WHERE kind = 'delete' AND json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT'))
SELECT status_id, seq, text, "user", lang, createdDate, isRetweeted FROM folded
WHERE status_id IS NULL OR status_id NOT IN (SELECT id FROM deleted WHERE id IS NOT NULL)""")

STREAM_NOTICE_SUMMARY_SQL = _tweets("""
SELECT date_trunc('hour', make_timestamp(received_ms * 1000)) AS hour,
  count(*) FILTER (WHERE kind = 'status') AS statuses, count(*) FILTER (WHERE kind = 'delete') AS deletes,
  count(*) FILTER (WHERE kind = 'limit') AS limits, count(*) FILTER (WHERE kind = 'scrub_geo') AS scrub_geos,
  count(*) FILTER (WHERE kind = 'warning') AS warnings, count(*) FILTER (WHERE kind = 'malformed') AS malformed,
  max(CASE WHEN kind = 'limit' AND json_type(j, '$.limit.track') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(j ->> '$.limit.track' AS BIGINT) END) AS max_track
FROM tk GROUP BY 1""")

TWEET_DELIVERY_LAG_PER_HOUR_SQL = _tweets("""
, l AS (SELECT *, received_ms - epoch_ms(createdDate) AS lag_ms,
  date_trunc('hour', make_timestamp(received_ms * 1000)) AS hour FROM st WHERE createdDate IS NOT NULL)
SELECT hour, count(*) AS statuses, avg(lag_ms) AS mean_lag_ms, max(lag_ms) AS max_lag_ms,
  count(*) FILTER (WHERE lag_ms > 300000) AS late_statuses
FROM l GROUP BY 1""")

TOP_RETWEETED_ORIGINALS_PER_DAY_SQL = _tweets("""
, c AS (SELECT CAST(createdDate AS DATE) AS day, original_id, lower(first(original_user) FILTER
    (WHERE original_user IS NOT NULL)) AS original_user,
  count(*) AS retweets, count(DISTINCT lower("user")) AS retweeters
  FROM folded WHERE isRetweeted AND createdDate IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY retweets DESC, original_id ASC NULLS LAST) AS rank
  FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, original_id, original_user, retweets, retweeters FROM r
WHERE rank <= 10""")

CROSS_FEED_MINUTE_ACTIVITY_SQL = "WITH " + EDIT_CTES.strip() + ",\n" + TWEET_CTES.strip() + """
, e AS (SELECT date_trunc('minute', make_timestamp(received_ms * 1000)) AS minute, count(*) AS edits
  FROM coded GROUP BY 1),
t AS (SELECT date_trunc('minute', make_timestamp(received_ms * 1000)) AS minute, count(*) AS tweets
  FROM st GROUP BY 1)
SELECT minute, coalesce(edits, 0) AS edits, coalesce(tweets, 0) AS tweets FROM e FULL JOIN t USING (minute)"""

# The IRC line grammar; the command is followed by a space or the end because the groups after it demand so.
_CONTROL_RE = r"^(?::([^ ]*) +)?([A-Za-z]+|[0-9]{3})((?: +[^ :][^ ]*)*)(?: +(:(?s:.*)))? *$"

CONTROL_CTES = r"""
cl AS (SELECT DISTINCT seq, received_ms, line FROM irc_log),
cm AS (SELECT seq, received_ms, line,
    regexp_extract(line, '@C@', ['prefix', 'command', 'middle', 'trailing']) AS g
  FROM cl WHERE regexp_matches(line, '@C@')),
ctl AS (
  SELECT seq, received_ms,
    CASE WHEN upper(g.command) = 'ERROR' THEN 'error'
      WHEN regexp_full_match(g.command, '[0-9]{3}') AND TRY_CAST(g.command AS INTEGER) BETWEEN 400 AND 599 THEN 'error'
      WHEN regexp_full_match(g.command, '[0-9]{3}') THEN 'reply'
      WHEN upper(g.command) IN ('JOIN', 'PART', 'QUIT', 'KICK', 'MODE', 'NICK', 'NOTICE', 'PING', 'TOPIC', 'INVITE')
        THEN lower(g.command)
      ELSE 'unknown' END AS kind,
    CASE WHEN starts_with(line, ':') THEN split_part(g.prefix, '!', 1) END AS nick,
    nullif(regexp_extract(g.middle, '^ +([^ ]+)', 1), '') AS target,
    CASE WHEN g.trailing <> '' THEN substr(g.trailing, 2) END AS detail
  FROM cm WHERE upper(g.command) <> 'PRIVMSG')
""".replace("@C@", _CONTROL_RE)

IRC_CONTROL_EVENTS_SQL = "WITH " + CONTROL_CTES.strip() + "\nSELECT seq, kind, nick, target, detail FROM ctl"

IRC_CONTROL_SUMMARY_SQL = "WITH " + CONTROL_CTES.strip() + """
SELECT date_trunc('hour', make_timestamp(received_ms * 1000)) AS hour, kind, count(*) AS events,
  count(DISTINCT nick) AS nicks
FROM ctl GROUP BY 1, 2"""

# Reference SQL by report name.
REFERENCE_SQL = {
    "irc_message_filter": IRC_MESSAGE_FILTER_SQL,
    "channel_filter": CHANNEL_FILTER_SQL,
    "irc_strip_formatting": IRC_STRIP_FORMATTING_SQL,
    "edit_parse": EDIT_PARSE_SQL,
    "edit_byte_diff": EDIT_BYTE_DIFF_SQL,
    "edit_validate": EDIT_VALIDATE_SQL,
    "edit_flags": EDIT_FLAGS_SQL,
    "edit_namespace": EDIT_NAMESPACE_SQL,
    "edit_flag_code": EDIT_FLAG_CODE_SQL,
    "arrival_timestamp": ARRIVAL_TIMESTAMP_SQL,
    "all_channel_edit_ingest": ALL_CHANNEL_EDIT_INGEST_SQL,
    "checkpoint_resume": ALL_CHANNEL_EDIT_INGEST_SQL,
    "bounded_intake": ALL_CHANNEL_EDIT_INGEST_SQL,
    "extended_edit_ingest": EXTENDED_EDIT_INGEST_SQL,
    "en_edit_stream_table": EN_EDIT_STREAM_TABLE_SQL,
    "table_count": TABLE_COUNT_SQL,
    "ingest_counter": INGEST_COUNTER_SQL,
    "assign_offsets": ASSIGN_OFFSETS_SQL,
    "offset_range_read": ASSIGN_OFFSETS_SQL,
    "round_robin_partition": ROUND_ROBIN_PARTITION_SQL,
    "numbered_edit_stream": NUMBERED_EDIT_STREAM_SQL,
    "landed_log_dedup": LANDED_LOG_DEDUP_SQL,
    "late_arrivals_report": LATE_ARRIVALS_REPORT_SQL,
    "feed_gap_report": FEED_GAP_REPORT_SQL,
    "commit_order_audit": COMMIT_ORDER_AUDIT_SQL,
    "trim_committed": TRIM_COMMITTED_SQL,
    "channel_backlog_size": CHANNEL_BACKLOG_SIZE_SQL,
    "edit_reject_rate_per_channel_hour": EDIT_REJECT_RATE_PER_CHANNEL_HOUR_SQL,
    "edits_per_channel_minute": EDITS_PER_CHANNEL_MINUTE_SQL,
    "edit_volume_per_channel_hour": EDIT_VOLUME_PER_CHANNEL_HOUR_SQL,
    "top_titles_per_channel_day": TOP_TITLES_PER_CHANNEL_DAY_SQL,
    "top_editors_per_channel_day": TOP_EDITORS_PER_CHANNEL_DAY_SQL,
    "bot_share_per_channel_hour": BOT_SHARE_PER_CHANNEL_HOUR_SQL,
    "flag_mask_distribution": FLAG_MASK_DISTRIBUTION_SQL,
    "new_page_feed": NEW_PAGE_FEED_SQL,
    "namespace_breakdown": NAMESPACE_BREAKDOWN_SQL,
    "anonymous_edit_share": ANONYMOUS_EDIT_SHARE_SQL,
    "distinct_editors_per_channel_day": DISTINCT_EDITORS_PER_CHANNEL_DAY_SQL,
    "channel_daily_ranking": CHANNEL_DAILY_RANKING_SQL,
    "new_editors_per_channel_day": NEW_EDITORS_PER_CHANNEL_DAY_SQL,
    "cross_wiki_editors": CROSS_WIKI_EDITORS_SQL,
    "page_edit_bursts": PAGE_EDIT_BURSTS_SQL,
    "editor_sessions": EDITOR_SESSIONS_SQL,
    "editor_sessions_cross_channel": EDITOR_SESSIONS_CROSS_CHANNEL_SQL,
    "new_page_followup_edits": NEW_PAGE_FOLLOWUP_EDITS_SQL,
    "edit_rate_anomalies": EDIT_RATE_ANOMALIES_SQL,
    "page_latest_state_upsert": PAGE_LATEST_STATE_UPSERT_SQL,
    "editor_activity_upsert": EDITOR_ACTIVITY_UPSERT_SQL,
    "late_edit_watermark_drops": LATE_EDIT_WATERMARK_DROPS_SQL,
    "tweet_status_filter": TWEET_STATUS_FILTER_SQL,
    "tweet_projection": TWEET_PROJECTION_SQL,
    "tweet_lang_filter": TWEET_LANG_FILTER_SQL,
    "tweet_ingest": TWEET_INGEST_SQL,
    "tweet_console_stream": TWEET_CONSOLE_STREAM_SQL,
    "numbered_tweet_stream": NUMBERED_TWEET_STREAM_SQL,
    "tweets_per_lang_minute": TWEETS_PER_LANG_MINUTE_SQL,
    "retweet_share_per_lang_hour": RETWEET_SHARE_PER_LANG_HOUR_SQL,
    "top_tweeters_per_day": TOP_TWEETERS_PER_DAY_SQL,
    "status_redelivery_report": STATUS_REDELIVERY_REPORT_SQL,
    "tweets_after_deletions": TWEETS_AFTER_DELETIONS_SQL,
    "stream_notice_summary": STREAM_NOTICE_SUMMARY_SQL,
    "tweet_delivery_lag_per_hour": TWEET_DELIVERY_LAG_PER_HOUR_SQL,
    "top_retweeted_originals_per_day": TOP_RETWEETED_ORIGINALS_PER_DAY_SQL,
    "cross_feed_minute_activity": CROSS_FEED_MINUTE_ACTIVITY_SQL,
    "irc_control_events": IRC_CONTROL_EVENTS_SQL,
    "irc_control_summary": IRC_CONTROL_SUMMARY_SQL,
}
