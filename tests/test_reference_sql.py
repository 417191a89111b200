"""Batch reports against their DuckDB reference SQL, on the regular and the odd tables."""

import pytest

from compare import duck, duck_rows, first_difference, spark_rows
from feedstream.plans import edit_activity, feed_decoding, feed_health, tweet_activity
from feedstream.plans.reference_sql import REFERENCE_SQL

BATCH_REPORTS = {
    "irc_message_filter": feed_decoding.irc_message_filter,
    "channel_filter": feed_decoding.channel_filter,
    "irc_strip_formatting": feed_decoding.irc_strip_formatting,
    "edit_parse": feed_decoding.edit_parse,
    "edit_byte_diff": feed_decoding.edit_byte_diff,
    "edit_validate": feed_decoding.edit_validate,
    "edit_flags": feed_decoding.edit_flags,
    "edit_namespace": feed_decoding.edit_namespace,
    "edit_flag_code": feed_decoding.edit_flag_code,
    "arrival_timestamp": feed_decoding.arrival_timestamp,
    "assign_offsets": feed_decoding.assign_offsets,
    "offset_range_read": feed_decoding.offset_range_read,
    "round_robin_partition": feed_decoding.round_robin_partition,
    "landed_log_dedup": feed_health.landed_log_dedup,
    "late_arrivals_report": feed_health.late_arrivals_report,
    "feed_gap_report": feed_health.feed_gap_report,
    "commit_order_audit": feed_health.commit_order_audit,
    "trim_committed": feed_health.trim_committed,
    "channel_backlog_size": feed_health.channel_backlog_size,
    "edit_reject_rate_per_channel_hour": feed_health.edit_reject_rate_per_channel_hour,
    "edits_per_channel_minute": edit_activity.edits_per_channel_minute,
    "edit_volume_per_channel_hour": edit_activity.edit_volume_per_channel_hour,
    "top_titles_per_channel_day": edit_activity.top_titles_per_channel_day,
    "top_editors_per_channel_day": edit_activity.top_editors_per_channel_day,
    "bot_share_per_channel_hour": edit_activity.bot_share_per_channel_hour,
    "flag_mask_distribution": edit_activity.flag_mask_distribution,
    "new_page_feed": edit_activity.new_page_feed,
    "namespace_breakdown": edit_activity.namespace_breakdown,
    "anonymous_edit_share": edit_activity.anonymous_edit_share,
    "distinct_editors_per_channel_day": edit_activity.distinct_editors_per_channel_day,
    "channel_daily_ranking": edit_activity.channel_daily_ranking,
    "new_editors_per_channel_day": edit_activity.new_editors_per_channel_day,
    "cross_wiki_editors": edit_activity.cross_wiki_editors,
    "page_edit_bursts": edit_activity.page_edit_bursts,
    "editor_sessions": edit_activity.editor_sessions,
    "editor_sessions_cross_channel": edit_activity.editor_sessions_cross_channel,
    "new_page_followup_edits": edit_activity.new_page_followup_edits,
    "edit_rate_anomalies": edit_activity.edit_rate_anomalies,
    "late_edit_watermark_drops": feed_health.late_edit_watermark_drops,
    "tweet_status_filter": tweet_activity.tweet_status_filter,
    "tweet_projection": tweet_activity.tweet_projection,
    "tweet_lang_filter": tweet_activity.tweet_lang_filter,
    "tweets_per_lang_minute": tweet_activity.tweets_per_lang_minute,
    "retweet_share_per_lang_hour": tweet_activity.retweet_share_per_lang_hour,
    "top_tweeters_per_day": tweet_activity.top_tweeters_per_day,
    "status_redelivery_report": tweet_activity.status_redelivery_report,
    "tweets_after_deletions": tweet_activity.tweets_after_deletions,
    "stream_notice_summary": tweet_activity.stream_notice_summary,
    "tweet_delivery_lag_per_hour": tweet_activity.tweet_delivery_lag_per_hour,
    "top_retweeted_originals_per_day": tweet_activity.top_retweeted_originals_per_day,
    "cross_feed_minute_activity": tweet_activity.cross_feed_minute_activity,
    "irc_control_events": feed_decoding.irc_control_events,
    "irc_control_summary": feed_health.irc_control_summary,
}


def _check(spark, tables, name):
    result = BATCH_REPORTS[name](spark, tables)
    got = spark_rows(result)
    want = duck_rows(duck(tables), REFERENCE_SQL[name], result.columns)
    assert got == want, first_difference(got, want)


@pytest.mark.parametrize("name", sorted(BATCH_REPORTS))
def test_report_matches_reference(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", ["edit_parse", "edit_validate", "irc_message_filter", "late_arrivals_report",
                                  "feed_gap_report", "trim_committed", "editor_sessions", "assign_offsets",
                                  "editor_sessions_cross_channel",
                                  "top_titles_per_channel_day", "new_page_followup_edits",
                                  "late_edit_watermark_drops", "tweet_status_filter", "tweet_projection",
                                  "tweets_after_deletions", "top_retweeted_originals_per_day",
                                  "irc_control_events"])
def test_report_matches_reference_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
