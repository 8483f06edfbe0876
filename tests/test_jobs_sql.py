"""Every job against a SQL statement of its result, on the small scale and on the odd tables."""

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same, duck_rows
from tidewater.plans import alerts, amounts, brands, enrich, feeds, journeys, outputs, sales, sessions, shoppers, shows, topics

CASES = [
    (journeys.user_retention_daily, journeys.USER_RETENTION_DAILY_SQL),
    (journeys.purchase_channel_attribution, journeys.PURCHASE_CHANNEL_ATTRIBUTION_SQL),
    (journeys.client_event_flow, journeys.CLIENT_EVENT_FLOW_SQL),
    (journeys.user_overview_table, journeys.USER_OVERVIEW_TABLE_SQL),
    (sales.sales_surge_alert, sales.SALES_SURGE_ALERT_SQL),
    (sales.brand_revenue_changelog, sales.BRAND_REVENUE_CHANGELOG_SQL),
    (brands.brand_copy_audit, brands.BRAND_COPY_AUDIT_SQL),
    (feeds.word_count_file, feeds.WORD_COUNT_FILE_SQL),
    (feeds.brand_feed_upsert_load, feeds.BRAND_FEED_UPSERT_LOAD_SQL),
    (feeds.brand_feed_append_load, feeds.BRAND_FEED_APPEND_LOAD_SQL),
    (brands.brand_table_sync, brands.BRAND_TABLE_SYNC_SQL),
    (amounts.late_window_counts, amounts.LATE_WINDOW_COUNTS_SQL),
    (amounts.global_window_counts, amounts.GLOBAL_WINDOW_COUNTS_SQL),
    (sessions.session_event_counts, sessions.SESSION_EVENT_COUNTS_SQL),
    (sessions.session_event_changelog, sessions.SESSION_EVENT_CHANGELOG_SQL),
    (alerts.ttl_counter, alerts.TTL_COUNTER_SQL),
    (outputs.running_count_to_kv, outputs.RUNNING_COUNT_TO_KV_SQL),
    (outputs.brand_wide_column_load, feeds.BRAND_WIDE_COLUMN_LOAD_SQL),
    (topics.user_profile_wide_column, topics.USER_PROFILE_WIDE_COLUMN_SQL),
    (topics.behavior_topic_decode, topics.BEHAVIOR_TOPIC_DECODE_SQL),
    (topics.behavior_upsert_table, topics.BEHAVIOR_UPSERT_TABLE_SQL),
    (brands.brand_cdc_mirror, brands.BRAND_CDC_MIRROR_SQL),
    (outputs.relay_to_topic, outputs.RELAY_TO_TOPIC_SQL),
    (outputs.hourly_parquet_archive, outputs.HOURLY_PARQUET_ARCHIVE_SQL),
    (outputs.rolling_text_archive, outputs.ROLLING_TEXT_ARCHIVE_SQL),
    (enrich.broadcast_enrich, enrich.BROADCAST_ENRICH_SQL),
    (amounts.brand_status_split, amounts.BRAND_STATUS_SPLIT_SQL),
    (feeds.brand_stream_union, feeds.BRAND_STREAM_UNION_SQL),
    (enrich.brand_activity_connect, enrich.BRAND_ACTIVITY_CONNECT_SQL),
    (enrich.cogroup_window, enrich.COGROUP_WINDOW_SQL),
    (enrich.join_tumbling, enrich.JOIN_TUMBLING_SQL),
    (brands.catalog_table_scan, brands.CATALOG_TABLE_SCAN_SQL),
    (brands.jdbc_table_scan, brands.JDBC_TABLE_SCAN_SQL),
    (topics.user_profile_decode, topics.USER_PROFILE_DECODE_SQL),
    (topics.user_friends_flatten, topics.USER_FRIENDS_FLATTEN_SQL),
    (feeds.csv_feed_read, feeds.CSV_FEED_READ_SQL),
    (outputs.stream_resume, outputs.STREAM_RESUME_SQL),
    (brands.scan_values, brands.SCAN_VALUES_SQL),
    (feeds.scan_text_watch, feeds.SCAN_TEXT_WATCH_SQL),
    (feeds.parse_delimited, feeds.PARSE_DELIMITED_SQL),
    (amounts.filter_rows, amounts.FILTER_ROWS_SQL),
    (amounts.flat_map_filter, amounts.FLAT_MAP_FILTER_SQL),
    (feeds.flat_map_tokens, feeds.FLAT_MAP_TOKENS_SQL),
    (sessions.parse_json, sessions.PARSE_JSON_SQL),
    (topics.computed_columns, topics.COMPUTED_COLUMNS_SQL),
    (enrich.join_sliding, enrich.JOIN_SLIDING_SQL),
    (enrich.join_session, enrich.JOIN_SESSION_SQL),
    (enrich.join_window_outer, enrich.JOIN_WINDOW_OUTER_SQL),
    (topics.join_regular, topics.JOIN_REGULAR_SQL),
    (enrich.join_lookup, enrich.JOIN_LOOKUP_SQL),
    (enrich.join_interval, enrich.JOIN_INTERVAL_SQL),
    (enrich.join_temporal, enrich.JOIN_TEMPORAL_SQL),
    (amounts.running_sum_job, amounts.RUNNING_SUM_SQL),
    (amounts.running_count_global, amounts.RUNNING_COUNT_GLOBAL_SQL),
    (amounts.running_max_by, amounts.RUNNING_MAX_BY_SQL),
    (amounts.running_min_job, amounts.RUNNING_MIN_SQL),
    (amounts.running_reduce, amounts.RUNNING_REDUCE_SQL),
    (amounts.agg_cube, amounts.AGG_CUBE_SQL),
    (amounts.agg_grouping_sets, amounts.AGG_GROUPING_SETS_SQL),
    (topics.agg_rollup, topics.AGG_ROLLUP_SQL),
    (sessions.window_distinct_users, sessions.WINDOW_DISTINCT_USERS_SQL),
    (amounts.window_top_n, amounts.WINDOW_TOP_N_SQL),
    (amounts.watermark_bounded, amounts.WATERMARK_BOUNDED_SQL),
    (sessions.watermark_ascending, sessions.WATERMARK_ASCENDING_SQL),
    (amounts.window_tumbling, amounts.WINDOW_TUMBLING_SQL),
    (amounts.window_sliding, amounts.WINDOW_SLIDING_SQL),
    (topics.window_processing_time, topics.WINDOW_PROCESSING_TIME_SQL),
    (sessions.window_session, sessions.WINDOW_SESSION_SQL),
    (amounts.window_cumulate, amounts.WINDOW_CUMULATE_SQL),
    (amounts.window_count_tumbling, amounts.WINDOW_COUNT_TUMBLING_SQL),
    (amounts.window_count_sliding, amounts.WINDOW_COUNT_SLIDING_SQL),
    (amounts.window_aggregate, amounts.WINDOW_AGGREGATE_SQL),
    (amounts.window_apply, amounts.WINDOW_APPLY_SQL),
    (amounts.window_late_rows, amounts.WINDOW_LATE_ROWS_SQL),
    (amounts.window_trigger_evict, amounts.WINDOW_TRIGGER_EVICT_SQL),
    (amounts.state_list, amounts.STATE_LIST_SQL),
    (topics.state_map, topics.STATE_MAP_SQL),
    (amounts.state_aggregating, amounts.STATE_AGGREGATING_SQL),
    (outputs.sink_text, outputs.SINK_TEXT_SQL),
    (outputs.sink_kv_hash, outputs.SINK_KV_HASH_SQL),
    (brands.sink_upsert_log, brands.SINK_UPSERT_LOG_SQL),
    (brands.sink_jdbc_exactly_once, brands.SINK_JDBC_EXACTLY_ONCE_SQL),
    (brands.scan_wide_column, brands.SCAN_WIDE_COLUMN_SQL),
    (amounts.event_dedup, amounts.EVENT_DEDUP_SQL),
    (amounts.brand_hourly_revenue, amounts.BRAND_HOURLY_REVENUE_SQL),
    (amounts.udaf_mergeable, amounts.UDAF_MERGEABLE_SQL),
    (topics.user_latest_profile, topics.USER_LATEST_PROFILE_SQL),
    (sessions.session_log_validate, sessions.SESSION_LOG_VALIDATE_SQL),
    (brands.brand_change_stats, brands.BRAND_CHANGE_STATS_SQL),
    (topics.watermark_idle_input, topics.WATERMARK_IDLE_INPUT_SQL),
    (topics.behavior_funnel_daily, topics.BEHAVIOR_FUNNEL_DAILY_SQL),
    (amounts.brand_lateness_daily, amounts.BRAND_LATENESS_DAILY_SQL),
    (shoppers.item_also_viewed, shoppers.ITEM_ALSO_VIEWED_SQL),
    (shoppers.cart_abandonment_alert, shoppers.CART_ABANDONMENT_ALERT_SQL),
    (shows.partition_backlog_hourly, shows.PARTITION_BACKLOG_HOURLY_SQL),
    (brands.brand_history_table, brands.BRAND_HISTORY_TABLE_SQL),
    (outputs.brand_revenue_messages, outputs.BRAND_REVENUE_MESSAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_active_users_are_close_to_exact(spark, folder):
    base = data_dir(folder)
    found = {r.day: (r.users_1d, r.users_7d, r.users_30d) for r in shoppers.active_users_report(spark, base).collect()}
    _, exact = duck_rows(base, shoppers.ACTIVE_USERS_EXACT_SQL)
    assert set(found) == {r[0] for r in exact}
    for day, *counts in exact:
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(found[day], counts)), day
