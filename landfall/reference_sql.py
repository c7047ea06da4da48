"""Reference SQL (DuckDB) for the jobs of :mod:`landfall.jobs`, keyed by job name.

Each statement runs over views named after the tables (``action_messages``,
``action_log_lines``, ``city_info``, ``product_info``) and states what the job
returns, so the jobs can be checked against an independent engine. The
statements themselves live next to the code they describe.
"""

from __future__ import annotations

from landfall.operators import actions, attribution, dedupe, funnel, graph, lookups, rankings, recommend, sessions, topic_audit, users
from landfall.operators.decode import (
    DECODE_ACTION_JSON_SQL,
    DERIVE_DT_HR_SQL,
    EPOCH_MILLIS_TO_TIME_SQL,
    LANDED_ROWS_SQL,
    PROJECT_LANDING_COLUMNS_SQL,
)
from landfall.streaming import aggregates, dedupe as resent, orders, searches


def over_landed(sql: str, landed_sql: str = LANDED_ROWS_SQL) -> str:
    """``sql`` run over a ``landed`` view made of the topic's landed rows."""
    return f"WITH landed AS ({landed_sql}) SELECT * FROM ({sql}) AS q"


_LANDED = "SELECT * FROM landed"
_ZONE_SECONDS = "timezone('Asia/Shanghai', to_timestamp(CAST(trunc(action_time_ms / 1000.0) AS BIGINT)))"
_LANDED_IN_ZONE = (
    "SELECT * EXCLUDE (dt, hr), strftime(" + _ZONE_SECONDS + ", '%Y-%m-%d') AS dt, strftime("
    + _ZONE_SECONDS + ", '%H') AS hr FROM landed"
)
_REPLAYED = LANDED_ROWS_SQL.replace(
    "FROM action_messages WHERE",
    "FROM action_messages m WHERE msg_offset >= (SELECT min(msg_offset) + (max(msg_offset) - min(msg_offset)) // 2 "
    "FROM action_messages x WHERE x.msg_partition = m.msg_partition) AND",
)
_DEDUPED = LANDED_ROWS_SQL.replace(
    "FROM action_messages WHERE", f"FROM ({resent.DEDUPED_MESSAGES_SQL}) WHERE"
)

QUERIES: dict[str, str] = {
    "decode_action_json": DECODE_ACTION_JSON_SQL,
    "project_landing_columns": PROJECT_LANDING_COLUMNS_SQL,
    "derive_dt_hr": DERIVE_DT_HR_SQL,
    "epoch_millis_to_time": EPOCH_MILLIS_TO_TIME_SQL,
    "topic_partition_offsets": topic_audit.TOPIC_PARTITION_OFFSETS_SQL,
    "duplicate_message_report": topic_audit.DUPLICATE_MESSAGE_REPORT_SQL,
    "event_lateness_by_hour": topic_audit.EVENT_LATENESS_BY_HOUR_SQL,
    "explode_order_pay_ids": over_landed(actions.EXPLODE_ORDER_PAY_IDS_SQL),
    "top_hot_categories": over_landed(rankings.TOP_HOT_CATEGORIES_SQL),
    "top_sessions_per_hot_category": over_landed(rankings.TOP_SESSIONS_PER_HOT_CATEGORY_SQL),
    "search_keyword_top": over_landed(rankings.SEARCH_KEYWORD_TOP_SQL),
    "product_click_to_pay_rate": over_landed(rankings.PRODUCT_CLICK_TO_PAY_RATE_SQL),
    "category_funnel": over_landed(rankings.CATEGORY_FUNNEL_SQL),
    "approx_keyword_heavy_hitters": over_landed(rankings.APPROX_KEYWORD_HEAVY_HITTERS_SQL),
    "session_summary": over_landed(sessions.SESSION_SUMMARY_SQL),
    "daily_session_conversion": over_landed(sessions.DAILY_SESSION_CONVERSION_SQL),
    "merge_session_summary_incremental": over_landed(sessions.SESSION_SUMMARY_SQL),
    "page_jump_conversion_rate": over_landed(sessions.PAGE_JUMP_CONVERSION_RATE_SQL),
    "top_page_paths": over_landed(sessions.TOP_PAGE_PATHS_SQL),
    "landed_partition_stats": over_landed(sessions.LANDED_PARTITION_STATS_SQL),
    "daily_active_users": over_landed(users.DAILY_ACTIVE_USERS_SQL),
    "detect_crawler_users": over_landed(users.DETECT_CRAWLER_USERS_SQL),
    "attribute_pays_to_searches": over_landed(attribution.ATTRIBUTE_PAYS_TO_SEARCHES_SQL),
    "user_retention_cohorts": over_landed(users.USER_RETENTION_COHORTS_SQL),
    "user_action_profile": over_landed(users.USER_ACTION_PROFILE_SQL),
    "enrich_actions_with_lookups": over_landed(lookups.ENRICH_ACTIONS_WITH_LOOKUPS_SQL),
    "city_action_counts": over_landed(lookups.CITY_ACTION_COUNTS_SQL),
    "seller_type_click_share": over_landed(lookups.SELLER_TYPE_CLICK_SHARE_SQL),
    "orphan_lookup_ids": over_landed(lookups.ORPHAN_LOOKUP_IDS_SQL),
    "area_top_clicked_products": over_landed(lookups.AREA_TOP_CLICKED_PRODUCTS_SQL),
    "dedupe_landed_actions": over_landed(dedupe.DEDUPE_LANDED_ACTIONS_SQL),
    "product_co_click_pairs": over_landed(graph.PRODUCT_CO_CLICK_PAIRS_SQL),
    "project_and_partition": LANDED_ROWS_SQL,
    "ingest_actions": LANDED_ROWS_SQL,
    "ingest_resume_exactly_once": LANDED_ROWS_SQL,
    "maintain_live_landed_table": LANDED_ROWS_SQL,
    "backfill_landed_actions": LANDED_ROWS_SQL,
    "sink_partitioned_parquet": LANDED_ROWS_SQL,
    "backfill_overwrite_day": LANDED_ROWS_SQL,
    "compact_landed_partitions": LANDED_ROWS_SQL,
    "read_landed_hours": over_landed(
        _LANDED + " WHERE (dt > '2024-05-03' OR (dt = '2024-05-03' AND hr >= '00'))"
        " AND (dt < '2024-05-04' OR (dt = '2024-05-04' AND hr <= '23'))"
    ),
    "land_actions_in_zone": over_landed(_LANDED_IN_ZONE),
    "replay_topic_from_offsets": _REPLAYED,
    "stream_dedupe_actions": _DEDUPED,
    "mark_partitions_ready": over_landed("SELECT DISTINCT dt, hr, true AS marked FROM landed"),
    "ingest_late_events": over_landed("SELECT dt, hr, count(*) AS rows FROM landed GROUP BY dt, hr"),
    "reconcile_topic_and_landed": over_landed(
        "SELECT dt, hr, count(*) AS expected, count(*) AS landed, 0 AS difference FROM landed GROUP BY dt, hr"
    ),
    "stream_hourly_action_counts": over_landed(aggregates.HOURLY_ACTION_COUNTS_SQL),
    "stream_abandoned_orders": over_landed(orders.UNPAID_ORDERS_SQL),
    "ordered_funnel": over_landed(funnel.ORDERED_FUNNEL_SQL),
    "recommend_products_to_users": over_landed(recommend.RECOMMEND_PRODUCTS_SQL),
    "searches_without_click": over_landed(searches.UNANSWERED_SEARCHES_SQL),
    "stream_user_session_windows": over_landed(aggregates.USER_SESSION_WINDOWS_SQL),
}
