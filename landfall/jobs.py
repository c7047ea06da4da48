"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables
(``action_messages``, ``action_log_lines``, ``city_info``, ``product_info``) and
returns a DataFrame.

Jobs that write (landing, markers, quarantine, compaction) write under a fresh
folder below the session's shared folder (``spark.checkpoint.dir``) and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import (
    actions,
    attribution,
    baskets,
    decode,
    dedupe,
    funnel,
    graph,
    lookups,
    normalize,
    propensity,
    rankings,
    recommend,
    sessions,
    topic_audit,
    users,
)
from landfall.operators.decode import MESSAGE_KEY
from landfall.plans import batch_jobs, session_merge
from landfall.settings import new_work_path
from landfall.sinks import landing
from landfall.sources import tables, topic as topic_src
from landfall.streaming import aggregates, dedupe as resent, ingest

# Small files that a table to compact is landed in, about, if it has the rows for them.
SMALL_FILES = 5_000

# --- inputs ---------------------------------------------------------------------------


def topic(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_topic_table(spark, folder)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_log_lines(spark, folder)


def landed(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """The rows the ingest lands for the folder's topic (computed, not read from disk)."""
    return decode.landed_rows(topic(spark, folder), tz)


# --- the raw log ----------------------------------------------------------------------


def scan_action_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 fields of each non-empty log line as text, missing tokens as null."""
    return normalize.scan_action_log(log_lines(spark, folder))


def normalize_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed action rows of the raw log."""
    return normalize.normalize_action_log(log_lines(spark, folder))


def parse_epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    """date and action_time of each log line as epoch milliseconds."""
    return normalize.parse_log_times(log_lines(spark, folder))


def cast_nullable_strings(spark: SparkSession, folder: str) -> DataFrame:
    """The six text fields of each log line, exactly as written."""
    return normalize.log_text_fields(log_lines(spark, folder))


def coerce_ints(spark: SparkSession, folder: str) -> DataFrame:
    """The five integer fields of each log line, -1 for missing or invalid."""
    return normalize.log_int_fields(log_lines(spark, folder))


def head_actions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` normalised rows of the log in file order."""
    return normalize.head_actions(log_lines(spark, folder), n)


def validate_action_log(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Log lines the normaliser had to repair; they are also written to a quarantine table."""
    report = normalize.validate_action_log(log_lines(spark, folder))
    target = quarantine or new_work_path(spark, "log-quarantine")
    report.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def encode_action_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each normalised log row as one JSON message text."""
    return batch_jobs.encode_action_log(log_lines(spark, folder))


# --- the topic ------------------------------------------------------------------------


def decode_action_json(spark: SparkSession, folder: str) -> DataFrame:
    """Typed action rows of the topic's non-tombstone messages."""
    return decode.decode_actions(topic(spark, folder))


def project_landing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The 12 landed data columns of each decoded message."""
    return decode.project_landing(decode.decode_actions(topic(spark, folder)), keep=MESSAGE_KEY)


def stamp_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded message with the time it was processed."""
    stamped = decode.stamp_processing_time(decode.decode_actions(topic(spark, folder)))
    return stamped.select(*MESSAGE_KEY, "proc_time")


def epoch_millis_to_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded message's event time, truncated to whole seconds."""
    timed = decode.epoch_millis_to_time(decode.decode_actions(topic(spark, folder)))
    return timed.select(*MESSAGE_KEY, "event_time")


def derive_dt_hr(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Each decoded message's partition day and hour in ``tz``."""
    parts = decode.derive_dt_hr(decode.decode_actions(topic(spark, folder)), tz)
    return parts.select(*MESSAGE_KEY, "dt", "hr")


def validate_action_messages(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Per message: tombstone, key problems and malformed; malformed ones are quarantined."""
    messages = topic(spark, folder)
    report = decode.validate_messages(messages)
    target = quarantine or new_work_path(spark, "message-quarantine")
    report.filter("malformed").select(*messages.columns).write.mode("append").parquet(target)
    return report.select(
        *MESSAGE_KEY, "tombstone", "missing_keys", "unknown_keys", "converted_keys", "malformed"
    )


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    return topic_audit.duplicate_message_report(topic(spark, folder))


def topic_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return topic_audit.topic_partition_offsets(topic(spark, folder))


def event_lateness_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return topic_audit.event_lateness_by_hour(topic(spark, folder))


# --- analytics over landed rows --------------------------------------------------------


def explode_order_pay_ids(spark: SparkSession, folder: str) -> DataFrame:
    return actions.explode_order_pay_ids(landed(spark, folder))


def top_hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_hot_categories(landed(spark, folder), 10)


def top_sessions_per_hot_category(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_sessions_per_hot_category(landed(spark, folder), 10, 10)


def search_keyword_top(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.search_keyword_top(landed(spark, folder), 10)


def product_click_to_pay_rate(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.product_click_to_pay_rate(landed(spark, folder))


def category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.category_funnel(landed(spark, folder))


def approx_keyword_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.keyword_heavy_hitters(landed(spark, folder), 0.01)


def page_jump_conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.page_jump_conversion_rate(landed(spark, folder), [1, 2, 3, 4, 5, 6, 7])


def top_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.top_page_paths(landed(spark, folder), 20)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_summary(landed(spark, folder))


def daily_session_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: sessions that searched, clicked, ordered and paid, with conversion rates."""
    return sessions.daily_session_conversion(landed(spark, folder))


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.approx_session_duration_quantiles(landed(spark, folder))


def session_purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return propensity.session_purchase_propensity(landed(spark, folder), tables.read_products(spark, folder))


def product_co_click_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graph.product_co_click_pairs(landed(spark, folder), 100)


def page_transition_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.page_transition_pagerank(landed(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return users.daily_active_users(landed(spark, folder))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return users.approx_daily_active_users(landed(spark, folder))


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_retention_cohorts(landed(spark, folder), 7)


def user_action_profile(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_action_profile(landed(spark, folder))


def detect_crawler_users(spark: SparkSession, folder: str) -> DataFrame:
    return users.detect_crawler_users(landed(spark, folder))


def attribute_pays_to_searches(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.attribute_pays_to_searches(landed(spark, folder))


def paid_category_rules(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.paid_category_rules(landed(spark, folder))


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.ordered_funnel(landed(spark, folder))


def recommend_products_to_users(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.recommend_products(landed(spark, folder), 10)


def city_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.city_action_counts(landed(spark, folder), tables.read_cities(spark, folder))


def seller_type_click_share(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.seller_type_click_share(landed(spark, folder), tables.read_products(spark, folder))


def area_top_clicked_products(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.area_top_clicked_products(
        landed(spark, folder), tables.read_cities(spark, folder), tables.read_products(spark, folder)
    )


def orphan_lookup_ids(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.orphan_lookup_ids(
        landed(spark, folder), tables.read_cities(spark, folder), tables.read_products(spark, folder)
    )


def enrich_actions_with_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.enrich_actions_with_lookups(
        landed(spark, folder), tables.read_cities(spark, folder), tables.read_products(spark, folder)
    )


def dedupe_landed_actions(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.dedupe_landed_actions(landed(spark, folder))


def landed_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.landed_partition_stats(landed(spark, folder))


# --- landing (writes) ------------------------------------------------------------------


def _backfill(spark: SparkSession, folder: str, tz: str = "UTC", name: str = "landed") -> str:
    root = new_work_path(spark, name)
    landing.write_landed(landed(spark, folder, tz), root)
    return root


def backfill_landed_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Land the whole topic in one batch run and read the table back."""
    return landing.read_landed(spark, _backfill(spark, folder))


def sink_partitioned_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed rows under dt=/hr= folders and read them back."""
    return landing.read_landed(spark, _backfill(spark, folder))


def sink_bounded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed partition: rows, data files and largest file size."""
    return landing.partition_file_stats(spark, _backfill(spark, folder))


def landed_file_age_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed partition: data files and first / last file commit time."""
    return landing.partition_file_ages(spark, _backfill(spark, folder))


def mark_partitions_ready(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed partition folder with data: whether it carries a success marker."""
    return landing.partition_markers(spark, _backfill(spark, folder))


def read_landed_hours(
    spark: SparkSession,
    folder: str,
    first: tuple[str, str] = ("2024-05-03", "00"),
    last: tuple[str, str] = ("2024-05-04", "23"),
) -> DataFrame:
    """Landed rows of a range of (dt, hr), reading only the folders in range."""
    return landing.read_landed_hours(spark, _backfill(spark, folder), first, last)


def land_actions_in_zone(spark: SparkSession, folder: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Land the topic with dt and hr taken in ``tz``."""
    return landing.read_landed(spark, _backfill(spark, folder, tz))


def land_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw log directly, without a topic."""
    return batch_jobs.land_action_log(log_lines(spark, folder), new_work_path(spark, "landed-log"))


def replay_topic_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Re-land the topic from the middle offset of each partition onwards."""
    t = topic(spark, folder)
    replay = topic_src.with_offsets_from(t, topic_src.middle_offsets(t))
    root = new_work_path(spark, "replayed")
    landing.write_landed(decode.landed_rows(replay), root)
    return landing.read_landed(spark, root)


def backfill_overwrite_day(spark: SparkSession, folder: str, day: str = "2024-05-10") -> DataFrame:
    """Stream the topic into a table, then re-land one day twice; the table must not change."""
    root = _ingested(spark, folder)
    for _ in range(2):
        landing.replace_day(spark, landed(spark, folder), root, day)
    return landing.read_landed(spark, root)


def compact_landed_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic in many small files, compact them, and read the table back."""
    root = new_work_path(spark, "landed-small-files")
    # Small row caps stand in for many small streaming commits. A busier topic has more rows
    # in each commit, not more commits, so the cap grows with it.
    rows = max(32, topic(spark, folder).count() // SMALL_FILES)
    landing.write_landed(landed(spark, folder), root, target_file_bytes=rows * 128, bytes_per_row=128)
    landing.compact_partitions(spark, root)
    landing.compact_partitions(spark, root)
    return landing.read_landed(spark, root)


def reconcile_topic_and_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: messages expected from the topic vs rows in the landed table."""
    root = _backfill(spark, folder)
    return topic_audit.reconcile_topic_and_landed(topic(spark, folder), landing.read_landed(spark, root))


def merge_session_summary_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Session table kept current by merging the landed table's days batch by batch."""
    rows = landing.read_landed(spark, _backfill(spark, folder))
    state = new_work_path(spark, "session-table")
    return session_merge.merge_by_day(spark, rows, state)


# --- streaming ------------------------------------------------------------------------


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    # The table file itself is the only file of this topic folder.
    return topic_src.read_topic_files_stream(spark, tables.table_path(folder, "action_messages") + "*")


def _ingested(spark: SparkSession, folder: str) -> str:
    settings = ingest.IngestSettings(
        output=new_work_path(spark, "ingested"), checkpoint=new_work_path(spark, "ingest-checkpoint")
    )
    ingest.ingest_available(spark, _topic_stream(spark, folder), settings)
    return settings.output


def ingest_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the landed table until caught up, then read the table back."""
    return landing.read_landed(spark, _ingested(spark, folder))


def ingest_throughput_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into a fresh landed table and report every micro-batch:
    input rows, trigger and write time, rows per second."""
    settings = ingest.IngestSettings(
        output=new_work_path(spark, "ingested"), checkpoint=new_work_path(spark, "ingest-checkpoint")
    )
    return ingest.ingest_with_progress(spark, _topic_stream(spark, folder), settings)


def scan_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribe to the topic as a stream and return every raw message consumed."""
    out = new_work_path(spark, "raw-topic")
    q = (
        _topic_stream(spark, folder)
        .select("msg_partition", "msg_offset", "msg_ts", "msg_value")
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", new_work_path(spark, "raw-topic-checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out)


def _report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return aggregates.REPORTS[name].run(spark, _topic_stream(spark, folder), new_work_path(spark, name))


def stream_hourly_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "hourly_action_counts")


def stream_approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "approx_active_users")


def stream_hourly_distinct_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "approx_active_sessions")


def stream_user_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "user_session_windows")


def stream_abandoned_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered products that were not paid for within 24 hours."""
    return _report(spark, folder, "abandoned_orders")


def searches_without_click(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords with their searches and how many of these had no click within ten minutes."""
    return _report(spark, folder, "searches_without_click")


def stream_dedupe_actions(spark: SparkSession, folder: str) -> DataFrame:
    return resent.dedupe_and_land(spark, _topic_stream(spark, folder), new_work_path(spark, "deduped"))


def publish_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the normalised log as JSON messages (offline topic folder) and decode them back."""
    out = new_work_path(spark, "topic")
    batch_jobs.publish_action_log(log_lines(spark, folder), folder=out)
    return decode.decode_actions(batch_jobs.published_messages(spark, out), keep=[])


def publish_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish encoded rows as unkeyed messages and read the new messages back."""
    out = new_work_path(spark, "topic")
    batch_jobs.publish_action_log(log_lines(spark, folder), folder=out)
    msgs = batch_jobs.published_messages(spark, out)
    return msgs.select("msg_key", F.col("msg_value").cast("string").alias("value"))


def log_to_landed_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the log to a fresh topic, stream-ingest that topic, read the landed table back."""
    topic_dir = new_work_path(spark, "topic")
    batch_jobs.publish_action_log(log_lines(spark, folder), folder=topic_dir)
    settings = ingest.IngestSettings(
        output=new_work_path(spark, "ingested"), checkpoint=new_work_path(spark, "ingest-checkpoint")
    )
    ingest.ingest_available(spark, topic_src.read_text_topic_stream(spark, topic_dir), settings)
    return landing.read_landed(spark, settings.output)


def project_and_partition(spark: SparkSession, folder: str) -> DataFrame:
    """The landed rows of the topic, computed in one pass without writing."""
    return landed(spark, folder)
