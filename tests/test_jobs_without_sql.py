"""Jobs without a reference statement: checked by brute force, round trips,
error bounds or held-out accuracy."""

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from landfall import jobs
from landfall.operators import graph, propensity, sessions
from landfall.operators.decode import malformed, validate_messages, well_formed
from landfall.schemas import LOG_FIELDS
from landfall.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_field_jobs_are_projections_of_the_normaliser(spark, sf001):
    norm = jobs.normalize_action_log(spark, sf001)
    assert _rows(jobs.coerce_ints(spark, sf001)) == _rows(
        norm.select("file_name", "line_no", "user_id", "page_id", "click_category_id", "click_product_id", "city_id")
    )
    assert _rows(jobs.parse_epoch_millis(spark, sf001)) == _rows(
        norm.select("file_name", "line_no", F.col("date").alias("date_ms"), F.col("action_time").alias("action_time_ms"))
    )
    text = ["session_id", "search_keyword", "order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]
    assert _rows(jobs.cast_nullable_strings(spark, sf001)) == _rows(norm.select("file_name", "line_no", *text))
    assert jobs.scan_action_tsv(spark, sf001).count() == norm.count()


def test_publish_round_trips_the_normalised_log(spark, sf001):
    norm = jobs.normalize_action_log(spark, sf001).select(*LOG_FIELDS)
    assert _rows(jobs.publish_action_log(spark, sf001)) == _rows(norm)
    published = jobs.publish_topic(spark, sf001)
    assert published.filter("msg_key is not null").count() == 0
    assert published.count() == norm.count()


def test_log_lands_like_the_topic_route(spark, sf001):
    assert _rows(jobs.land_action_log(spark, sf001)) == _rows(jobs.log_to_landed_end_to_end(spark, sf001))


def test_scan_topic_stream_returns_every_message(spark, sf001):
    got = jobs.scan_topic_stream(spark, sf001)
    want = jobs.topic(spark, sf001).select("msg_partition", "msg_offset", "msg_ts", "msg_value")
    assert _rows(got) == _rows(want)


def test_processing_time_bounds(spark, sf001):
    before = dt.datetime.now()
    rows = jobs.stamp_processing_time(spark, sf001).collect()
    after = dt.datetime.now()
    stamps = {r.proc_time for r in rows}
    assert len(stamps) == 1
    stamp = stamps.pop()
    assert before - dt.timedelta(seconds=1) <= stamp <= after + dt.timedelta(seconds=1)
    assert len(rows) == jobs.decode_action_json(spark, sf001).count()


def test_validate_messages_on_the_table(spark, sf001):
    report = jobs.validate_action_messages(spark, sf001)
    tomb = report.filter("tombstone").count()
    raw = pq.read_table(tables.table_path(sf001, "action_messages")).column("msg_value").to_pylist()
    assert tomb == sum(1 for v in raw if not v)
    assert report.filter("malformed").count() == 0


def test_validate_messages_flags_odd_values(spark):
    # Values made up for the test: a string number, a fraction, an unknown key,
    # a missing key set, a non-object and a non-convertible value.
    values = [
        b'{"user_id": "5", "page_id": 4.5, "extra": 1}',
        b'{"date": null}',
        b"[1, 2]",
        b'{"user_id": "abc"}',
        b"",
    ]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "msg_partition int, msg_offset bigint, msg_value binary")
    out = {r.msg_offset: r for r in validate_messages(df).collect()}
    assert out[0].converted_keys == ["page_id", "user_id"] and out[0].unknown_keys == ["extra"]
    assert "date" in out[0].missing_keys and not out[0].malformed
    assert "date" not in out[1].missing_keys and len(out[1].missing_keys) == 12
    assert out[2].malformed and out[3].malformed
    assert out[4].tombstone and not out[4].malformed


def test_messages_are_parsed_once_whatever_is_asked_of_their_fields(spark, sf001):
    topic = jobs.topic(spark, sf001)
    landed = jobs.landed(spark, sf001).filter("session_id IS NOT NULL AND dt = '2024-05-10'")
    for rows in (landed, malformed(topic), well_formed(topic)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_approx_daily_users_within_two_percent(spark, sf001):
    exact = {r.dt: r.users for r in jobs.daily_active_users(spark, sf001).collect()}
    approx = {r.dt: r.approx_users for r in jobs.approx_daily_active_users(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_stream_approx_users_within_five_percent(spark, sf001):
    landed = jobs.landed(spark, sf001).filter("dt is not null and user_id <> -1")
    exact = {(r.dt, r.hr): r.n for r in landed.groupBy("dt", "hr").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {(r.dt, r.hr): r.approx_users for r in jobs.stream_approx_active_users(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_stream_distinct_sessions_within_five_percent(spark, sf001):
    landed = jobs.landed(spark, sf001).filter("dt is not null and session_id is not null")
    exact = {(r.dt, r.hr): r.n for r in landed.groupBy("dt", "hr").agg(F.count_distinct("session_id").alias("n")).collect()}
    approx = {(r.dt, r.hr): r.approx_sessions for r in jobs.stream_hourly_distinct_sessions(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_duration_quantiles_rank_error(spark, sf001):
    s = sessions.session_summary(jobs.landed(spark, sf001)).filter("first_ms is not null")
    by_day = {}
    for r in s.select(F.date_format(F.timestamp_millis("first_ms"), "yyyy-MM-dd").alias("dt"), "duration_ms").collect():
        by_day.setdefault(r.dt, []).append(r.duration_ms)
    for r in jobs.approx_session_duration_quantiles(spark, sf001).collect():
        durations = sorted(by_day[r.dt])
        n = len(durations)
        assert r.sessions == n
        for q, v in [(0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)]:
            positions = [i for i, d in enumerate(durations, 1) if d == v]
            assert positions and min(abs(p - q * n) for p in positions) <= max(1, 0.01 * n) + 1


def test_pagerank_of_pages_sums_to_one_and_reports_missing_convergence(spark, sf001):
    edges = sessions.page_jump_edges(jobs.landed(spark, sf001))
    ranks = {r.page_id: r.rank for r in graph.pagerank(edges).collect()}
    assert set(ranks) == {p for e in edges.collect() for p in (e.src, e.dst)}
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    with pytest.raises(RuntimeError, match="still move"):
        graph.pagerank(edges, max_rounds=1, rounds_per_job=1)


def test_pagerank_matches_dense_solution(spark):
    # A made-up graph with a dangling node (4).
    edges = spark.createDataFrame([(1, 2, 3), (1, 3, 1), (2, 3, 2), (3, 1, 1), (3, 4, 1)], "src int, dst int, weight bigint")
    got = {r.page_id: r.rank for r in graph.pagerank(edges).collect()}
    nodes = [1, 2, 3, 4]
    m = np.zeros((4, 4))
    for s, d, w in [(1, 2, 3), (1, 3, 1), (2, 3, 2), (3, 1, 1), (3, 4, 1)]:
        m[nodes.index(d), nodes.index(s)] += w
    for j in range(4):
        m[:, j] = m[:, j] / m[:, j].sum() if m[:, j].sum() else 1.0 / 4
    a = np.eye(4) - 0.85 * m
    want = np.linalg.solve(a, np.full(4, 0.15 / 4))
    assert max(abs(got[n] - want[i]) for i, n in enumerate(nodes)) < 1e-9


@pytest.mark.parametrize("which", ["sf0.01"])
def test_propensity_beats_chance_on_held_out_sessions(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    feats = propensity.session_features(jobs.landed(spark, folder), tables.read_products(spark, folder))
    model, test = propensity.train_propensity_model(feats)
    auc = BinaryClassificationEvaluator(labelCol="paid").evaluate(model.transform(test))
    assert auc > 0.6
    # a session that paid later is known for as long as others, so none is without a trace
    assert feats.filter("NOT decided AND log_actions = 0 AND paid = 1").count() == 0
    scored = jobs.session_purchase_propensity(spark, folder)
    assert scored.filter("propensity < 0 or propensity > 1").count() == 0


def test_bounded_files_report(spark, sf001):
    stats = jobs.sink_bounded_files(spark, sf001).collect()
    assert sum(r.rows for r in stats) == jobs.landed(spark, sf001).count()
    assert all(r.files == 1 and r.max_file_bytes < 110 * 1024 * 1024 for r in stats)


def test_session_features_start_from_kept_rows(spark, sf001):
    feats = propensity.session_features(jobs.landed(spark, sf001), tables.read_products(spark, sf001))
    assert "from_json(" not in feats._jdf.queryExecution().optimizedPlan().toString()
