"""Streaming ingest: equals the batch result, survives restarts, marks partitions."""

import os
import shutil

from pyspark.sql import functions as F

from landfall import jobs
from landfall.operators import decode
from landfall.settings import new_work_path
from landfall.sinks import landing
from landfall.sources import tables
from landfall.sources.topic import read_topic_files_stream
from landfall.streaming import ingest


def test_stream_equals_batch_and_restart_adds_nothing(spark, sf001):
    topic_dir = new_work_path(spark, "t-topic").replace("file:", "")
    os.makedirs(topic_dir)
    shutil.copy(tables.table_path(sf001, "action_messages"), os.path.join(topic_dir, "part-0.parquet"))
    settings = ingest.IngestSettings(output=new_work_path(spark, "t-out"), checkpoint=new_work_path(spark, "t-ck"))
    ingest.ingest_available(spark, read_topic_files_stream(spark, topic_dir), settings)
    first = sorted(landing.read_landed(spark, settings.output).collect(), key=repr)
    assert first == sorted(jobs.landed(spark, sf001).collect(), key=repr)
    ingest.ingest_available(spark, read_topic_files_stream(spark, topic_dir), settings)
    assert sorted(landing.read_landed(spark, settings.output).collect(), key=repr) == first
    shutil.copy(tables.table_path(sf001, "action_messages"), os.path.join(topic_dir, "part-1.parquet"))
    ingest.ingest_available(spark, read_topic_files_stream(spark, topic_dir), settings)
    assert landing.read_landed(spark, settings.output).count() == 2 * len(first)
    assert all(m.marked for m in landing.partition_markers(spark, settings.output).collect())


def test_streamed_table_is_compacted_and_revised_while_late_rows_arrive(spark, sf001):
    topic_dir = new_work_path(spark, "t-live-topic")
    messages = jobs.topic(spark, sf001)
    settings = ingest.IngestSettings(output=new_work_path(spark, "t-live"), checkpoint=new_work_path(spark, "t-live-ck"))

    def stream(part):
        """Lands one more third of the topic."""
        messages.filter(f"pmod(msg_offset, 3) = {part}").coalesce(1).write.mode("append").parquet(topic_dir)
        ingest.ingest_available(spark, read_topic_files_stream(spark, topic_dir), settings)

    def rows(*parts):
        return decode.landed_rows(messages.filter(F.pmod("msg_offset", F.lit(3)).isin(*parts)))

    def same(want):
        got = landing.read_landed(spark, settings.output)
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)

    stream(0)
    stream(1)
    assert landing.compact_partitions(spark, settings.output)
    same(rows(0, 1))
    assert landing.compact_partitions(spark, settings.output) == []
    day = rows(0).filter("dt is not null").agg(F.max("dt")).first()[0]
    landing.replace_day(spark, rows(0), settings.output, day)
    same(rows(0, 1).filter(f"dt is null or dt <> '{day}'").union(rows(0).filter(f"dt = '{day}'")))
    stream(2)  # late rows, of that day too
    same(rows(0, 1, 2).filter(f"dt is null or dt <> '{day}'").union(rows(0, 2).filter(f"dt = '{day}'")))
    assert all(m.marked for m in landing.partition_markers(spark, settings.output).collect())


def test_dedupe_keeps_copies_by_the_chain_rule_for_a_hot_value(spark):
    import datetime as dt
    import random

    from landfall.schemas import TOPIC_SCHEMA
    from landfall.streaming.dedupe import dedupe_and_land

    rnd = random.Random(11)
    # Made-up messages: one value sent 500 times, a few others once or twice.
    hot = b'{"user_id": 1, "session_id": "s", "action_time": 1714521600000}'
    base = dt.datetime(2024, 5, 1)
    rows, sent = [], []
    for i in range(500):
        ts = base + dt.timedelta(seconds=rnd.randint(0, 6 * 3600))
        rows.append((0, i, ts, "user_actions", None, hot))
        sent.append(ts)
    for j in range(20):
        value = b'{"user_id": %d, "action_time": 1714521600000}' % (j + 2)
        for k in range(rnd.randint(1, 2)):
            rows.append((1, 1000 + 2 * j + k, base + dt.timedelta(minutes=rnd.randint(0, 30)), "user_actions", None, value))
    topic_dir = new_work_path(spark, "t-dedupe-topic")
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(topic_dir)
    out = dedupe_and_land(spark, read_topic_files_stream(spark, topic_dir), new_work_path(spark, "t-dedupe"))

    def kept(times):
        times, last, n = sorted(times), None, 0
        for t in times:
            if last is None or (t - last).total_seconds() * 1000 > 600_000:
                n += 1
            last = t
        return n

    others = {}
    for r in rows[500:]:
        others.setdefault(r[5], []).append(r[2])
    assert out.filter("user_id = 1").count() == kept(sent)
    assert out.filter("user_id <> 1").count() == sum(kept(v) for v in others.values())


def test_throughput_report_accounts_for_every_message(spark, sf001):
    report = jobs.ingest_throughput_report(spark, sf001).collect()
    assert report and sum(r.input_rows for r in report) == jobs.topic(spark, sf001).count()
    assert all(r.trigger_ms >= r.write_ms >= 0 for r in report)


def test_dedupe_over_batches_and_restarts_keeps_late_originals(spark):
    import datetime as dt

    from landfall.schemas import TOPIC_SCHEMA
    from landfall.streaming.dedupe import dedupe_and_land

    topic_dir, root = new_work_path(spark, "t-batches-topic"), new_work_path(spark, "t-batches")
    offset = iter(range(100))

    def send(*messages):
        """Made-up messages (user, minute of sending) as one more file of the topic."""
        rows = [
            (0, next(offset), dt.datetime(2024, 5, 1, 12) + dt.timedelta(minutes=m), "user_actions", None,
             b'{"user_id": %d, "action_time": 1714521600000}' % user)
            for user, m in messages
        ]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic_dir)

    def landed():
        stream = read_topic_files_stream(spark, topic_dir, max_files_per_trigger=1)
        return sorted(r.user_id for r in dedupe_and_land(spark, stream, root).collect())

    send((1, 0), (2, 0), (2, 9))
    send((1, 10), (3, 11))  # user 1's message again, ten minutes later
    assert landed() == [1, 2, 3]
    send((1, 20), (2, 20), (4, -41))  # a chain of copies goes on, user 2's ended, user 4's is late
    assert landed() == [1, 2, 2, 3, 4]
    send((3, 8))  # sent before its copy, but the copy has landed
    assert landed() == [1, 2, 2, 3, 4]
    assert landed() == [1, 2, 2, 3, 4]
