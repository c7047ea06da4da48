"""Readers: raw log files with exact line numbers, Kafka options."""

import os

import pyarrow.parquet as pq

from landfall.settings import new_work_path
from landfall.sources import tables
from landfall.operators import normalize
from landfall.operators.decode import decode_actions
from landfall.plans.batch_jobs import publish_log_files, published_messages
from landfall.schemas import LOG_FIELDS
from landfall.sources.log_files import read_action_tsv, read_log_files
from landfall.sources.topic import kafka_source_options
from landfall.sinks.topic import kafka_options


def _write_log_files(spark, rows):
    root = new_work_path(spark, "t-logs").replace("file:", "")
    files = {}
    for r in sorted(rows, key=lambda r: (r["file_name"], r["line_no"])):
        files.setdefault(r["file_name"], []).append(r["line"])
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return root


def test_log_files_keep_exact_line_numbers_across_splits(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = pq.read_table(tables.table_path(folder, "action_log_lines")).to_pylist()
    root = _write_log_files(spark, rows)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_log_files(spark, os.path.join(root, "action_log"), name_root=root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(r["file_name"], r["line_no"]): r["line"] for r in rows}
    assert {(r.file_name, r.line_no): r.line for r in got} == want


def test_kafka_options():
    src = kafka_source_options("b1:9092,b2:9092", "user_actions")
    assert src["subscribe"] == "user_actions" and src["startingOffsets"] == "latest"
    assert src["kafka.bootstrap.servers"] == "b1:9092,b2:9092" and src["groupIdPrefix"]
    sink = kafka_options("b1:9092", "user_actions")
    assert sink == {"kafka.bootstrap.servers": "b1:9092", "topic": "user_actions"}


def test_command_line_lists_every_job():
    from landfall.__main__ import available_jobs

    found = available_jobs()
    assert "ingest_actions" in found and "normalize_action_log" in found
    assert not {"topic", "log_lines", "landed"} & set(found)


def test_csv_reader_matches_the_line_scan(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = pq.read_table(tables.table_path(folder, "action_log_lines")).to_pylist()
    root = _write_log_files(spark, rows)
    got = read_action_tsv(spark, os.path.join(root, "action_log"), name_root=root)
    want = normalize.scan_action_log(tables.read_log_lines(spark, folder)).drop("line_no")
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_publish_log_files_to_a_topic_folder(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = pq.read_table(tables.table_path(folder, "action_log_lines")).to_pylist()
    root = _write_log_files(spark, rows)
    topic_dir = new_work_path(spark, "t-topic")
    n = publish_log_files(spark, os.path.join(root, "action_log"), folder=topic_dir)
    got = decode_actions(published_messages(spark, topic_dir), keep=[])
    want = normalize.normalize_action_log(tables.read_log_lines(spark, folder)).select(*LOG_FIELDS)
    assert n == want.count()
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_object_store_options():
    from landfall.sinks.landing import object_store_options

    opts = object_store_options("http://store:9000")
    assert opts == {"fs.s3a.endpoint": "http://store:9000", "fs.s3a.path.style.access": "true"}
