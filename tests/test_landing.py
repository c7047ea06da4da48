"""The landed table: layout, markers, bounded files, day replacement and compaction."""

import os

from pyspark.sql import functions as F

from landfall import jobs
from landfall.settings import new_work_path
from landfall.sinks import landing


def test_layout_strings_and_null_partition(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    root = new_work_path(spark, "t-landed")
    landing.write_landed(jobs.landed(spark, odd), root)
    back = landing.read_landed(spark, root)
    assert dict(back.dtypes)["hr"] == "string"
    assert back.filter("hr = '00'").count() > 0
    nulls = jobs.landed(spark, odd).filter("action_time_ms is null").count()
    assert nulls > 0 and back.filter(F.col("dt").isNull()).count() == nulls
    local = root.replace("file:", "")
    assert os.path.isdir(os.path.join(local, "dt=__HIVE_DEFAULT_PARTITION__", "hr=__HIVE_DEFAULT_PARTITION__"))
    assert not os.path.exists(os.path.join(local, "_SUCCESS"))
    marks = landing.partition_markers(spark, root).collect()
    assert marks and all(m.marked for m in marks)


def test_row_cap_bounds_files(spark):
    rows = [(i, "2024-05-01", "00") for i in range(5)]
    df = spark.createDataFrame(rows, "user_id int, dt string, hr string")
    for c in landing.LANDED_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(landing.LANDED_SCHEMA[c].dataType))
    root = new_work_path(spark, "t-capped")
    landing.write_landed(df.coalesce(1), root, target_file_bytes=2, bytes_per_row=1)
    stats = landing.partition_file_stats(spark, root).first()
    assert stats.rows == 5 and stats.files == 3


def test_a_large_hour_keeps_the_file_bound_when_written_and_compacted(spark):
    target = 200_000
    text = F.sha2(F.col("id").cast("string"), 256)
    hour = F.when(F.col("id") < 39_000, "00").otherwise(F.format_string("%02d", F.col("id") % 23 + 1))
    df = spark.range(40_000).select(F.lit("2024-05-01").alias("dt"), hour.alias("hr"), text.alias("session_id"), F.col("id").alias("action_time_ms"))
    for c in landing.LANDED_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(landing.LANDED_SCHEMA[c].dataType))

    def within_bounds(root):
        parts = landing.data_files(spark, root).groupBy("dt", "hr").agg(F.count("*").alias("n"), F.sum("size").alias("b"), F.max("size").alias("m"))
        return all(p.n <= -(-p.b // target) + 1 and p.m <= 1.1 * target for p in parts.collect())

    root = new_work_path(spark, "t-large-hour")
    landing.write_landed(df, root, target_file_bytes=target, bytes_per_row=72)
    assert within_bounds(root)
    assert landing.compact_partitions(spark, root, target) == []
    for bytes_per_row in (1, 1_000):  # one file that is too large, then many small ones
        root = new_work_path(spark, "t-large-hour")
        landing.write_landed(df, root, target_file_bytes=target, bytes_per_row=bytes_per_row)
        assert not within_bounds(root)
        assert "dt=2024-05-01/hr=00" in landing.compact_partitions(spark, root, target)
        assert within_bounds(root) and landing.read_landed(spark, root).distinct().count() == 40_000
        assert landing.compact_partitions(spark, root, target) == []


def test_replace_day_twice_and_compaction_keep_rows(spark, sf001):
    rows = jobs.landed(spark, sf001)
    root = new_work_path(spark, "t-replace")
    landing.write_landed(rows, root, target_file_bytes=2048, bytes_per_row=128)
    before = sorted(landing.read_landed(spark, root).collect(), key=repr)
    day = rows.filter("dt is not null").agg(F.max("dt")).first()[0]
    landing.replace_day(spark, rows, root, day)
    landing.replace_day(spark, rows, root, day)
    assert sorted(landing.read_landed(spark, root).collect(), key=repr) == before
    assert landing.compact_partitions(spark, root)
    assert landing.compact_partitions(spark, root) == []
    assert sorted(landing.read_landed(spark, root).collect(), key=repr) == before
    assert all(m.marked for m in landing.partition_markers(spark, root).collect())


def test_replacing_a_day_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def session(i):
        computed.add(1)
        return f"s{i}"

    df = spark.range(200).withColumns({"dt": F.lit("2024-05-01"), "hr": F.lit("05"), "session_id": session("id")})
    missing = [F.lit(None).cast(landing.LANDED_SCHEMA[c].dataType).alias(c) for c in landing.LANDED_COLUMNS if c not in df.columns]
    rows = df.select("*", *missing).select(landing.LANDED_COLUMNS)
    root = new_work_path(spark, "t-once")
    landing.write_landed(rows, root)
    before = computed.value
    landing.replace_day(spark, rows, root, "2024-05-01")
    assert computed.value - before == 200
    assert landing.read_landed(spark, root).select("session_id").distinct().count() == 200 == landing.read_landed(spark, root).count()


def test_hour_range_prunes_partitions(spark, sf001):
    root = new_work_path(spark, "t-range")
    landing.write_landed(jobs.landed(spark, sf001), root)
    df = landing.read_landed_hours(spark, root, ("2024-05-03", "00"), ("2024-05-04", "23"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    assert "PartitionFilters: [((dt" in plan
    read = {r.dt for r in df.select("dt").distinct().collect()}
    assert read <= {"2024-05-03", "2024-05-04"}
    assert df.filter("dt < '2024-05-03' or dt > '2024-05-04'").count() == 0


def test_session_merge_updates_sessions_and_ignores_repeated_batches(spark, sf001):
    from landfall.operators.sessions import session_summary
    from landfall.plans import session_merge

    rows = jobs.landed(spark, sf001).cache()
    want = sorted(session_summary(rows).collect(), key=repr)
    # batches that cut through sessions, the second one merged twice
    root = new_work_path(spark, "t-sessions")
    part = F.pmod(F.coalesce("action_time_ms", F.lit(0)), F.lit(3))
    done = [session_merge.merge_batch(spark, rows.filter(part == i), root, i) for i in (0, 1, 1, 2, 0)]
    assert done == [True, True, False, True, False]
    assert sorted(session_merge.read_session_table(spark, root).collect(), key=repr) == want
    by_day = session_merge.merge_by_day(spark, rows, new_work_path(spark, "t-sessions"), days_per_batch=12)
    assert sorted(by_day.collect(), key=repr) == want


def test_file_age_report_matches_file_stats(spark, sf001):
    ages = {(r.dt, r.hr): r for r in jobs.landed_file_age_report(spark, sf001).collect()}
    stats = {(r.dt, r.hr): r.files for r in jobs.sink_bounded_files(spark, sf001).collect()}
    assert set(ages) == set(stats)
    assert all(ages[k].files == stats[k] and ages[k].first_commit <= ages[k].last_commit for k in ages)


def test_reads_after_compaction_open_live_files_only(spark, sf001):
    root = new_work_path(spark, "t-live-files")
    hours = F.when(F.col("user_id") % 5 == 0, "07").otherwise("08")
    landed = jobs.landed(spark, sf001).withColumns({"dt": F.lit("2024-05-03"), "hr": hours})
    landing.write_landed(landed, root, target_file_bytes=4096, bytes_per_row=128)
    before, rows = len(landing.read_landed(spark, root).inputFiles()), landing.read_landed(spark, root).count()
    landing.compact_partitions(spark, root)
    after = landing.read_landed(spark, root)
    assert len(after.inputFiles()) == landing.data_files(spark, root).count() < before
    assert after.count() == rows and after.filter("hr = '07'").count() == landed.filter("hr = '07'").count()


def test_files_of_long_texts_keep_their_bound(spark):
    target = 300_000
    # texts that do not compress, a hundred times as long as usual ones
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.md5(F.concat_ws("-", "id", i))), "")
    df = spark.range(1500).withColumns({"search_keyword": text, "dt": F.lit("2024-05-01"), "hr": F.lit("05")})
    missing = [F.lit(None).cast(landing.LANDED_SCHEMA[c].dataType).alias(c) for c in landing.LANDED_COLUMNS if c not in df.columns]
    root = new_work_path(spark, "t-long-texts")
    landing.write_landed(df.select("*", *missing).select(landing.LANDED_COLUMNS), root, target_file_bytes=target)
    stats = landing.partition_file_stats(spark, root).first()
    assert stats["rows"] == 1500 and stats["files"] > 3 and stats["max_file_bytes"] <= 1.1 * target


def test_a_busier_topic_has_no_more_small_files_to_compact(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "SMALL_FILES", 10, raising=False)
    value = F.to_json(F.struct(F.lit(1_714_550_400_000).alias("action_time"), F.col("id").alias("user_id"))).cast("binary")
    columns = {"msg_partition": F.lit(0), "msg_offset": F.col("id"), "msg_value": value}
    spark.range(2_000).withColumns(columns).drop("id").write.parquet(str(tmp_path / "action_messages.parquet"))
    compact, files = landing.compact_partitions, []

    def counted(spark, root):
        files.append(landing.data_files(spark, root).count())
        return compact(spark, root)

    monkeypatch.setattr(landing, "compact_partitions", counted)
    assert jobs.compact_landed_partitions(spark, str(tmp_path)).select("user_id").distinct().count() == 2_000
    assert 5 <= files[0] <= 25 and files[1] == 1
