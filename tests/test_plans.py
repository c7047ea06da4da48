"""Plan shape: built-in expressions only, pushed-down scans, partial aggregation."""

from landfall import jobs


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_core_transforms_stay_in_the_jvm(spark, sf001):
    for name in ["normalize_action_log", "decode_action_json", "project_landing_columns", "encode_action_json"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        # The only shuffle allowed is the round-robin fan-out of an under-split scan.
        assert "EvalPython" not in plan, name
        assert "hashpartitioning" not in plan and "rangepartitioning" not in plan, name


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.topic_partition_offsets(spark, sf001))
    assert "ReadSchema: struct<msg_partition:int,msg_offset:bigint,msg_ts:timestamp,msg_value:binary>" in plan
    assert "topic:" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_aggregations_combine_map_side(spark, sf001):
    plan = _plan(jobs.daily_active_users(spark, sf001))
    assert "partial_count" in plan
