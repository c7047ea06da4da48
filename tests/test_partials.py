"""Partial results of streams: batches attempted twice, and reports that keep running."""

from pyspark.sql import functions as F

from landfall import jobs
from landfall.sources.topic import read_topic_files_stream
from landfall.streaming.aggregates import REPORTS, read_partials


def test_unfinished_attempts_do_not_count(spark, tmp_path):
    for attempt, rows in (("a1", 2), ("a2", 5)):
        spark.range(rows).write.parquet(f"{tmp_path}/partials/batch_id=0/attempt={attempt}")
    (tmp_path / "partials/batch_id=0/attempt=a1/_SUCCESS").unlink()
    assert read_partials(spark, str(tmp_path)).count() == 5


def test_running_reports_equal_those_over_the_whole_topic(spark, sf001, tmp_path):
    topic = str(tmp_path / "topic")
    messages = jobs.topic(spark, sf001)
    third = F.pmod(F.col("msg_offset"), F.lit(3))  # batches cut through users' sessions
    for name, job in (("user_session_windows", jobs.stream_user_session_windows), ("hourly_action_counts", jobs.stream_hourly_action_counts)):
        folder, root = f"{topic}-{name}", str(tmp_path / name)
        messages.filter(third == 0).write.parquet(folder)
        query = REPORTS[name].start(read_topic_files_stream(spark, folder), root)
        try:
            query.processAllAvailable()
            early = REPORTS[name].read(spark, root).agg(F.sum("actions")).first()[0]
            for part in (1, 2):
                messages.filter(third == part).write.mode("append").parquet(folder)
                query.processAllAvailable()
        finally:
            query.stop()
        got, want = (sorted(map(tuple, x.collect())) for x in (REPORTS[name].read(spark, root), job(spark, sf001)))
        assert got == want
        assert 0 < early < job(spark, sf001).agg(F.sum("actions")).first()[0]
