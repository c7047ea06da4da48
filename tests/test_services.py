"""Settings of the ingest and publish services, without a broker."""

from landfall.__main__ import ingest_settings, service_parser
from landfall.sinks.landing import object_store_options, use_object_store
from landfall.sources.topic import kafka_source_options


def test_ingest_arguments_reach_the_settings():
    args = service_parser("ingest").parse_args(
        ["--brokers", "b:9092", "--output", "/o", "--checkpoint", "/c", "--file-mb", "50", "--max-rows-per-trigger", "10000000"]
    )
    settings = ingest_settings(args)
    assert settings.target_file_bytes == 50 * 1024 * 1024
    assert settings.last_hour_writers == 5  # 240 MB at 24 bytes a row
    options = kafka_source_options(args.brokers, args.topic, args.start_offsets, args.group, settings.max_rows_per_trigger)
    assert options["startingOffsets"] == "latest" and options["groupIdPrefix"] == "landfall-ingest"
    assert options["maxOffsetsPerTrigger"] == "10000000"


def test_store_settings_reach_the_file_readers(spark):
    use_object_store(spark, object_store_options("http://store:9000"))
    assert spark._jsparkSession.sessionState().newHadoopConf().get("fs.s3a.endpoint") == "http://store:9000"
