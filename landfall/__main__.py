"""Run landfall from the command line.

    python -m landfall <job> <table folder> <output path> [--checkpoint-dir DIR]
    python -m landfall --list
    python -m landfall ingest --brokers B --topic T --output O --checkpoint C [--tz Z]
    python -m landfall report --name R --brokers B --topic T --output O
    python -m landfall publish --log-path L --brokers B --topic T [--watch-checkpoint C]

``<job>`` is any job of :mod:`landfall.jobs` that takes (spark, folder);
``ingest`` runs the continuous topic-to-Parquet landing until stopped;
``report`` keeps a report of :data:`landfall.streaming.aggregates.REPORTS` current;
``publish`` sends the normalised rows of the raw log files to the topic, once or,
with a checkpoint folder, for every file that arrives.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from landfall import jobs
from landfall.plans.batch_jobs import publish_log_files
from landfall.sinks.landing import object_store_options, use_object_store
from landfall.sinks.topic import kafka_options
from landfall.sources.topic import read_kafka_stream
from landfall.streaming.aggregates import REPORTS
from landfall.streaming.ingest import IngestSettings, run_until_one_stops, start_kafka_ingest
from landfall.streaming.log_files import start_log_publisher

_INPUT_HELPERS = {"topic", "log_lines", "landed"}


def available_jobs() -> dict[str, object]:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in _INPUT_HELPERS or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def service_parser(name: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=f"landfall {name}")
    parser.add_argument("--brokers", required=True)
    parser.add_argument("--topic", default="user_actions")
    parser.add_argument("--store-endpoint", help="address of an S3-compatible store")
    if name == "report":
        parser.add_argument("--name", required=True, choices=sorted(REPORTS))
        parser.add_argument("--output", required=True, help="folder for the partial results and the progress")
        parser.add_argument("--start-offsets", default="earliest")
    elif name == "ingest":
        parser.add_argument("--output", required=True)
        parser.add_argument("--checkpoint", required=True)
        parser.add_argument("--tz", default="UTC")
        parser.add_argument("--trigger-seconds", type=int, default=60)
        parser.add_argument("--start-offsets", default="latest", help="latest, earliest, or JSON of offsets per partition")
        parser.add_argument("--group", default="landfall-ingest", help="prefix of the consumer group")
        parser.add_argument("--quarantine", help="folder for malformed messages; without it they stop the job")
        parser.add_argument("--file-mb", type=int, default=100)
        parser.add_argument("--max-rows-per-trigger", type=int, default=20_000_000)
    else:
        parser.add_argument("--log-path", required=True)
        parser.add_argument("--watch-checkpoint", help="keep publishing new files, with the progress in this folder")
    return parser


def ingest_settings(args: argparse.Namespace) -> IngestSettings:
    return IngestSettings(
        output=args.output,
        checkpoint=args.checkpoint,
        tz=args.tz,
        trigger_seconds=args.trigger_seconds,
        target_file_bytes=args.file_mb * 1024 * 1024,
        max_rows_per_trigger=args.max_rows_per_trigger,
        quarantine=args.quarantine,
    )


def _service(argv: list[str]) -> int:
    args = service_parser(argv[0]).parse_args(argv[1:])
    spark = SparkSession.builder.appName(f"landfall-{argv[0]}").getOrCreate()
    if args.store_endpoint:
        use_object_store(spark, object_store_options(args.store_endpoint))
    if argv[0] == "ingest":
        source = {"starting_offsets": args.start_offsets, "group_id_prefix": args.group}
        run_until_one_stops(spark, start_kafka_ingest(spark, args.brokers, args.topic, ingest_settings(args), **source))
    elif argv[0] == "report":
        stream = read_kafka_stream(
            spark, args.brokers, args.topic, starting_offsets=args.start_offsets, group_id_prefix=f"landfall-{args.name}"
        )
        REPORTS[args.name].start(stream, args.output).awaitTermination()
    elif args.watch_checkpoint:
        target = kafka_options(args.brokers, args.topic)
        start_log_publisher(spark, args.log_path, None, args.watch_checkpoint, kafka=target).awaitTermination()
    else:
        print(f"published {publish_log_files(spark, args.log_path, args.brokers, args.topic)} rows")
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in ("ingest", "publish", "report"):
        return _service(argv)
    parser = argparse.ArgumentParser(prog="landfall", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and written tables")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        print("\n".join(sorted(found)))
        return 0
    if not (args.job and args.folder and args.output) or args.job not in found:
        parser.print_help()
        return 2
    builder = SparkSession.builder.appName(f"landfall-{args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    found[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
