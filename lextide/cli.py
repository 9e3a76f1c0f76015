"""Command line for the jobs: ``spark-submit lextide/cli.py <job> --input ... --output ...``.

Batch jobs read a folder of Parquet tables and write a record folder (which
must not exist yet).  Streaming jobs read a folder of Parquet line or topic
files, keep their state under ``--checkpoint`` and, with ``--available-now``
(the default), stop when the input present at start has been processed.
"""

from __future__ import annotations

import argparse

from lextide.plans import jobs
from lextide.plans.queries import default_model_path
from lextide.session import build_session
from lextide.sources.tables import read_table
from lextide.sources.text import import_text_folder
from lextide.streaming import jobs as stream_jobs
from lextide.streaming import sources

BATCH = {
    "place-totals": jobs.place_totals_job,
    "word-totals": jobs.word_totals_job,
    "document-place-totals": jobs.document_place_totals_job,
    "model-place-totals": jobs.model_place_totals_job,
    "place-messages-quarantine": jobs.place_messages_quarantine_job,
    "training-quarantine": jobs.training_quarantine_job,
    "gazetteer-report": jobs.gazetteer_report_job,
    "topic-report": jobs.topic_report_job,
}

LINE_STREAMS = {
    "word-running-counts": stream_jobs.word_running_counts_job,
    "word-count-windows": stream_jobs.word_count_windows_job,
}

PLACE_LINE_STREAMS = {
    "place-running-counts": stream_jobs.place_running_counts_job,
    "place-count-windows": stream_jobs.place_count_windows_job,
}

TOPIC_STREAMS = {
    "message-place-running-counts": stream_jobs.message_place_running_counts_job,
    "message-place-count-windows": stream_jobs.message_place_count_windows_job,
    "message-mentions": stream_jobs.message_mentions_job,
    "message-place-totals": stream_jobs.message_place_totals_job,
    "entity-sliding-counts": stream_jobs.entity_sliding_counts_job,
}

PLAIN_TOPIC_STREAMS = {
    "message-word-running-counts": stream_jobs.message_word_running_counts_job,
    "message-word-sliding-counts": stream_jobs.message_word_sliding_counts_job,
    "published-place-sliding-sums": stream_jobs.published_place_sliding_sums_job,
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lextide", description=__doc__)
    p.add_argument("job", choices=sorted([*BATCH, *LINE_STREAMS, *PLACE_LINE_STREAMS, *TOPIC_STREAMS,
                                          *PLAIN_TOPIC_STREAMS, "topic-archive", "topic-place-sliding-counts",
                                          "topic-place-sliding-arrival", "tag-messages"]))
    p.add_argument("--input", help="folder of Parquet tables, or of stream files")
    p.add_argument("--text", help="plain text files to read instead of --input (word and place jobs over lines)")
    p.add_argument("--output", required=True, help="output folder or table")
    p.add_argument("--checkpoint", help="checkpoint folder (streaming jobs)")
    p.add_argument("--gazetteer", help="folder holding gazetteer.parquet (place and mention streams)")
    p.add_argument("--topic", default="stories", help="topic to archive from --input files")
    p.add_argument("--prefix", help="text put before every archived message")
    p.add_argument("--model", help="saved tagger (model-place-totals, tag-messages)")
    p.add_argument("--tables", help="folder of labelled sentences whose latest tagger is used without --model (tag-messages)")
    p.add_argument("--continuous", action="store_true", help="keep a stream running instead of availableNow")
    p.add_argument("--input-topic", help="read this Kafka topic instead of --input files")
    p.add_argument("--sink", choices=["parquet", "messages", "kafka"], default="parquet",
                   help="where topic-place-sliding-counts publishes (--output is a folder or a topic)")
    p.add_argument("--kafka", action="append", default=[], metavar="KEY=VALUE",
                   help="Kafka setting, e.g. bootstrap.servers=host:9092 (repeatable)")
    return p


def _topic(spark, args, options: dict[str, str]):
    """The topic to read: a Kafka topic if one is named, or else a folder of topic files."""
    if args.input_topic:
        return sources.kafka_topic_stream(spark, args.input_topic, options)
    return sources.topic_file_stream(spark, args.input)


def _lines(spark, args) -> str:
    """The folder of line records to stream; text files are first added to one beside the checkpoint."""
    if not args.text:
        return args.input
    beside = args.checkpoint.rstrip("/")
    import_text_folder(spark, args.text, f"{beside}-lines", f"{beside}-files")
    return f"{beside}-lines"


def main(argv: list[str] | None = None, spark=None) -> None:
    args = parser().parse_args(argv)
    if not args.input and not args.input_topic and not args.text:
        raise SystemExit("name the input with --input, --text or --input-topic")
    if args.text and args.job not in ("word-totals", "place-totals", *LINE_STREAMS, *PLACE_LINE_STREAMS):
        raise SystemExit(f"{args.job} does not read text files")
    if args.job == "tag-messages" and not (args.model or args.tables):
        raise SystemExit("tag-messages needs --model, or --tables to find the latest one")
    options = dict(kv.split("=", 1) for kv in args.kafka)
    spark = spark or build_session(app_name=f"lextide-{args.job}")
    available_now = not args.continuous
    if args.job in BATCH:
        if args.job == "model-place-totals":
            jobs.model_place_totals_job(spark, args.input, args.output, args.model)
        elif args.text and args.job == "word-totals":
            jobs.text_word_totals_job(spark, args.text, args.output)
        elif args.text:
            jobs.text_place_totals_job(spark, args.text, read_table(spark, args.gazetteer, "gazetteer"), args.output)
        else:
            BATCH[args.job](spark, args.input, args.output)
        return
    if not args.checkpoint:
        raise SystemExit("streaming jobs need --checkpoint")
    if args.job in LINE_STREAMS:
        query = LINE_STREAMS[args.job](spark, _lines(spark, args), args.output, args.checkpoint, available_now=available_now)
    elif args.job in PLACE_LINE_STREAMS:
        gazetteer = read_table(spark, args.gazetteer, "gazetteer")
        query = PLACE_LINE_STREAMS[args.job](spark, _lines(spark, args), gazetteer, args.output, args.checkpoint,
                                             available_now=available_now)
    elif args.job in ("topic-place-sliding-counts", "topic-place-sliding-arrival", "tag-messages"):
        topic = _topic(spark, args, options)
        if args.job == "tag-messages":
            model = args.model or default_model_path(spark, args.tables)
            query = stream_jobs.tag_messages_job(topic, model, args.output, args.checkpoint, available_now=available_now)
        elif args.job == "topic-place-sliding-arrival":
            query = stream_jobs.topic_place_sliding_processing_time_job(
                topic, read_table(spark, args.gazetteer, "gazetteer"), args.output, args.checkpoint)
        else:
            query = stream_jobs.topic_place_sliding_counts_job(
                topic, read_table(spark, args.gazetteer, "gazetteer"), args.checkpoint, args.sink, args.output,
                options, available_now=available_now)
    elif args.job in PLAIN_TOPIC_STREAMS:
        query = PLAIN_TOPIC_STREAMS[args.job](_topic(spark, args, options), args.output, args.checkpoint,
                                              available_now=available_now)
    elif args.job == "topic-archive":
        if args.prefix is None:
            raise SystemExit("topic-archive needs --prefix")
        topic = _topic(spark, args, options)
        query = stream_jobs.topic_archive_job(topic, args.input_topic or args.topic, args.prefix, args.output, args.checkpoint,
                                              available_now=available_now)
    else:
        gazetteer = read_table(spark, args.gazetteer, "gazetteer")
        topic = _topic(spark, args, options)
        query = TOPIC_STREAMS[args.job](topic, gazetteer, args.output, args.checkpoint,
                                        available_now=available_now)
    query.awaitTermination()


if __name__ == "__main__":
    main()
