"""Jobs run from the command line; record folders are never replaced."""

import os
import shutil

import pytest

from lextide import cli
from lextide.plans import queries as q
from lextide.streaming.jobs import latest_windows


def test_place_totals_job_writes_records_once(spark, sf_small, scratch):
    out = f"{scratch}/totals"
    cli.main(["place-totals", "--input", sf_small, "--output", out], spark=spark)
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(r.record for r in q.place_totals(spark, sf_small).collect())
    with pytest.raises(Exception):
        cli.main(["place-totals", "--input", sf_small, "--output", out], spark=spark)


def test_streaming_job_from_the_command_line(spark, sf_small, scratch):
    stream_dir = f"{scratch}/lines"
    os.makedirs(stream_dir)
    shutil.copy(f"{sf_small}/text_lines.parquet", f"{stream_dir}/part-0.parquet")
    cli.main(["word-running-counts", "--input", stream_dir, "--output", f"{scratch}/out",
              "--checkpoint", f"{scratch}/cp"], spark=spark)
    got = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert got == sorted(r.record for r in q.word_running_counts(spark, sf_small).collect())


def test_quarantine_holds_only_invalid_messages(spark, sf_small, scratch):
    cli.main(["place-messages-quarantine", "--input", sf_small, "--output", f"{scratch}/q"], spark=spark)
    bad = spark.read.parquet(f"{scratch}/q")
    good = q.place_messages_decoded(spark, sf_small)
    keys = ["topic", "part_no", "msg_offset"]
    assert bad.join(good, keys, "left_semi").count() == 0
    total = spark.read.parquet(f"{sf_small}/place_messages.parquet").select(*keys).distinct().count()
    assert bad.count() + good.count() == total


def test_sliding_counts_from_the_command_line(spark, sf_small, scratch):
    stream_dir = f"{scratch}/topic"
    os.makedirs(stream_dir)
    shutil.copy(f"{sf_small}/topic_messages.parquet", f"{stream_dir}/part-0.parquet")
    cli.main(["topic-place-sliding-counts", "--input", stream_dir, "--gazetteer", sf_small,
              "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/cp"], spark=spark)
    columns = ["place", "window_start", "frequency", "value"]
    got = latest_windows(spark, f"{scratch}/out", ["place"]).select(columns)
    want = q.topic_place_sliding_counts(spark, sf_small).select(columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_file_jobs_read_plain_text(spark, sf_small, scratch):
    folder = f"{scratch}/books"
    os.makedirs(folder)
    with open(f"{folder}/fog.txt", "w", newline="") as f:
        f.write("The fog, the lamp.\r\n\nTHE fog\n")

    def run(job, *more):
        cli.main([job, "--text", folder, "--output", f"{scratch}/{job}", *more], spark=spark)
        return sorted(r.value for r in spark.read.text(f"{scratch}/{job}").collect())

    assert run("word-totals") == ["(fog,2)", "(lamp,1)", "(the,3)"]
    running = ["(fog,1)", "(fog,2)", "(lamp,1)", "(the,1)", "(the,2)", "(the,3)"]
    assert run("word-running-counts", "--checkpoint", f"{scratch}/cp") == running
    with open(f"{folder}/more.txt", "w") as f:
        f.write("the end")
    assert run("word-running-counts", "--checkpoint", f"{scratch}/cp") == sorted([*running, "(the,4)", "(end,1)"])
    place = spark.read.parquet(f"{sf_small}/gazetteer.parquet").where("label = 'LOCATION' AND surface rlike '^[A-Z][a-z]{5,}$'") \
        .join(q.effective_gazetteer_query(spark, sf_small).where("label = 'LOCATION'"), "surface", "left_semi").first().surface
    with open(f"{folder}/places.txt", "w") as f:
        f.write(f"in {place}\nto {place}")
    assert run("place-totals", "--gazetteer", sf_small) == [f"({place},2)"]


def test_commands_name_their_input():
    args = cli.parser().parse_args(["topic-archive", "--input-topic", "stories", "--kafka", "bootstrap.servers=b:9092",
                                    "--output", "out", "--checkpoint", "cp", "--prefix", "> "])
    assert args.input is None and args.input_topic == "stories"
    with pytest.raises(SystemExit):
        cli.main(["place-totals", "--output", "out"], spark=object())
