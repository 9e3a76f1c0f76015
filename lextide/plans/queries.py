"""Named queries over a folder of Parquet tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a lazy DataFrame with the columns the query defines.
The functions compose the operators of :mod:`lextide.operators`; the
end-to-end jobs that also write output folders or run as streams are in
:mod:`lextide.plans.jobs` and :mod:`lextide.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lextide.functions.records import encode_place, render_record
from lextide.operators import analysis, counting, entities, messages, passages, spelling, training, words
from lextide.operators.carry import carry_last
from lextide.operators.gazetteer import DOCUMENT_GAZETTEER, LABELS, effective_gazetteer, gazetteer_frame
from lextide.operators.gazetteer import gazetteer_report as _gazetteer_report
from lextide.operators.tagging import GazetteerTagger
from lextide.sources.tables import balanced, read_events, read_table
from lextide.sources.text import distinct_lines, document_lines, line_records as _line_records, paragraphs

LINE_KEY = ["path", "line_no"]
MSG_KEY = messages.MESSAGE_KEY


# ---------------------------------------------------------------- inputs

def _text_lines(spark: SparkSession, base_dir: str, spread: bool = True) -> DataFrame:
    """The line table; ``spread`` balances it for per-row work done before any shuffle."""
    lines = read_table(spark, base_dir, "text_lines")
    return balanced(lines) if spread else lines


def _tagger(spark: SparkSession, base_dir: str) -> GazetteerTagger:
    """The dictionary tagger for the present state of ``base_dir``'s gazetteer."""
    return GazetteerTagger.from_gazetteer(read_table(spark, base_dir, "gazetteer"))


def _message_fields(spark: SparkSession, base_dir: str, spread: bool = True) -> DataFrame:
    """Decoded topic rows; ``spread`` balances them for tagging done before any shuffle."""
    topic = read_table(spark, base_dir, "topic_messages")
    return messages.message_fields(balanced(topic) if spread else topic)


def _place_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "place_messages")


def with_record(df: DataFrame, key: str) -> DataFrame:
    """Counts per key with their ``(key,count)`` text."""
    return df.select(key, "frequency", render_record(key, "frequency").alias("record"))


def _location_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct LOCATION mentions of the text files (labels set after overlaps)."""
    return entities.mentions(_text_lines(spark, base_dir), _tagger(spark, base_dir), LINE_KEY,
                             label="LOCATION").select(F.col("surface").alias("place"))


def _message_mentions(spark: SparkSession, base_dir: str, label: str | None = None) -> DataFrame:
    return entities.mentions(_message_fields(spark, base_dir), _tagger(spark, base_dir),
                             MSG_KEY + ["ts", "feed"], text_col="text", label=label)


def _message_words(spark: SparkSession, base_dir: str, shares: bool = False) -> DataFrame:
    """The words of all messages with ``ts``; ``shares`` adds ``share``, by which the messages are dealt to tasks."""
    fields = _message_fields(spark, base_dir, spread=False).select(*MSG_KEY, "ts", F.col("text").alias("line"))
    # A text becomes many words, so tasks that are sized by their texts would hold too many counts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not shares:
        return words.word_occurrences(messages.distinct_messages(fields.repartition(parts, *MSG_KEY)), keep=["ts"])
    parts *= 4  # counts that are finished within a task take about twice the memory of those sent on
    dealt = fields.withColumn("share", F.pmod(F.xxhash64(*MSG_KEY), F.lit(parts)).cast("int")).repartitionById(parts, "share")
    return words.word_occurrences(messages.distinct_messages(dealt), keep=["ts", "share"])


def _line_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.word_occurrences(distinct_lines(_text_lines(spark, base_dir, spread=False)))


# ---------------------------------------------------------------- lines and words

def line_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lines with a trailing carriage return removed."""
    return _line_records(_text_lines(spark, base_dir, spread=False))


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case ASCII words of every distinct line with their positions."""
    return words.word_tokens(distinct_lines(_text_lines(spark, base_dir, spread=False)), LINE_KEY)


def word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total occurrences of every word over the distinct lines."""
    return with_record(counting.totals(_line_words(spark, base_dir), "word"), "word")


def word_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word occurrence, the word with its occurrences so far.

    Records are keyed by position (their first field).
    """
    occurrences = _line_words(spark, base_dir)
    return counting.running_counts(occurrences, occurrences.columns[0], out_key="word")


def word_running_counts_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running word count with records keyed by the field name ``word``; same output."""
    return counting.running_counts(_line_words(spark, base_dir), "word")


def word_count_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """A row per full window of 20 occurrences of a word."""
    return counting.count_windows(_line_words(spark, base_dir), "word", 20)


def file_line_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: line, blank, CRLF, length, word and repeated-row counts."""
    return words.file_line_stats(_text_lines(spark, base_dir, spread=False))


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct words per file."""
    return words.approx_distinct_words(distinct_lines(_text_lines(spark, base_dir, spread=False)))


def approx_word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words with at least 0.1 % of all occurrences, with their totals."""
    return words.frequent_words(distinct_lines(_text_lines(spark, base_dir, spread=False)), 0.001)


def word_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of neighbouring words that stand together more often than chance explains."""
    return words.collocations(distinct_lines(_text_lines(spark, base_dir, spread=False)))


def text_file_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The paragraphs of the text files, one message each, numbered in file order."""
    return paragraphs(line_records(spark, base_dir))


def document_word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word totals over the document table (every row counts)."""
    docs = balanced(read_table(spark, base_dir, "documents"))
    return counting.totals(words.word_occurrences(docs, text_col="text"), "word")


# ---------------------------------------------------------------- gazetteer entities

def effective_gazetteer_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """One label per cleaned surface."""
    return effective_gazetteer(read_table(spark, base_dir, "gazetteer"))


def gazetteer_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gazetteer entries that were dropped, trimmed, repeated or overridden, with the winning entry."""
    return _gazetteer_report(read_table(spark, base_dir, "gazetteer"))


def entity_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person, organization and place mentions of every distinct line."""
    return entities.mentions(_text_lines(spark, base_dir), _tagger(spark, base_dir), LINE_KEY)


def line_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line, its place names in text order."""
    return entities.names_per_record(_text_lines(spark, base_dir), _tagger(spark, base_dir),
                                     LINE_KEY, "LOCATION", "locations")


def line_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line, its person names in text order."""
    return entities.names_per_record(_text_lines(spark, base_dir), _tagger(spark, base_dir),
                                     LINE_KEY, "PERSON", "persons")


def line_organizations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line, its organization names in text order."""
    return entities.names_per_record(_text_lines(spark, base_dir), _tagger(spark, base_dir),
                                     LINE_KEY, "ORGANIZATION", "organizations")


def line_entities_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line, a map from label to names."""
    return entities.entities_by_label(_text_lines(spark, base_dir), _tagger(spark, base_dir), LINE_KEY)


def person_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person mentions with offsets."""
    return entities.person_markers(_text_lines(spark, base_dir), _tagger(spark, base_dir), LINE_KEY)


def unique_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line, its distinct person names in order of first occurrence."""
    return entities.unique_names_per_record(_text_lines(spark, base_dir), _tagger(spark, base_dir),
                                            LINE_KEY, "PERSON", "persons")


def entity_totals_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per (label, surface) over all lines."""
    return entities.mention_totals(_text_lines(spark, base_dir), _tagger(spark, base_dir), LINE_KEY)


def entity_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines mentioning each (person, place) pair."""
    return entities.cooccurrence(_text_lines(spark, base_dir), _tagger(spark, base_dir), LINE_KEY)


def entity_cooccurrence_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, the lines mentioning each (person, place) pair."""
    return entities.cooccurrence(_text_lines(spark, base_dir), _tagger(spark, base_dir), LINE_KEY, by=("path",))


def person_reference_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, how often it refers to each person, by the full name or a part of it."""
    return entities.person_references(entities.mentions(_text_lines(spark, base_dir), _tagger(spark, base_dir), LINE_KEY, label="PERSON"))


def file_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that set each file apart from the others."""
    lines = _text_lines(spark, base_dir, spread=False)
    # Neighbouring lines stay together, so a file's words are mostly added up before they are shuffled.
    together = lines.repartitionByRange(*LINE_KEY)
    return analysis.keywords(words.word_occurrences(distinct_lines(together), keep=["path"]), lines)


def name_spelling_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capitalised words that no gazetteer name has, with the nearest words of such names."""
    return spelling.suggestions(_text_lines(spark, base_dir, spread=False), effective_gazetteer_query(spark, base_dir))


def gazetteer_passage_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten lines that match each gazetteer name best, from a full-text index saved for this run."""
    from lextide.session import scratch_path

    index = scratch_path(spark, "line-index")
    passages.save_index(distinct_lines(_text_lines(spark, base_dir, spread=False)), index)
    return passages.search(spark, index, effective_gazetteer_query(spark, base_dir))


def place_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total mentions of every place."""
    return with_record(counting.totals(_location_mentions(spark, base_dir), "place"), "place")


def place_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every place mention, the place with its mentions so far."""
    return counting.running_counts(_location_mentions(spark, base_dir), "place")


def place_count_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """A row per full window of 20 mentions of a place."""
    return counting.count_windows(_location_mentions(spark, base_dir), "place", 20)


def place_count_window_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per place left in an unfinished window of 20."""
    return counting.pending_counts(_location_mentions(spark, base_dir), "place", 20)


def document_place_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place totals over the document table with a small fixed gazetteer."""
    tagger = GazetteerTagger.from_gazetteer(gazetteer_frame(spark, DOCUMENT_GAZETTEER))
    docs = balanced(read_table(spark, base_dir, "documents"))
    lines = document_lines(docs)
    places = tagger.mention_rows(lines, ["doc_id", "line_no"], "line").where(F.col("label") == "LOCATION")
    return with_record(counting.totals(places.select(F.col("surface").alias("place")), "place"), "place")


# ---------------------------------------------------------------- topic messages

def topic_message_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded, de-duplicated messages of the text topics."""
    return messages.message_records(read_table(spark, base_dir, "topic_messages"))


def topic_message_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text topic: stored rows, distinct messages, redelivered copies, tombstones, invalid UTF-8."""
    return messages.message_report(read_table(spark, base_dir, "topic_messages"))


def redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages of both topics stored more than once, with their copy count."""
    return messages.redelivered({
        "topic_messages": read_table(spark, base_dir, "topic_messages"),
        "place_messages": read_table(spark, base_dir, "place_messages"),
    })


def late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages more than 5 s behind an earlier offset of their partition."""
    return messages.late_messages(read_table(spark, base_dir, "topic_messages"), 5.0)


def message_entity_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions in every message, a whole message being one record."""
    return _message_mentions(spark, base_dir).select(*MSG_KEY, "begin_pos", "end_pos", "label", "surface")


def message_entities_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per message, a map from label to names."""
    return entities.entities_by_label(_message_fields(spark, base_dir), _tagger(spark, base_dir),
                                      MSG_KEY, text_col="text")


def _message_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return _message_mentions(spark, base_dir, "LOCATION").withColumnRenamed("surface", "place")


def message_place_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place mentions over all messages."""
    return counting.totals(_message_places(spark, base_dir), "place")


def message_place_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every place mention in the topic, its mentions so far."""
    return counting.running_counts(_message_places(spark, base_dir), "place")


def message_place_count_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """A row per full window of 20 mentions of a place in the topic."""
    return counting.count_windows(_message_places(spark, base_dir), "place", 20)


def feed_place_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place mentions per producer feed."""
    return counting.totals(_message_places(spark, base_dir), ["feed", "place"])


def message_word_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word occurrence in the topic, its occurrences so far."""
    return counting.running_counts(_message_words(spark, base_dir), "word")


def message_word_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word occurrences per sliding 5 s window (every 1 s) by message time."""
    return counting.sliding_counts(_message_words(spark, base_dir, shares=True), ["word"], "ts", share="share")


def entity_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per (label, surface) and sliding 5 s window."""
    return counting.sliding_counts(_message_mentions(spark, base_dir), ["label", "surface"], "ts")


def topic_place_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place mentions per sliding 5 s window, with the JSON message to publish."""
    counts = counting.sliding_counts(_message_places(spark, base_dir), ["place"], "ts")
    return counts.withColumn("value", encode_place("place", "frequency"))


def watermarked_place_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sliding place counts that drop messages later than the allowed delay.

    A message is too late when its time lies more than 5 s behind the
    largest time already seen in its partition (the per-partition watermark);
    its mentions are dropped and the remaining ones are counted per window.
    """
    late = messages.late_messages(read_table(spark, base_dir, "topic_messages"), 5.0).select(*MSG_KEY)
    places = _message_places(spark, base_dir).join(late, MSG_KEY, "left_anti")
    counts = counting.sliding_counts(places, ["place"], "ts")
    return counts.withColumn("value", encode_place("place", "frequency"))


def topic_archive(spark: SparkSession, base_dir: str, topic: str = "stories",
                  prefix: str = "archive: ") -> DataFrame:
    """Messages of one topic as prefixed text lines."""
    fields = messages.message_fields(read_table(spark, base_dir, "topic_messages").where(F.col("topic") == topic))
    return messages.distinct_messages(fields).select(
        *MSG_KEY, F.concat(F.lit(prefix), F.col("text")).alias("line"))


# ---------------------------------------------------------------- place-count topic

def place_messages_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid decoded place-count messages (invalid ones go to quarantine)."""
    return messages.valid_place_records(_place_messages(spark, base_dir))


def _published(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.valid_place_records(_place_messages(spark, base_dir)) \
        .where(F.col("place").isNotNull() & F.col("frequency").isNotNull())


def published_place_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total published frequency and message count per place."""
    return _published(spark, base_dir).groupBy("place").agg(
        F.sum(F.col("frequency").cast("decimal(38,0)")).cast("bigint").alias("frequency"),
        F.count(F.lit(1)).alias("messages"))


_ORDER = ["ts", "part_no", "msg_offset"]


def _second():
    """Order-compatible bucket for message-time scans: the UTC second of ``ts``."""
    return F.floor(F.unix_micros("ts") / 1_000_000)


def published_place_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of published frequency per place in message-time order."""
    out = counting.ordered_running_totals(_published(spark, base_dir), "place", _ORDER, "frequency", _second())
    return out.select(*MSG_KEY, "place", "frequency", "running_total")


def published_place_count_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of frequencies over each full block of 20 messages of a place."""
    return counting.ordered_count_windows(_published(spark, base_dir), "place", _ORDER, "frequency", _second(), 20)


def published_place_sliding_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published frequency and messages per place and sliding 5 s window."""
    return counting.sliding_windows(
        _published(spark, base_dir), ["place"], "ts",
        [F.sum(F.col("frequency").cast("decimal(38,0)")).cast("bigint").alias("frequency"),
         F.count(F.lit(1)).alias("messages")])


def published_count_audit(spark: SparkSession, base_dir: str, windows: int = 5) -> DataFrame:
    """Per place, its mentions in the source topic against the sliding counts published from it.

    Every mention lies in ``windows`` windows, so a difference below 0 means
    lost counts and one above 0 surplus ones.
    """
    zero = F.lit(0).cast("bigint")
    source = message_place_totals(spark, base_dir).select("place", F.col("frequency").alias("mentions"), zero.alias("published"))
    counts = published_place_totals(spark, base_dir).select("place", zero.alias("mentions"), F.col("frequency").alias("published"))
    both = source.union(counts).groupBy("place").agg(F.sum("mentions").alias("mentions"), F.sum("published").alias("published"))
    return both.withColumn("difference", F.col("published") - windows * F.col("mentions"))


def publish_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every published place count, the last mention of the place in the source topic before it."""
    no_time = F.lit(None).cast("timestamp")
    counts = _published(spark, base_dir).select(*MSG_KEY, "place", "ts", no_time.alias("mention"), F.lit(1).alias("published"))
    mentions = _message_places(spark, base_dir).select("place", "ts").distinct()
    nowhere = [F.lit(None).cast(counts.schema[c].dataType).alias(c) for c in MSG_KEY]
    both = counts.union(mentions.select(*nowhere, "place", "ts", F.col("ts").alias("mention"), F.lit(0)))
    hour = F.floor(F.unix_micros("ts") / 3_600_000_000)
    found = carry_last(both, ["place"], ["ts", "published"], "mention", hour, "mentioned_at").where("published = 1")
    return found.select(*MSG_KEY, "place", F.col("ts").alias("published_at"), "mentioned_at",
                        (F.unix_micros("ts") - F.unix_micros("mentioned_at")).alias("delay_us"))


# ---------------------------------------------------------------- reports on the text topics

def _streamed_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time, feed and places of every message, tagged by the streaming job."""
    from lextide.session import scratch_path
    from lextide.streaming import jobs as stream_jobs
    from lextide.streaming import sources

    work = scratch_path(spark, "message-places")
    topic = sources.topic_table_stream(spark, base_dir)
    stream_jobs.message_places_job(topic, read_table(spark, base_dir, "gazetteer"), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema("ts TIMESTAMP, feed STRING, places ARRAY<STRING>").parquet(f"{work}/out")


def feed_latest_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest message of every producer key, kept in a table by the streaming job."""
    from lextide.session import scratch_path
    from lextide.streaming import jobs as stream_jobs
    from lextide.streaming import sources

    work = scratch_path(spark, "feed-messages")
    stream_jobs.feed_latest_messages_job(sources.topic_table_stream(spark, base_dir), f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return stream_jobs.latest_feed_messages(spark, f"{work}/table")


def trending_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each minute, the ten places whose mentions rose most over the minute before."""
    places = _streamed_places(spark, base_dir).select("ts", F.explode_outer("places").alias("place"))
    return analysis.rising_places(places.where(F.col("place").isNotNull()))


def place_session_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place mentions per feed in sessions that end with 30 s of silence."""
    return analysis.place_sessions(_streamed_places(spark, base_dir))


def character_network_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons by their weight in the network of persons that messages mention together."""
    groups = entities.unique_names_per_record(_message_fields(spark, base_dir), _tagger(spark, base_dir), MSG_KEY, "PERSON", "names", text_col="text")
    return analysis.network_ranks(groups)


# ---------------------------------------------------------------- events

def event_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and value sums per event type and sliding 5 s window."""
    events = read_events(spark, base_dir).where(F.col("ts").isNotNull() & F.col("event_type").isNotNull())
    return counting.sliding_windows(events, ["event_type"], "ts",
                                    [F.count(F.lit(1)).alias("events"), F.sum("value").alias("value_sum")])


# ---------------------------------------------------------------- training data

def training_token_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation of labelled sentences."""
    return training.sentence_check(read_table(spark, base_dir, "tagged_tokens"))


def gold_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled name spans of the training and test sentences."""
    return training.gold_spans(read_table(spark, base_dir, "tagged_tokens"))


def token_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Context features per labelled token."""
    return training.token_features(read_table(spark, base_dir, "tagged_tokens"))


def token_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-cluster number of every labelled token."""
    return training.token_clusters(read_table(spark, base_dir, "tagged_tokens"),
                                   read_table(spark, base_dir, "word_clusters"))


def cluster_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of tokens per subset that the word-cluster lexicon covers."""
    return training.cluster_coverage(read_table(spark, base_dir, "tagged_tokens"),
                                     read_table(spark, base_dir, "word_clusters"))


# ---------------------------------------------------------------- statistical tagger

def _fitted_models(spark: SparkSession, base_dir: str) -> str:
    """The table that lists the taggers fitted on ``base_dir``'s labelled sentences: ``path, fitted``."""
    import hashlib

    from lextide.session import checkpoint_root
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/name-taggers-{digest}"


def default_model_path(spark: SparkSession, base_dir: str) -> str:
    """Where the tagger lies that was fitted last on ``base_dir``'s labelled sentences; the first use fits one."""
    from pyspark.errors import AnalysisException

    try:
        fitted = spark.read.schema("path STRING, fitted TIMESTAMP").parquet(_fitted_models(spark, base_dir))
        return fitted.orderBy(F.desc("fitted"), "path").first()["path"]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return _fit(spark, base_dir, None)


def _model(spark: SparkSession, base_dir: str, model_path: str | None):
    """The tagger saved at ``model_path``, or the default one."""
    from lextide.operators import name_model
    return name_model.load_model(model_path or default_model_path(spark, base_dir))


def _fit(spark: SparkSession, base_dir: str, model_path: str | None) -> str:
    """Fit and save a tagger; without a path it becomes the one that is used by default."""
    from lextide.operators import name_model
    from lextide.session import scratch_path
    path = model_path or scratch_path(spark, "name-tagger")
    name_model.save_model(name_model.fit_tagger(read_table(spark, base_dir, "tagged_tokens"),
                                                read_table(spark, base_dir, "word_clusters")), path)
    if model_path is None:
        spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("fitted")) \
            .write.mode("append").parquet(_fitted_models(spark, base_dir))
    return path


def tagger_fit_evaluate(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the name tagger on valid training sentences, save it, score it on test sentences."""
    from lextide.operators import name_model
    return name_model.evaluate(name_model.load_model(_fit(spark, base_dir, model_path)), read_table(spark, base_dir, "tagged_tokens"))


def tagger_tag_lines(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Name spans of every distinct line found by the saved tagger."""
    from lextide.operators import name_model
    lines = distinct_lines(_text_lines(spark, base_dir, spread=False))
    return name_model.tag_records(_model(spark, base_dir, model_path), lines, LINE_KEY)


def model_place_totals(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Place totals with places found by the statistical tagger."""
    spans = tagger_tag_lines(spark, base_dir, model_path).where(F.col("label") == "LOCATION")
    return with_record(counting.totals(spans.select(F.col("surface").alias("place")), "place"), "place")


def unseen_entity_candidates(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Names the tagger finds that the gazetteer does not list, with counts."""
    known = effective_gazetteer(read_table(spark, base_dir, "gazetteer")).select("surface")
    spans = tagger_tag_lines(spark, base_dir, model_path).join(known, "surface", "left_anti")
    return counting.totals(spans, ["label", "surface"])


def _tagger_spans(spark: SparkSession, base_dir: str, model_path: str | None) -> DataFrame:
    """Spans of both taggers in all lines, each once, with ``known`` (gazetteer) and ``found`` (model) as 0 or 1."""
    span_key = [*LINE_KEY, "begin_pos", "end_pos", "label"]
    known = entity_mentions(spark, base_dir).select(*span_key, F.lit(1).alias("known"), F.lit(0).alias("found"))
    found = tagger_tag_lines(spark, base_dir, model_path).select(*span_key, F.lit(0).alias("known"), F.lit(1).alias("found"))
    return known.union(found).groupBy(*span_key).agg(F.max("known").alias("known"), F.max("found").alias("found"))


def tagger_gazetteer_agreement(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Per label: gazetteer mentions, model spans, exact matches, precision and recall."""
    zero = F.lit(0).alias("known"), F.lit(0).alias("found")
    labels = spark.range(1).select(F.explode(F.array(*map(F.lit, LABELS))).alias("label"), *zero)
    counts = _tagger_spans(spark, base_dir, model_path).select("label", "known", "found").union(labels).groupBy("label").agg(
        F.sum("known").alias("gazetteer_mentions"), F.sum("found").alias("model_spans"),
        F.sum(F.col("known") * F.col("found")).alias("matching"))

    def share(of: str):
        return F.when(F.col(of) > 0, F.col("matching") / F.col(of)).otherwise(0.0)

    return counts.select("*", share("model_spans").alias("precision"), share("gazetteer_mentions").alias("recall"))


def model_vs_gazetteer_by_file(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Per file, how many names the statistical tagger finds and how many of them the gazetteer misses."""
    files = _text_lines(spark, base_dir, spread=False).select("path", F.lit(0).alias("known"), F.lit(0).alias("found")).distinct()
    counts = _tagger_spans(spark, base_dir, model_path).select("path", "known", "found").union(files).groupBy("path").agg(
        F.sum("known").alias("gazetteer_mentions"), F.sum("found").alias("model_spans"),
        F.sum(F.col("found") * (1 - F.col("known"))).alias("missed"))
    return counts.withColumn("missed_share", F.when(F.col("model_spans") > 0, F.col("missed") / F.col("model_spans")).otherwise(0.0))


def tagger_tag_messages(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Name spans of every distinct message of the text topics found by the saved tagger."""
    from lextide.operators import name_model
    records = messages.distinct_messages(_message_fields(spark, base_dir, spread=False).select(*MSG_KEY, "text"))
    return name_model.tag_records(_model(spark, base_dir, model_path), records, MSG_KEY, text_col="text")


def topic_place_sliding_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place counts per sliding 5 s window of arrival time at the job.

    Runs the arrival-time streaming job over the topic table (read as a file
    stream) with a heartbeat until a batch has run whose watermark lies behind
    the end of every window, stops the job and returns the windows it emitted.  The rows depend on
    when the job runs; every window is emitted exactly once.  A topic without messages has no windows.
    """
    import time
    from datetime import datetime, timedelta, timezone

    from lextide.session import scratch_path
    from lextide.streaming import jobs as stream_jobs
    from lextide.streaming import sources

    schema = "place STRING, window_start TIMESTAMP, window_end TIMESTAMP, frequency BIGINT, value STRING"
    if read_table(spark, base_dir, "topic_messages").isEmpty():
        return spark.createDataFrame([], schema)
    work = scratch_path(spark, "arrival-windows")
    session = spark.newSession()  # every batch visits each part of the state, so there are no more parts than cores
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.shuffle.partitions", parts)
    topic = sources.topic_table_stream(session, base_dir)
    query = stream_jobs.topic_place_sliding_processing_time_job(
        topic, read_table(spark, base_dir, "gazetteer"), f"{work}/out", f"{work}/checkpoint")

    def progressed(done) -> None:
        while not any(done(p) for p in query.recentProgress):
            if not query.isActive:
                raise RuntimeError(f"the arrival-time job ended early: {query.exception()}")
            time.sleep(0.5)

    try:
        progressed(lambda p: any(src.get("numInputRows", 0) > 0 and "FileStreamSource" in src.get("description", "")
                                 for src in p.get("sources", [])))
        last_end = datetime.now(timezone.utc) + timedelta(seconds=6)  # windows of five seconds, on whole seconds
        progressed(lambda p: p.get("eventTime", {}).get("watermark", "") > last_end.isoformat())
    finally:
        query.stop()
    return spark.read.schema(schema).parquet(f"{work}/out")
