"""Reports on words and names: keywords, rising places, sessions and the network of persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lextide.operators.counting import sliding_windows
from lextide.session import checkpointed


def keywords(words: DataFrame, files: DataFrame, top: int = 10) -> DataFrame:
    """The words with the highest ``occurrences x ln(all files / files with the word)`` of every file.

    ``words`` has a row (``path, word``) per occurrence, ``files`` a row per
    file.  Words of all files are left out, before the counts are joined, so
    the most frequent words never meet in one task.  The join hashes the side
    with a row per word, so the counts of all files need no sorting.
    """
    total = files.select("path").distinct().agg(F.count(F.lit(1))).scalar()
    counts = words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    # Reading the occurrences here, too, keeps both uses of the counts alike, so they are made and shuffled once.
    spread = counts.groupBy("word").agg(F.count_if(F.col("occurrences") > 0).alias("files")).where(F.col("files") < total)
    scored = counts.join(spread.hint("shuffle_hash"), "word").withColumn("score", F.round(F.col("occurrences") * F.ln(total / F.col("files")), 6))
    best = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top) \
        .select("path", "position", "word", "occurrences", "files", "score")


def rising_places(places: DataFrame, top: int = 10) -> DataFrame:
    """Per minute, the places whose mentions (``place, ts``) rose most over the minute before.

    Every count is added to its own minute and, as the earlier one, to the
    next, so neighbouring minutes meet without a join.
    """
    counts = sliding_windows(places, ["place"], "ts", [F.count(F.lit(1)).alias("n")], "1 minute", "1 minute")
    zero = F.lit(0).cast("bigint")
    now = counts.select(F.col("window_start").alias("minute_start"), "place", F.col("n").alias("frequency"), zero.alias("previous"))
    then = counts.select(F.col("window_end").alias("minute_start"), "place", zero.alias("frequency"), F.col("n").alias("previous"))
    both = now.union(then).groupBy("minute_start", "place").agg(F.sum("frequency").alias("frequency"), F.sum("previous").alias("previous"))
    rising = both.withColumn("rise", F.col("frequency") - F.col("previous")).where(F.col("rise") > 0)
    best = Window.partitionBy("minute_start").orderBy(F.desc("rise"), "place")
    return rising.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top) \
        .select("minute_start", "position", "place", "frequency", "previous", "rise")


def place_sessions(records: DataFrame, silence_seconds: int = 30) -> DataFrame:
    """Place mentions per feed and session; a session ends with ``silence_seconds`` without a record.

    ``records`` has ``feed, ts, places`` with a row per message, also those
    without places.  A feed's times are scanned hour by hour: only the first
    and last time and the last session start of an hour are carried to later
    ones, so a feed with most of the messages is spread over many tasks.
    """
    gap, micros = silence_seconds * 1_000_000, F.unix_micros("ts")
    times = records.select("feed", micros.alias("t")).distinct().withColumn("hour", F.floor(F.col("t") / 3_600_000_000))
    hours = Window.partitionBy("feed").orderBy("hour")
    before = times.groupBy("feed", "hour").agg(F.max("t").alias("last")).select("feed", "hour", F.lag("last").over(hours).alias("before"))

    def with_hours(df: DataFrame, other: DataFrame) -> DataFrame:
        other = other.withColumnsRenamed({"feed": "_feed", "hour": "_hour"})
        return df.join(other, F.col("feed").eqNullSafe(F.col("_feed")) & (F.col("hour") == F.col("_hour"))).drop("_feed", "_hour")

    within = Window.partitionBy("feed", "hour").orderBy("t")
    previous = F.coalesce(F.lag("t").over(within), F.col("before"))
    marked = with_hours(times, before).withColumn("start", F.when(previous.isNull() | (F.col("t") - previous >= gap), F.col("t")))
    carried = marked.groupBy("feed", "hour").agg(F.max("start").alias("start")) \
        .select("feed", "hour", F.max("start").over(hours.rowsBetween(Window.unboundedPreceding, -1)).alias("open"))
    session = F.coalesce(F.max("start").over(within.rowsBetween(Window.unboundedPreceding, 0)), F.col("open"))
    sessions = with_hours(marked, carried).select("feed", "t", session.alias("session"))

    counts = records.select("feed", micros.alias("t"), F.explode_outer("places").alias("place")).where(F.col("place").isNotNull()) \
        .groupBy("feed", "t", "place").agg(F.count(F.lit(1)).alias("n")).withColumnsRenamed({"feed": "_feed", "t": "_t"})
    ends = sessions.groupBy("feed", "session").agg(F.max("t").alias("end")).withColumnsRenamed({"feed": "_of", "session": "_session"})
    found = sessions.join(counts, F.col("feed").eqNullSafe(F.col("_feed")) & (F.col("t") == F.col("_t"))) \
        .groupBy("feed", "session", "place").agg(F.sum("n").alias("frequency"))
    return found.join(ends, F.col("feed").eqNullSafe(F.col("_of")) & (F.col("session") == F.col("_session"))).select(
        "feed", F.timestamp_micros("session").alias("session_start"), F.timestamp_micros(F.col("end") + gap).alias("session_end"), "place", "frequency")


def network_ranks(groups: DataFrame, damping: float = 0.85, tolerance: float = 2e-4, steps: int = 4) -> DataFrame:
    """Weighted PageRank of the names that occur together: ``person, partners, strength, rank``.

    ``groups`` has an array ``names`` of distinct names per message.  Ranks
    start in proportion to the names' strength, which the walk without jumps
    leaves as it is.  Measured against the strength, each step therefore
    shrinks the error by ``damping``, and the last change bounds the relative
    error of every rank, which ends below ``tolerance``.
    """
    pairs = groups.where(F.size("names") > 1).select(F.explode_outer("names").alias("a"), "names") \
        .select("a", F.explode_outer("names").alias("b")).where("a <> b")
    links = checkpointed(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight")))
    persons = checkpointed(links.groupBy("a").agg(F.count(F.lit(1)).alias("partners"), F.sum("weight").alias("strength")))
    count, total = persons.agg(F.count(F.lit(1)), F.sum("strength")).first()
    if not count:
        return persons.select(F.col("a").alias("person"), "partners", "strength", F.lit(0.0).alias("rank"))
    shares = checkpointed(links.join(persons.select("a", "strength"), "a").select("a", "b", (damping * F.col("weight") / F.col("strength")).alias("share")))
    ranks = persons.select("a", (F.col("strength") / total).alias("rank"))
    while True:
        for _ in range(steps):
            before = ranks
            ranks = shares.join(before, "a").groupBy(F.col("b").alias("a")).agg((F.sum(F.col("share") * F.col("rank")) + (1 - damping) / count).alias("rank"))
        ranks = checkpointed(ranks.join(before.withColumnRenamed("rank", "before"), "a"))
        change, least = ranks.join(persons, "a").agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("strength")), F.min(F.col("rank") / F.col("strength"))).first()
        ranks = ranks.drop("before")
        if change * damping / (1 - damping) <= tolerance * least:
            return persons.join(ranks, "a").select(F.col("a").alias("person"), "partners", "strength", "rank")
