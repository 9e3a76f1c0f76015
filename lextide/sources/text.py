"""Line records: one row per line of text with its file path and line number.

``text_lines`` tables already hold one row per line.  Files on disk are read
with :func:`read_text_files`, and documents whose text holds many lines are cut
with :func:`document_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lextide.operators.carry import carry_last
from lextide.operators.counting import ordered_positions


def distinct_lines(text_lines: DataFrame) -> DataFrame:
    """One row per distinct ``(path, line_no)``.

    Rows that repeat a ``(path, line_no)`` are identical copies of one line,
    so de-duplicating whole rows is the same as de-duplicating keys, and it
    plans as a hash aggregate (keeping ``first(line)`` per key would need a
    sort-based aggregate).  A map-side partial step removes copies inside
    each input split before the shuffle.
    """
    return text_lines.select("path", "line_no", "line").distinct()


def strip_carriage_return(col):
    """Remove one trailing ``\\r`` (a CRLF line end) and nothing else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def line_records(text_lines: DataFrame) -> DataFrame:
    """Distinct lines with CRLF line ends normalised to LF.

    Empty lines, white-space-only lines and all other characters are kept
    exactly as stored.
    """
    lines = distinct_lines(text_lines)
    return lines.select("path", "line_no", strip_carriage_return("line").alias("line"))


def paragraphs(lines: DataFrame, lines_per_slice: int = 1 << 16) -> DataFrame:
    """The paragraphs of :func:`line_records`, which blank lines divide: ``path, message_no, first_line, text``.

    The lines of a paragraph follow the same blank line, whose number is
    carried forward slice by slice, as are the paragraphs' numbers.
    """
    blank = ~F.col("line").rlike(r"[^\p{IsWhite_Space}]")
    marked = lines.withColumn("blank", F.when(blank, F.col("line_no")))
    part = F.floor(F.col("line_no") / lines_per_slice)
    inside = carry_last(marked, ["path"], ["line_no"], "blank", part, "after").where(F.col("blank").isNull())
    found = inside.groupBy("path", "after").agg(F.min("line_no").alias("first_line"), F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    texts = found.select("path", "first_line", F.array_join(F.col("lines.line"), "\n").alias("text"))
    numbered = ordered_positions(texts.select("path", "first_line"), "path", ["first_line"], F.floor(F.col("first_line") / lines_per_slice))
    return texts.join(numbered, ["path", "first_line"]).select("path", (F.col("position") - 1).alias("message_no"), "first_line", "text")


def document_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each document's text at every newline: ``doc_id, line_no, line``.

    The cut is a generator inside the scan's stage, so no data moves; a null
    text has no lines.
    """
    return documents.select(
        F.col(id_col).alias("doc_id"),
        F.posexplode_outer(F.split(F.col(text_col), "\n", -1)).alias("line_no", "line"),
    ).where(F.col("line_no").isNotNull()).withColumn("line_no", F.col("line_no").cast("int"))


def _raw_lines(reader, path: str) -> DataFrame:
    return reader.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_split"), F.col("value").alias("line"))


def _numbered(lines: DataFrame) -> DataFrame:
    """A line's number is its place in its split plus the lines of the file's earlier splits.

    The few numbers of every split go to the lines, so lines stay where they are read.
    """
    lines = lines.withColumn("_place", F.monotonically_increasing_id())
    splits = lines.groupBy("path", "_split").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    return lines.join(F.broadcast(splits), ["path", "_split"]).select(
        "path", (F.col("_place") - F.col("_first") + F.col("_before")).cast("int").alias("line_no"), "line")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``path, line_no, line`` records.

    Lines end at ``\\n``; a trailing ``\\r`` stays on its line (see
    :func:`line_records`).  Large files are read in splits.
    """
    return _numbered(_raw_lines(spark.read, path))


def import_text_folder(spark: SparkSession, folder: str, table_dir: str, checkpoint: str) -> DataFrame:
    """Add the text files of ``folder`` that are not loaded yet to the line table ``table_dir``; returns the table.

    The checkpoint remembers the loaded files.  A run that was broken off is
    repeated with the same files and replaces its own rows.  CRLF line ends
    become LF.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        lines = _numbered(batch).select("path", "line_no", strip_carriage_return("line").alias("line"))
        lines.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_dir)

    _raw_lines(spark.readStream, folder).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema("path STRING, line_no INT, line STRING").parquet(table_dir)
