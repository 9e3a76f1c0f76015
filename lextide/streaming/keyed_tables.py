"""Tables that hold the newest row of every key and take changes batch by batch.

Each batch adds the rows that it changed.  Every few batches the newest rows
of all keys are written as a whole, so readers take the last whole table and
the changes after it.  A batch that runs again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: So many batches lie between two whole tables.
WHOLE_EVERY = 16


def newest_rows(spark: SparkSession, table_dir: str, keys: list[str], version: str, schema: str, before: int | None = None) -> DataFrame:
    """The row with the largest ``version`` of every key; ``before`` leaves out whole tables from that batch on.

    ``schema`` names the table's columns.  ``version`` is one of them, or
    ``batch_id`` where a later batch always replaces earlier ones.
    """
    rows = spark.read.schema(f"{schema}, kind STRING, batch_id BIGINT").parquet(table_dir)
    whole = rows.where("kind = 'whole'")
    last = (whole if before is None else whole.where(F.col("batch_id") < before)).agg(F.max("batch_id")).first()[0]
    last = -1 if last is None else last
    rows = rows.where(((F.col("kind") == "whole") & (F.col("batch_id") == last)) | ((F.col("kind") == "change") & (F.col("batch_id") > last)))
    columns = [c for c in rows.columns if c not in ("kind", "batch_id")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*(c for c in columns if c not in keys)), version).alias("_new"))
    return newest.select(*keys, "_new.*").select(*columns)


def add_changes(batch: DataFrame, batch_id: int, table_dir: str, keys: list[str], version: str, whole_every: int = WHOLE_EVERY) -> None:
    """Add a batch's changed rows, one per key, to the table."""
    def write(rows: DataFrame, kind: str) -> None:
        rows.withColumns({"kind": F.lit(kind), "batch_id": F.lit(batch_id).cast("bigint")}).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("kind", "batch_id").parquet(table_dir)

    write(batch, "change")
    if (batch_id + 1) % whole_every == 0:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema)
        write(newest_rows(batch.sparkSession, table_dir, keys, version, schema, before=batch_id), "whole")
