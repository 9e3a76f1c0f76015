"""Exact nearest vectors by inner product, as a Voronoi join around pivots.

One more component gives all candidates the same norm, so that the highest inner product is the
shortest distance.  Queries and candidates belong to the cell of their nearest pivot.  Summaries of
the cells (the queries' largest distance to their pivot, the candidates' smallest ones) bound how
far the k-th neighbour of any query in a cell can be.  Queries are sent only to the cells of
candidates that can hold such a neighbour, and are compared with them there, block by block.

Components are integers.  Vectors that are null, empty or hold nulls take no part, nor do vectors
of another length than most.  Ties go to the smaller id.  A vector is no candidate for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 48
#: Rows of a cell that are compared in one task.
CANDIDATE_BLOCK, QUERY_BLOCK = 4096, 4096


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.to_list(), np.float64)


def _cells(df: DataFrame, pivots: np.ndarray, total: float | None) -> DataFrame:
    """Add each vector's cell and its distance to the pivot; `total` is the squared norm that candidates are raised to."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["vector"])
                own = (x * x).sum(1)
                raised = np.zeros(len(x)) if total is None else np.sqrt(np.maximum(total - own, 0))
                square = (own + raised**2)[:, None] + (pivots**2).sum(1) - 2 * (x @ pivots[:, :-1].T + raised[:, None] * pivots[:, -1])
                cell = square.argmin(1)
                yield batch.assign(cell=cell.astype(np.int32), far=np.sqrt(np.maximum(square[np.arange(len(x)), cell], 0)))

    return df.mapInPandas(run, "id long, vector array<long>, cell int, far double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, id, score): the k candidates with the highest inner product for each query.

    Both inputs have a distinct `id` (long) and a `vector` (array<long>).
    """
    whole = F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    lengths = vectors.where(whole).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    vectors, queries = (x.where(whole & (F.size("vector") == lengths["n"])).select("id", "vector") for x in (vectors, queries))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    highest, largest = vectors.agg(F.max(norm), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    asked = queries.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0
    exact = np.float64 if float(largest) * asked * lengths["n"] < 2**53 else np.int64  # sums that floats hold exactly

    chosen = _matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()["vector"])
    chosen = np.hstack([chosen, np.sqrt(np.maximum(highest - (chosen**2).sum(1), 0))[:, None]])
    between = np.sqrt(np.maximum((chosen**2).sum(1)[:, None] + (chosen**2).sum(1) - 2 * chosen @ chosen.T, 0))
    candidates, queries = _cells(vectors, chosen, highest), _cells(queries, chosen, None)

    reach = {r["cell"]: r["far"] for r in queries.groupBy("cell").agg(F.max("far").alias("far")).collect()}
    order = Window.partitionBy("cell", "part").orderBy("far")
    close = candidates.select("cell", "far", F.pmod(F.xxhash64("id"), F.lit(64)).alias("part")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    close = close.toPandas()  # at most 64 (k + 1) distances for each pivot
    spread = candidates.groupBy("cell").agg(F.min("far").alias("least"), F.max("far").alias("most")).toPandas()
    slack = 1e-6 * (1 + np.sqrt(highest) + max(reach.values(), default=0))
    targets = []
    for cell, far in reach.items():
        bounds = np.sort(far + between[cell, close["cell"]] + close["far"])
        bound = bounds[k] if len(bounds) > k else np.inf  # one more than k, for the query itself
        apart = np.maximum(between[cell, spread["cell"]] - far - spread["most"], spread["least"] - between[cell, spread["cell"]] - far)
        targets += [(int(cell), int(other)) for other in spread["cell"][apart <= bound + slack]]

    # Candidates of a cell and queries are cut into blocks by a hash of their id; each pair of blocks meets in one task.
    spark = vectors.sparkSession
    parts = candidates.groupBy("cell").agg(F.ceil(F.count("*") / CANDIDATE_BLOCK).cast("int").alias("parts"))  # a row for each pivot at most
    groups = -(-queries.count() // QUERY_BLOCK) or 1
    sent = queries.join(F.broadcast(spark.createDataFrame(targets, "cell int, target int")), "cell").join(F.broadcast(parts.withColumnRenamed("cell", "target")), "target")
    sent = sent.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    sent = sent.select(F.col("target").alias("cell"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("block"), "group", "id", "vector")
    given = candidates.join(F.broadcast(parts), "cell").withColumn("block", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    asking = sent.groupBy("cell").agg(F.collect_set("group").alias("groups"))
    given = given.join(asking, "cell").select("cell", "block", F.explode("groups").alias("group"), "id", "vector")

    def compare(asking: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(given):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        given = given.sort_values("id")
        ids, own = given["id"].to_numpy(), asking["id"].to_numpy()
        scores = (np.array(asking["vector"].to_list(), exact) @ np.array(given["vector"].to_list(), exact).T).astype(np.int64)
        rows, places = [], []
        for i, row in enumerate(scores):
            allowed = np.flatnonzero(ids != own[i])
            if len(allowed) > k:
                floor = np.partition(row[allowed], len(allowed) - k)[len(allowed) - k]
                allowed = np.concatenate([allowed[row[allowed] > floor], allowed[row[allowed] == floor]])[:k]
            rows.append(np.full(len(allowed), i))
            places.append(allowed)
        rows, places = np.concatenate(rows), np.concatenate(places)
        return pd.DataFrame({"query_id": own[rows], "id": ids[places], "score": scores[rows, places]})

    def keyed(df: DataFrame):
        return df.select(F.concat_ws("/", "cell", "block", "group").alias("pair"), "id", "vector").groupBy("pair")

    found = keyed(sent).cogroup(keyed(given)).applyInPandas(compare, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
