"""Approximate nearest neighbours by cosine with cross-polytope hashing.

Each table turns the unit vectors by a pseudo-random rotation (three rounds of
random signs and a fast Hadamard transform) and files a vector under the signed
axis nearest to it.  A query looks under its ``probes`` nearest axes in every
table, and what it finds is ranked by the exact cosine of the original vectors.
A query that finds fewer than ``k`` is compared with all vectors.

A bucket is cut into cells of bounded size on both sides, so that one which
holds much of the data is the work of many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.session import written

TABLES, PROBES = 4, 20
CELL_ROWS = 8192


def _rotated(unit: np.ndarray, table: int) -> np.ndarray:
    size = 1 << max(0, unit.shape[1] - 1).bit_length()
    out = np.zeros((len(unit), size))
    out[:, : unit.shape[1]] = unit
    random = np.random.default_rng(table)
    for _ in range(3):
        out *= random.choice([-1.0, 1.0], size)
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            step *= 2
        out /= np.sqrt(size)
    return out


def _hashed(tables: range, probes: int):
    """One row per vector, table and axis: the ``probes`` nearest ones."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                if not part.num_rows:
                    continue
                vectors = np.array(part.column("embedding").to_pylist(), np.float64)
                # Scaled first, so that squares neither overflow nor vanish.
                unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                for table in tables:
                    turned = _rotated(unit, table)
                    both = np.concatenate([turned, -turned], axis=1)
                    n = min(probes, both.shape[1])
                    axes = np.argsort(-both, axis=1, kind="stable")[:, :n]
                    rows = part.take(pa.array(np.repeat(np.arange(part.num_rows), n)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(axes.size, table)), pa.array(axes.ravel()), *rows.columns],
                                                     names=["table", "axis", "vec_id", "embedding"])
    return hashed


def _best(k: int):
    """The ``k`` nearest vectors of one cell for each of its queries."""

    def best(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        queries, rows = queries.drop_duplicates("vec_id"), rows.drop_duplicates("vec_id")
        if len(queries) and len(rows):
            ids, x = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(np.float64)
            q = np.stack(queries["embedding"]).astype(np.float64)
            x_norm, q_norm = np.sqrt((x * x).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
            for low in range(0, len(q), 256):
                near = (q[low: low + 256] / q_norm[low: low + 256, None]) @ (x / x_norm[:, None]).T
                for i, query in enumerate(queries["vec_id"].to_numpy()[low: low + 256]):
                    near[i, ids == query] = -np.inf
                    least = np.partition(near[i], -k)[-k] if len(ids) > k else -2.0
                    few = np.flatnonzero(near[i] >= max(least, -2.0) - 1e-9)
                    # Summed row by row, equal vectors get equal scores.
                    exact = (x[few] * q[low + i]).sum(axis=1) / (x_norm[few] * q_norm[low + i])
                    order = np.lexsort((ids[few], -exact))[:k]
                    out["query_id"] += [query] * len(order)
                    out["vec_id"] += ids[few][order].tolist()
                    out["score"] += exact[order].tolist()
        return pd.DataFrame(out)

    return best


def _found(queries: DataFrame, vectors: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    """(query_id, vec_id, score): the best ``k`` of every cell."""
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"table long, axis long, vec_id {kind}, embedding array<double>"
    filed = written(vectors.mapInArrow(_hashed(range(tables), 1), schema), "neighbours")
    asked = written(queries.mapInArrow(_hashed(range(tables), probes), schema), "neighbours")

    def cells(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("table", "axis").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias(name))

    # At most one row per table and axis.
    grid = F.broadcast(cells(filed, "across").join(cells(asked, "down"), ["table", "axis"]))

    def placed(df: DataFrame, own: str, other: str, own_cell: str, other_cell: str) -> DataFrame:
        return (df.join(grid, ["table", "axis"])
                .withColumn(own_cell, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
                .withColumn(other_cell, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("table", "axis", "i", "j", "vec_id", "embedding"))

    keys = ["table", "axis", "i", "j"]
    return (placed(asked, "down", "across", "i", "j").groupBy(*keys)
            .cogroup(placed(filed, "across", "down", "j", "i").groupBy(*keys))
            .applyInPandas(_best(k), f"query_id {kind}, vec_id {kind}, score double"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows nearest to each query, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length.  Rows with
    a null id, and vectors that are null, empty, zero or hold a null or
    non-finite component, take no part.  Ties go to the smaller ``vec_id``;
    of rows with one ``vec_id`` one counts.
    """
    number = F.col("embedding").cast("array<double>")
    usable = vectors.select("vec_id", number.alias("embedding"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    rows, queries = usable.select("vec_id", "embedding"), usable.where("asks").select("vec_id", "embedding")
    found = written(_found(queries, rows, k, tables, probes).distinct(), "neighbours")
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = written(queries.join(enough, queries["vec_id"] == enough["query_id"], "left_anti"), "neighbours")
    if not short.isEmpty():
        every_axis = 1 << 62
        found = found.unionByName(_found(short, rows, k, 1, every_axis)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
