"""Exact search for the largest inner products.

Vectors are ranked by length and cut into lanes of consecutive ranks.  A first
look at the longest vectors gives every query a score that its results must
reach; by the Cauchy-Schwarz inequality that rules out all lanes from the
first whose vectors are too short, and a query travels only to the others.
Within a lane, vectors are met in order of falling length.  Rotated onto the
principal axes of the table, most of a product lies in the leading axes, so
their partial sum plus the product of the two remaining lengths bounds the
score from above.  Only pairs whose bound reaches the query's current score
are multiplied out, in whole numbers.

Components are first scaled and rounded down to whole numbers, so scores are
exact and do not depend on the order of additions.

Defined results: rows without an id, and vectors that are NULL or hold a NULL
or non-finite component, take no part.  A shorter vector counts as padded with
zeros.  Ties go to the smaller id.  A query never meets a row with its own id.
Rows that repeat an id are candidates each on their own; repeated queries are
answered once per different vector.  A score beyond 64 bits is given as the
nearest 64-bit number.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestwise.llm.ranking import ranked

LANE = 1 << 14
_BLOCK = 1024
_QUERIES = 256
_BOUNDS = 4096
#: The leading axes hold this share of all squared lengths.
_ENERGY = 0.75
#: Allowance for rounding in the bounds, relative to the lengths.
_SLACK = 1e-9
_EXACT = float(1 << 53)


def _whole(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """The scaled, rounded vectors of an Arrow list column, one per row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    sizes = np.diff(vectors.offsets.to_numpy())
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _products(a: np.ndarray, b: np.ndarray, small: bool) -> np.ndarray:
    """Row-wise inner products of whole numbers; ``small`` promises that
    doubles hold them exactly."""
    if small:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    limit = (1 << 63) - 1
    return np.array([max(-limit, min(limit, sum(int(x) * int(y) for x, y in zip(p, q))))
                     for p, q in zip(a.tolist(), b.tolist())], np.int64)


def principal_axes(vectors: DataFrame, width: int, scale: float) -> tuple[np.ndarray, int]:
    """An orthogonal matrix whose columns are the table's principal axes, the
    strongest first, and the number of leading ones.  Tasks add up products of
    components; only the sums, ``width`` squared, reach the driver."""
    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _whole(batch.column("vector"), width, scale)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)),
                                          pa.array(total.ravel())], ["cell", "value"])

    total = np.zeros(width * width)
    for row in vectors.select("vector").mapInArrow(moments, "cell long, value double") \
            .groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[row["cell"]] = row["value"]
    strength, axes = np.linalg.eigh(total.reshape(width, width))
    held = np.cumsum(np.maximum(strength[::-1], 0))
    leading = int(np.searchsorted(held, _ENERGY * held[-1])) + 1
    return np.ascontiguousarray(axes[:, ::-1]), min(leading, width)


class _Lane:
    """The vectors of one lane, by falling length, turned onto the axes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, leading: int):
        self.ids, self.vectors = ids, vectors
        self.lengths = _lengths(vectors)
        self.axes, self.leading = axes, leading
        self.head, self.rest = self.turn(vectors)

    def turn(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = vectors @ self.axes
        return turned[:, :self.leading], _lengths(turned[:, self.leading:])

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows of the lane for each query, of those that score
        ``least`` or more: query number, id and score."""
        head, rest = self.turn(queries)
        lengths = _lengths(queries)
        small = not len(lengths) or lengths.max() * self.lengths[0] < _EXACT
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        for low in range(0, len(self.ids), _BLOCK):
            part = slice(low, low + _BLOCK)
            open_ = np.flatnonzero(lengths * self.lengths[low] * (1 + _SLACK) >= least)
            if not len(open_):
                break
            bound = head[open_] @ self.head[part].T + np.outer(rest[open_], self.rest[part]) \
                + _SLACK * np.outer(lengths[open_], self.lengths[part])
            q, v = np.nonzero((bound >= least[open_, None]) &
                              (self.ids[part] != ids[open_, None]))
            q, v = open_[q], v + low
            # Pairs are multiplied out in slices, so that memory stays bounded.
            scores = [_products(queries[q[a:a + 65536]], self.vectors[v[a:a + 65536]], small)
                      for a in range(0, len(q), 65536)]
            if not scores:
                continue
            best = [np.concatenate(pair) for pair in
                    zip(best, (q, self.ids[v], np.concatenate(scores)))]
            best = _top(*best, k)
            least = np.maximum(least, _last_score(best, len(ids), k))
        return best

    def reached(self, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """The score of each query's ``k``-th best row of the lane."""
        return _last_score(self.search(ids, queries, np.full(len(ids), -np.inf), k), len(ids), k)


def _last_score(best: tuple[np.ndarray, np.ndarray, np.ndarray], size: int,
                k: int) -> np.ndarray:
    """Score of each query's ``k``-th row in ``best``, minus infinity without one."""
    out = np.full(size, -np.inf)
    full = np.flatnonzero(np.bincount(best[0], minlength=size) == k)
    out[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
    return out


def _top(query: np.ndarray, ids: np.ndarray, scores: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[place < k]
    return query[place < k], ids[order], scores[order]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Cut a batch where the lane changes, or queries follow vectors."""
    lane = batch.column("lane").to_numpy()
    asks = batch.column("asks").to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero((np.diff(lane) != 0) | (asks[1:] != asks[:-1])) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(lane)]):
        if b > a:
            yield int(lane[a]), bool(asks[a]), batch.slice(a, b - a)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
                 id_column: str = "vec_id", vector_column: str = "embedding",
                 lane_size: int = LANE) -> DataFrame:
    """For each row that ``is_query`` marks, the ``k`` other rows of
    ``vectors`` with the largest inner product: query_id, rank, vec_id, score."""
    item = F.col(vector_column)
    usable = F.col(id_column).isNotNull() & item.isNotNull() & F.forall(
        item, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    table = vectors.where(usable).select(F.col(id_column).cast("long").alias("id"),
                                         item.alias("vector"), F.coalesce(is_query, F.lit(False))
                                         .alias("asks"))
    kind = table.schema["vector"].dataType.simpleString()
    width = table.agg(F.max(F.size("vector"))).first()[0] or 1
    axes, leading = principal_axes(table, width, scale)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = _lengths(_whole(batch.column("vector"), width, scale))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths)],
                                             [*batch.schema.names, "length"])

    measured = table.mapInArrow(measure, f"id long, vector {kind}, asks boolean, length double")
    table = ranked(measured, F.desc("length"), F.asc("id"), out="place") \
        .withColumn("lane", F.floor((F.col("place") - 1) / lane_size))

    # The _BLOCK longest vectors go to every task, and so do at most _BOUNDS
    # lengths at which lanes begin.
    first = table.where(F.col("place") <= _BLOCK).select("place", "id", "vector").toArrow()
    first = first.sort_by("place")
    longest = partial(_Lane, first["id"].to_numpy(), _whole(first["vector"], width, scale), axes,
                      leading)
    lanes = (table.agg(F.max("lane")).first()[0] or 0) + 1
    step = -(-lanes // _BOUNDS)
    begins = table.where((F.col("place") - 1) % (lane_size * step) == 0).select("place", "length") \
        .orderBy("place").collect()
    begins = np.array([row["length"] for row in begins])

    def aim(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = longest()
        for batch in batches:
            ids = batch.column("id").to_numpy()
            queries = _whole(batch.column("vector"), width, scale)
            least = np.full(len(ids), -np.inf)
            for a in range(0, len(ids), _QUERIES):
                part = slice(a, a + _QUERIES)
                least[part] = start.reached(ids[part], queries[part], k)
            reach = _lengths(queries)[:, None] * begins * (1 + _SLACK) >= least[:, None]
            last = np.minimum(reach.sum(axis=1) * step, lanes) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(least), pa.array(last)],
                ["id", "vector", "least", "last"])

    queries = table.where("asks").select("id", "vector").distinct() \
        .mapInArrow(aim, f"id long, vector {kind}, least double, last long") \
        .where("last >= 0").select(
            F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("lane"),
            F.lit(True).alias("asks"), F.xxhash64("vector").alias("place"), "id", "vector", "least")
    met = table.select("lane", F.lit(False).alias("asks"), "place", "id", "vector",
                       F.lit(None).cast("double").alias("least")).unionByName(queries)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, lane = None, [], None
        for batch in batches:
            for number, asks, run in _runs(batch):
                if number != now:
                    now, parts, lane = number, [], None
                ids = run.column("id").to_numpy()
                rows = _whole(run.column("vector"), width, scale)
                if not asks:
                    parts.append((ids, rows))
                    continue
                if lane is None:
                    lane = _Lane(*map(np.concatenate, zip(*parts)), axes, leading)
                    parts = []
                least, version = run.column("least").to_numpy(), run.column("place").to_numpy()
                for a in range(0, len(ids), _QUERIES):
                    part = slice(a, a + _QUERIES)
                    query, found, scores = lane.search(ids[part], rows[part], least[part], k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[part][query]), pa.array(version[part][query]),
                         pa.array(found), pa.array(scores)],
                        ["query_id", "version", "vec_id", "score"])

    found = met.repartition("lane").sortWithinPartitions("lane", "asks", "place") \
        .mapInArrow(search, "query_id long, version long, vec_id long, score long")
    order = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
