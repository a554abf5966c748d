"""Exact search for the largest inner products with a paged M-tree.

Inner products become distances by one extra coordinate that gives every
stored vector the same length: the nearest vector is then the one with the
largest product. The tree has three levels. Routing vectors at the top, more of
them in larger tables, deal the vectors out. Below each hang pages, each
with a stored vector as its centre and a covering radius; their number grows
with the table. A page keeps its vectors' distances to the centre, and its
centre's distance to the routing vector above.

Each query first searches the page nearest to it. What it finds there
bounds the rest: by the triangle inequality, stored distances then show which
pages, and which vectors in them, can hold nothing better. Queries travel in
blocks and meet vectors only under the keys of the pages that they must visit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.llm.tables import stored

#: Fewest and most routing vectors at the top of the tree.
ROUTES = (16, 1024)
#: Vectors whose pages are made together, vectors in a page and in a part of it.
BRANCH, PAGE, PART = 32_768, 512, 128
#: Queries that travel together.
BLOCK = 1024
#: Copies of the list of pages, so that many tasks share a crowded route.
LANES = 8
#: Bounds are loosened by this share, far above rounding errors.
SLACK = 1e-6
#: Components are whole numbers that floating point holds exactly.
LARGEST = 2.0**53


def _digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, rows, norms = [], [], []
        for key, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if not vector.is_valid or vector.values.null_count:
                continue
            x = vector.values.to_numpy(zero_copy_only=False).astype(float)
            if np.isfinite(x).all():
                whole = np.clip(np.floor(256 * x), -LARGEST, LARGEST)
                ids.append(key), rows.append(whole.astype("<i8").tobytes()), norms.append(float(whole @ whole))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.binary()), pa.array(norms, pa.float64())],
                                         ["vec_id", "vector", "norm"])


def _matrix(rows: list[bytes], width: int) -> np.ndarray:
    """One row for each vector, with zeros behind shorter ones."""
    if all(len(r) == 8 * width for r in rows):
        return np.frombuffer(b"".join(rows), "<i8").reshape(len(rows), width).astype(float)
    return np.array([np.pad(np.frombuffer(r, "<i8"), (0, width - len(r) // 8)) for r in rows], float).reshape(-1, width)


def _packed(x: np.ndarray) -> bytes:
    """The whole numbers of ``x`` in as few bytes each as they all fit in."""
    most = np.abs(x).max(initial=0)
    return x.astype("<i2" if most < 2**15 else "<i4" if most < 2**31 else "<i8").tobytes()


def _unpacked(data: bytes, rows: int, width: int) -> np.ndarray:
    if not data:
        return np.zeros((rows, width))
    return np.frombuffer(data, f"<i{len(data) // (rows * width)}").reshape(rows, width).astype(float)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers: in floating point where that is exact."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Space:
    """Distances where one more coordinate evens out the stored vectors' lengths."""

    def __init__(self, longest: float, width: int):
        self.longest, self.width = longest, width

    def between(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """From each stored vector of ``x`` to each of ``y``."""
        a, b = (np.sqrt(np.maximum(0, self.longest - (v * v).sum(axis=1))) for v in (x, y))
        return np.sqrt(np.maximum(0, 2 * self.longest - 2 * (x @ y.T + a[:, None] * b)))

    def asked(self, q: np.ndarray, y: np.ndarray) -> np.ndarray:
        """From each query of ``q`` to each stored vector of ``y``; queries
        have nothing in the extra coordinate."""
        return np.sqrt(np.maximum(0, (q * q).sum(axis=1)[:, None] + self.longest - 2 * (q @ y.T)))

    def least(self, far: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """How near a vector can be that lies between ``inner`` and ``outer``
        from a point which is ``far`` away."""
        return np.maximum(far - outer, inner - far) * (1 - SLACK) - SLACK * np.sqrt(self.longest)


def _routed(space: Space, routes: np.ndarray):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = space.between(_matrix(batch.column(1).to_pylist(), space.width), routes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(far.argmin(axis=1), pa.int32()), pa.array(far.min(axis=1)), *batch.columns], ["route", "far", "vec_id", "vector"])

    return route


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that follow each other below one routing vector, at most ``BRANCH``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        route = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(route)) + 1).tolist(), len(route)]
        for start, end in zip(cuts, cuts[1:]):
            if held and end > start and (held[0].column(0)[0].as_py() != route[start] or sum(map(len, held)) + end - start > BRANCH):
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


PAGES = ("route int, branch long, page long, centre binary, parent_far double, inner double, outer double, "
         "nearest double, farthest double, ids binary, vectors binary, far binary")


def _paged(space: Space):
    names = [c.split()[0] for c in PAGES.split(", ")]

    def page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for rows in _branches(batches):
            above, ids, vectors = rows["far"].to_numpy(), rows["vec_id"].to_numpy(), rows["vector"].to_pylist()
            x, branch, out = _matrix(vectors, space.width), number, []
            centres = np.random.default_rng(len(x)).choice(len(x), -(-len(x) // PAGE), replace=False)
            far = space.between(x, x[centres])
            home = far.argmin(axis=1)
            for c, centre in enumerate(centres):
                own = np.flatnonzero(home == c)
                own = own[np.argsort(far[own, c], kind="stable")]
                for at in range(0, len(own), PAGE):
                    part = own[at : at + PAGE]
                    d = far[part, c]
                    out.append((rows["route"][0].as_py(), branch, number, vectors[centre], above[centre], d[0], d[-1],
                                above[part].min(), above[part].max(), ids[part].tobytes(), _packed(x[part]), d.tobytes()))
                    number += 1
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=names).astype({"route": "int32"}), preserve_index=False)

    return page


def _chosen(space: Space, far: np.ndarray, inner: np.ndarray, outer: np.ndarray, reach: np.ndarray, first: bool) -> np.ndarray:
    """Which queries (rows) visit which balls (columns): at ``first`` the one
    with the nearest centre, later all that can hold something within ``reach``."""
    return far == far.min(axis=1, keepdims=True) if first else space.least(far, inner, outer) <= reach[:, None]


def _blocks(space: Space, routes: np.ndarray, inner: np.ndarray, outer: np.ndarray, first: bool):
    """Queries in blocks, once for each routing vector that they must look below."""
    used = np.flatnonzero(inner <= outer)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BLOCK):
                batch = whole.slice(at, BLOCK)
                ids, q, reach = batch.column(0).to_numpy(), _matrix(batch.column(1).to_pylist(), space.width), batch.column(2).to_numpy()
                far, lane = space.asked(q, routes[used]), (TaskContext.get().partitionId() + at // BLOCK) % LANES
                visits, out = _chosen(space, far, inner[used], outer[used], reach, first), []
                for r in np.flatnonzero(visits.any(axis=0)):
                    rows = np.flatnonzero(visits[:, r])
                    out.append((used[r], lane, ids[rows].tobytes(), _packed(q[rows]), far[rows, r].tobytes(), reach[rows].tobytes()))
                if out:
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(
                        out, columns=["route", "lane", "query_ids", "queries", "query_far", "reach"]).astype({"route": "int32", "lane": "int32"}), preserve_index=False)

    return block


def _visits(space: Space, first: bool):
    """The pages of a branch that each block of queries must search."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                ids, above, reach = np.frombuffer(r["query_ids"], np.int64), np.frombuffer(r["query_far"]), np.frombuffer(r["reach"])
                q = _unpacked(r["queries"], len(ids), space.width)
                nearest, farthest = (np.array([p[k] for p in r["pages"]]) for k in ("nearest", "farthest"))
                # distances to the shared parent spare those to most centres
                near = (space.least(above[:, None], nearest, farthest) <= reach[:, None]).any(axis=0)
                pages = [p for p, n in zip(r["pages"], near) if n]
                if not pages:
                    continue
                far = space.asked(q, _matrix([p["centre"] for p in pages], space.width))
                inner, outer = (np.array([p[k] for p in pages]) for k in ("inner", "outer"))
                chosen = _chosen(space, far, inner, outer, reach, first)
                for c in np.flatnonzero(chosen.any(axis=0)):
                    rows = np.flatnonzero(chosen[:, c])
                    out.append((pages[c]["page"], ids[rows].tobytes(), _packed(q[rows]), far[rows, c].tobytes(), reach[rows].tobytes()))
            if out:
                yield pa.RecordBatch.from_pandas(pd.DataFrame(
                    out, columns=["page", "query_ids", "queries", "query_far", "reach"]).astype({"page": "int64"}), preserve_index=False)

    return visit


def search_page(space: Space, ids, vectors, far, query_ids, queries, query_far, reach, k: int):
    """The ``k`` best vectors of one page for each query that has any within
    ``reach``: rows of query, vector and score. Lowers ``reach`` to the
    distance of each query's ``k``-th best."""
    own = (queries * queries).sum(axis=1) + space.longest
    starts = np.arange(0, len(ids), PART)
    bound = space.least(query_far[:, None], far[starts], far[np.minimum(starts + PART, len(ids)) - 1])
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    who = np.full((len(queries), k), np.iinfo(np.int64).max)
    for node in np.argsort(bound.min(axis=0), kind="stable"):
        rows = np.flatnonzero(bound[:, node] <= reach)
        if not len(rows):
            continue
        part = slice(starts[node], starts[node] + PART)
        score = _products(queries[rows], vectors[part])
        score[query_ids[rows][:, None] == ids[part]] = np.iinfo(np.int64).min
        names = np.concatenate([who[rows], np.broadcast_to(ids[part], score.shape)], axis=1)
        score = np.concatenate([best[rows], score], axis=1)
        order = np.lexsort((names, ~score), axis=1)[:, :k]
        best[rows], who[rows] = np.take_along_axis(score, order, 1), np.take_along_axis(names, order, 1)
        last = best[rows, k - 1]
        full = last > np.iinfo(np.int64).min
        near = np.sqrt(np.maximum(0, own[rows] - 2.0 * np.where(full, last, 0)))
        reach[rows] = np.where(full, np.minimum(reach[rows], near), reach[rows])
    row, place = np.nonzero(best > np.iinfo(np.int64).min)
    return query_ids[row], who[row, place], best[row, place]


def _search(space: Space, k: int, bounds: bool):
    """The best vectors of each page, or with ``bounds`` only how far the
    queries still have to look."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, asked = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["query_ids"], np.int64)
                reach = np.frombuffer(r["reach"]).copy()
                found = search_page(
                    space, ids, _unpacked(r["vectors"], len(ids), space.width), np.frombuffer(r["far"]), asked,
                    _unpacked(r["queries"], len(asked), space.width), np.frombuffer(r["query_far"]), reach, k)
                if bounds:
                    yield pa.RecordBatch.from_arrays([pa.array(asked), pa.array(reach)], ["vec_id", "reach"])
                else:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query its ``k`` largest inner products: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are its rows where
    ``is_query`` holds, and each is compared with every row of another id.
    Components count as ``floor(256 * x)``, at most 2**53 in size. Vectors that are null or hold a
    null, an infinity or a NaN take no part; shorter vectors end in zeros.
    With fewer than ``k`` others, all are returned. Repeated rows are
    candidates once each, and a repeated query is answered once.
    """
    rows = stored(
        vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        .mapInArrow(_digits, "vec_id long, vector binary, norm double"), "vectors")
    size = rows.agg(F.count("*").alias("rows"), F.max("norm").alias("norm"), F.max(F.octet_length("vector")).alias("bytes")).first()
    space = Space(size["norm"] or 0.0, (size["bytes"] or 0) // 8)
    top = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(int(np.clip(size["rows"] // BRANCH, *ROUTES)))
    routes = _matrix([bytes(r["vector"]) for r in top.select("vector").collect()] or [bytes(8 * space.width)], space.width)
    # of equal vectors only the smallest ids can be among the best, one more than k as a query skips its own
    among_equal = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = rows.select("vec_id", "vector", among_equal.alias("_place")).where(F.col("_place") <= k + 1).select("vec_id", "vector")
    order = ["route", "far", "vec_id"]
    pages = stored(
        candidates.mapInArrow(_routed(space, routes), "route int, far double, vec_id long, vector binary")
        .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_paged(space), PAGES), "pages")
    inner, outer = np.full(len(routes), np.inf), np.full(len(routes), -np.inf)
    for r in pages.groupBy("route").agg(F.min("nearest").alias("inner"), F.max("farthest").alias("outer")).collect():
        inner[r["route"]], outer[r["route"]] = r["inner"], r["outer"]
    branches = pages.groupBy("route", "branch").agg(
        F.collect_list(F.struct("page", "centre", "inner", "outer", "nearest", "farthest")).alias("pages")
    ).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))

    def searched(queries: DataFrame, first: bool, columns: str) -> DataFrame:
        blocks = queries.select("vec_id", "vector", "reach").mapInArrow(
            _blocks(space, routes, inner, outer, first), "route int, lane int, query_ids binary, queries binary, query_far binary, reach binary")
        visits = branches.join(blocks, ["route", "lane"]).select("pages", "query_ids", "queries", "query_far", "reach").mapInArrow(
            _visits(space, first), "page long, query_ids binary, queries binary, query_far binary, reach binary")
        return pages.select("page", "ids", "vectors", "far").join(visits, "page").drop("page").mapInArrow(_search(space, k, first), columns)

    asked = rows.join(vectors.where(is_query).select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    asked = stored(asked.dropDuplicates(["vec_id"]).select("vec_id", "vector"), "queries")
    known = searched(asked.withColumn("reach", F.lit(float("inf"))), True, "vec_id long, reach double")
    reach = stored(known.groupBy("vec_id").agg(F.min("reach").alias("reach")), "reach")
    found = searched(asked.join(reach, "vec_id"), False, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
