"""Exact nearest vectors by inner product, searched best first in M-trees.

Inner product is no metric, but becomes one with an added component: every candidate x gets sqrt(M^2 - |x|^2), M being
the largest norm, and every query 0. Then the squared distance is |q|^2 + M^2 - 2 q.x, so the nearest candidates have
the highest products.

Vectors are indexed where they lie: each task builds trees over blocks of its rows. A node is a page with a centre, a
covering radius and its distance to the parent's centre. The search opens the page that could hold the best product
first. The triangle inequality and the stored distances rule out pages and vectors before their own distance is
computed. Queries meet the trees in blocks, and the results of all trees are merged. Both are shuffled to where they
meet: the copies of all queries grow with the number of trees too, so they would be too many to broadcast.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borderstar.llm.staging import frame, partitions, staged

PAGE = 128
FANOUT = 16
#: Whole numbers up to this size are exact as floating-point numbers.
EXACT = 1 << 53
LONG = (1 << 63) - 1
TREE_ROWS = 16384
QUERY_ROWS = 1024


class Tree(NamedTuple):
    """Nodes and vectors of one tree. Node 0 is the root; a leaf's range is of vectors, another's of nodes."""

    centres: np.ndarray
    radii: np.ndarray
    parent_distance: np.ndarray
    leaf: np.ndarray
    start: np.ndarray
    end: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    centre_distance: np.ndarray


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=-1))


def build_tree(ids: np.ndarray, vectors: np.ndarray, largest: float) -> Tree:
    """Bulk-loads a tree of whole-number vectors whose norms don't exceed ``largest``.

    A page that is too full is dealt to the nearest of some of its own vectors; equal vectors are dealt out evenly.
    """
    rng = np.random.default_rng(len(ids))
    lifted = np.column_stack((vectors, np.sqrt(np.maximum(largest**2 - (vectors**2).sum(axis=1), 0))))
    order, nodes, at = [], [(np.arange(len(ids)), lifted.mean(axis=0), 0.0)], 0
    table = []
    while at < len(nodes):
        rows, centre, parent_distance = nodes[at]
        far = _distances(lifted[rows], centre)
        if len(rows) <= PAGE:
            start = sum(map(len, order))
            order.append(rows)
            table.append((centre, far.max(initial=0), parent_distance, True, start, start + len(rows)))
        else:
            pivots = lifted[rng.choice(rows, FANOUT, replace=False)]
            near = np.argmin((pivots**2).sum(axis=1) - 2 * lifted[rows] @ pivots.T, axis=1)
            if np.bincount(near).max() > 0.9 * len(rows):
                near = np.argsort(np.argsort(far, kind="stable")) * FANOUT // len(rows)
            groups = [rows[near == g] for g in range(FANOUT) if (near == g).any()]
            table.append((centre, far.max(), parent_distance, False, len(nodes), len(nodes) + len(groups)))
            for group in groups:
                own = lifted[group].mean(axis=0)
                nodes.append((group, own, float(_distances(own, centre))))
        at += 1
    centres, radii, parents, leaf, start, end = (np.array(c) for c in zip(*table))
    order = np.concatenate(order)
    own_centre = np.concatenate([np.full(e - s, i) for i, (s, e) in enumerate(zip(start, end)) if leaf[i]])
    return Tree(centres, radii, parents, leaf, start, end, ids[order], vectors[order], _distances(lifted[order], centres[own_centre]))


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> list[int]:
    """Inner products in whole numbers of any size; beyond the range of a long they count as its end."""
    whole = [int(x) for x in query.tolist()]
    return [max(-LONG, min(LONG, sum(int(x) * y for x, y in zip(v, whole)))) for v in vectors.tolist()]


def search(tree: Tree, query_id: int, query: np.ndarray, k: int, largest: float) -> list[tuple[int, int]]:
    """The ``k`` highest products with vectors of other ids: ``(score, -vec_id)``, best first."""
    lifted = np.append(query, 0.0)
    size = float(query @ query) + largest**2
    error = (len(query) + 8) * 2.0**-50  # bounds the rounding of sums over the components, relative to their size
    rounded = size >= EXACT
    best: list[tuple[int, int]] = []  # a heap with the worst on top

    def reach() -> float:
        """The distance beyond which nothing can enter the result; rounding errors stay within the added slack."""
        if len(best) < k or best[0][0] == -LONG:
            return np.inf
        return np.sqrt(max(size - 2 * best[0][0], 0.0) + error * size) * (1 + 1e-9) + error * np.sqrt(size) + 1e-4

    distance = float(_distances(tree.centres[0], lifted))
    open_pages = [(max(distance - tree.radii[0], 0.0), 0, distance)]
    while open_pages:
        least, node, distance = heapq.heappop(open_pages)
        limit = reach()
        if least > limit:
            break
        rows = slice(tree.start[node], tree.end[node])
        if tree.leaf[node]:
            near = np.flatnonzero(np.abs(distance - tree.centre_distance[rows]) <= limit) + tree.start[node]
            scores = tree.vectors[near] @ query
            if len(best) == k:
                likely = scores >= best[0][0] - error * size * rounded
                near, scores = near[likely], scores[likely]
            exact = _exact_scores(tree.vectors[near], query) if rounded else scores.tolist()
            for score, vec_id in zip(exact, tree.ids[near].tolist()):
                if vec_id != query_id:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (int(score), -vec_id))
        else:
            near = np.abs(distance - tree.parent_distance[rows]) - tree.radii[rows] <= limit
            children = np.flatnonzero(near) + tree.start[node]
            for child, far in zip(children.tolist(), _distances(tree.centres[children], lifted).tolist()):
                if far - tree.radii[child] <= limit:
                    heapq.heappush(open_pages, (max(far - tree.radii[child], 0.0), child, far))
    return sorted(best, reverse=True)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For every row of ``vectors(vec_id, embedding, ...)`` that is a query, the ``k`` best among all other rows.

    Components are multiplied by ``scale`` and rounded down, and the score is the whole-number inner product, exact for
    components of any size; products beyond the range of a long count as its end. Returns
    ``query_id, rank, vec_id, score``, ties going to the smaller id; fewer than ``k`` rows if there are fewer others.
    Rows without an id, and vectors that are null, or hold nulls, infinities or NaN, take no part. Shorter vectors are
    padded with zeros. Of query rows with the same id one is searched for.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = valid.select(F.col("vec_id").cast("long"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    bounds = rows.agg(F.max(F.sqrt(square)).alias("norm"), F.max(F.size("v")).alias("width")).first()
    largest, width = (bounds["norm"] or 0.0) * (1 + 1e-12), bounds["width"] or 0
    slots = partitions(spark)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            for i in range(0, len(batch), TREE_ROWS):
                held.append(batch.iloc[i : i + TREE_ROWS])
                if sum(map(len, held)) >= TREE_ROWS:
                    yield tree_row(pd.concat(held))
                    held = []
        if held:
            yield tree_row(pd.concat(held))

    def tree_row(own: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(own["vec_id"].to_numpy(), _matrix(own["v"], width), largest)
        return frame([(pickle.dumps(tuple(tree)),)], "tree binary")

    def block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), QUERY_ROWS):
                own = batch.iloc[i : i + QUERY_ROWS]
                yield frame([(pickle.dumps((own["vec_id"].to_numpy(), _matrix(own["v"], width))),)], "queries binary")

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree_bytes, query_bytes in zip(batch["tree"], batch["queries"]):
                tree, (ids, queries) = Tree(*pickle.loads(tree_bytes)), pickle.loads(query_bytes)
                found = [(q, -v, s) for q, x in zip(ids.tolist(), queries) for s, v in search(tree, q, x, k, largest)]
                yield frame(found, "query_id long, vec_id long, score long")

    slot = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(slots)).cast("int").alias("slot")
    trees = staged(rows.select("vec_id", "v").mapInPandas(index, "tree binary").select(slot, "tree"), "metric-trees")
    asked = rows.where("is_query").groupBy("vec_id").agg(F.min("v").alias("v"))
    blocks = staged(asked.mapInPandas(block, "queries binary"), "query-blocks")
    everywhere = blocks.crossJoin(F.broadcast(trees.select("slot").distinct()))
    found = trees.join(everywhere.hint("merge"), "slot").select("tree", "queries").mapInPandas(answer, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
