"""Approximate nearest neighbours by inner product, with a navigable small-world graph for each shard.

Vectors are dealt to shards at random. Each shard gets a hierarchical graph, stored as flat arrays of neighbours in one row
of a table. Blocks of queries then visit every shard, and each query's best results of all shards are merged. Graphs are built
and searched for many vectors at a time, so the work is done by matrix operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import settle

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
# Links of a node (twice as many on the lowest level), and how many candidates a search keeps while building and querying.
LINKS, BUILD_WIDTH, SEARCH_WIDTH = 16, 64, 128
# Inner products of unit vectors that differ by less are equal but for rounding.
ROUNDING = 1e-6


class Graph:
    """Levels of flat neighbour arrays over unit vectors; ``levels[i]`` has a row of links (-1: none) for each of the first nodes."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]):
        self.vectors, self.levels = vectors, levels

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Nodes are added in batches to each level that they reach: every level holds a sixteenth of the one below it."""
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        graph = cls(vectors, [])
        for level, size in reversed(list(enumerate(sizes))):
            links = np.full((size, LINKS if level else 2 * LINKS), -1, np.int32)
            done = 0
            while done < size:
                new = np.arange(done, min(size, done + max(4 * LINKS, min(done, 512))))
                near = np.repeat(new[None], len(new), 0)
                near = np.where(near == new[:, None], -1, near)
                if done:
                    entry = graph._enter(vectors[new], len(graph.levels))
                    entry = np.where(entry < done, entry, 0)
                    near = np.hstack([near, cls._search(vectors, links, vectors[new], entry, BUILD_WIDTH)[0]])
                links[new] = cls._choose(vectors, new, near, links.shape[1])
                cls._link_back(vectors, links, new)
                done = new[-1] + 1
            # A ring through all nodes keeps each of them within reach, also where many are equally near.
            ring = np.roll(np.arange(size, dtype=np.int32), -1)
            graph.levels.append(np.column_stack([links, np.where((links == ring[:, None]).any(1), -1, ring)]))
        return graph

    @staticmethod
    def _choose(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` links for each node: the nearest candidates that are no nearer to any link chosen before."""
        score = np.where(near >= 0, np.einsum("nkd,nd->nk", vectors[near], vectors[nodes]), -np.inf)
        keep = np.argsort(-score, axis=1, kind="stable")[:, :BUILD_WIDTH]
        near, score = np.take_along_axis(near, keep, 1), np.take_along_axis(score, keep, 1)
        between = vectors[near] @ vectors[near].transpose(0, 2, 1)
        chosen = np.zeros(near.shape, bool)
        for j in range(near.shape[1]):
            hidden = (chosen & (between[:, j] > score[:, j, None] + ROUNDING)).any(1)
            chosen[:, j] = ~hidden & (score[:, j] > -np.inf) & (chosen.sum(1) < count)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :count]
        links = np.where(np.take_along_axis(chosen, order, 1), np.take_along_axis(near, order, 1), -1)
        return np.pad(links, ((0, 0), (0, count - links.shape[1])), constant_values=-1)

    @classmethod
    def _link_back(cls, vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
        """Offer each new node to the nodes it links to."""
        source, target = np.repeat(new, links.shape[1]), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", vectors[source], vectors[target]), target))
        source, target = source[order], target[order]
        nodes, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        offered = np.full((len(nodes), links.shape[1]), -1, np.int32)
        fits = place < links.shape[1]
        offered[np.searchsorted(nodes, target[fits]), place[fits]] = source[fits]
        offered[(offered[:, :, None] == links[nodes][:, None]).any(2)] = -1
        links[nodes] = cls._choose(vectors, nodes, np.hstack([links[nodes], offered]), links.shape[1])

    @staticmethod
    def _search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best nodes found for each query (-1: none) with their scores, best first."""
        best = np.full((len(queries), width), -1, np.int32)
        score = np.full((len(queries), width), -np.inf, np.float32)
        opened = np.zeros((len(queries), width), bool)
        best[:, 0], score[:, 0] = entry, np.einsum("nd,nd->n", vectors[entry], queries)
        active = np.arange(len(queries))
        while len(active):
            b, s, o = best[active], score[active], opened[active]
            waiting = ~o & (b >= 0)
            going = waiting.any(1)
            active, b, s, o, waiting = active[going], b[going], s[going], o[going], waiting[going]
            if not len(active):
                break
            # Open the best two nodes not yet opened.
            for _ in range(2):
                at = waiting.argmax(1)
                rows = np.arange(len(active))
                found = np.where(waiting[rows, at, None], links[b[rows, at]], -1)
                more = found if _ == 0 else np.hstack([more, np.where((found[:, :, None] == more[:, None]).any(2), -1, found)])
                o[rows, at] = True
                waiting[rows, at] = False
            more = np.where((more[:, :, None] == b[:, None]).any(2), -1, more)
            fresh = np.where(more >= 0, np.einsum("nkd,nd->nk", vectors[more], queries[active]), -np.inf)
            b, s, o = np.hstack([b, more]), np.hstack([s, fresh]), np.hstack([o, np.zeros(more.shape, bool)])
            top = np.argsort(-s, axis=1, kind="stable")[:, :width]
            best[active], score[active], opened[active] = (np.take_along_axis(x, top, 1) for x in (np.where(s > -np.inf, b, -1), s, o))
        return best, score

    def _enter(self, queries: np.ndarray, levels: int) -> np.ndarray:
        """Where to start below the given number of upper levels."""
        entry = np.zeros(len(queries), np.int32)
        for links in self.levels[:levels]:
            entry = self._search(self.vectors, links, queries, entry, 8)[0][:, 0]
        return entry

    def nearest(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        entry = self._enter(queries, len(self.levels) - 1)
        return self._search(self.vectors, self.levels[-1], queries, entry, width)[0]


def _index_shard(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
    """One row with a shard's graph over its distinct vectors. Copies of a vector share a node."""
    shard = shard.sort_values("id")
    vectors, node = np.unique(np.stack(shard["vector"].to_numpy()), axis=0, return_inverse=True)
    order = np.random.default_rng(7).permutation(len(vectors))  # levels hold the first nodes, which must be any
    vectors, node = vectors[order], np.argsort(order)[node.ravel()]
    # One more coordinate makes all lengths equal, so that the largest inner product is the smallest distance.
    squares = (vectors**2).sum(1)
    unit = np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]) / np.sqrt(squares.max())
    graph = Graph.build(unit.astype(np.float32))
    by_node = np.argsort(node, kind="stable")
    row = {
        "size": key[0],
        "shard": key[1],
        "ids": shard["id"].to_numpy()[by_node].tobytes(),
        "copies": np.bincount(node, minlength=len(vectors)).tobytes(),
        "vectors": vectors.tobytes(),
        "levels": [level.tobytes() for level in graph.levels],
    }
    return pd.DataFrame([row])


def _search_shard(row, k: int) -> pd.DataFrame:
    """Each query's best results in one shard."""
    size = row["size"]
    vectors = np.frombuffer(row["vectors"]).reshape(-1, size)
    squares = (vectors**2).sum(1)
    unit = np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]) / np.sqrt(squares.max())
    levels, nodes = [], len(vectors)
    for level in reversed(row["levels"]):
        levels.insert(0, np.frombuffer(level, np.int32).reshape(nodes, -1))
        nodes //= LINKS
    queries = np.stack([np.asarray(q["vector"], np.float64) for q in row["queries"]])
    own = np.array([q["id"] for q in row["queries"]], np.int64)
    lengths = np.sqrt((queries**2).sum(1, keepdims=True))
    found = Graph(unit.astype(np.float32), levels).nearest(np.hstack([queries / lengths, np.zeros((len(queries), 1))]).astype(np.float32))
    query, place = np.nonzero(found >= 0)
    node = found[query, place]
    score = np.einsum("nd,nd->n", vectors[node], queries[query])
    # Of a vector's copies, only the k + 1 smallest ids can be among the k nearest (one may be the query itself).
    ids, copies = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["copies"], np.int64)
    taken, first = np.minimum(copies, k + 1)[node], (np.cumsum(copies) - copies)[node]
    at = np.repeat(first, taken) + np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
    out = pd.DataFrame({"query_id": own[np.repeat(query, taken)], "vec_id": ids[at], "score": np.repeat(score, taken)})
    out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out.groupby("query_id").head(k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` largest inner products found for each query.

    Ids are whole numbers; a candidate with the query's own id is left out, and ties go to the smaller id. Vectors that are
    null, empty, zero or have null or non-finite components take no part; only vectors of the same length are compared. Scores are
    exact, in double precision. Of the true neighbours a few in a hundred may be missed, and more if the vectors' lengths
    differ by a factor of two or more.
    """

    def valid(rows: DataFrame) -> DataFrame:
        found = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        usable = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x != 0)"
        return found.where("id is not null and vector is not null").where(usable).withColumn("size", F.size("vector"))

    indexed = valid(vectors)
    shards = max(1, -(-indexed.count() // SHARD_VECTORS))
    parts = indexed.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    schema = "size int, shard int, ids binary, copies binary, vectors binary, levels array<binary>"
    index = settle(parts.groupBy("size", "shard").applyInPandas(_index_shard, schema))
    asked = valid(queries)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    packed = asked.groupBy("size", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    visits = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(index, ["size", "shard"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                yield _search_shard(row, k)

    found = visits.mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(embeddings: DataFrame) -> DataFrame:
    """The 20 nearest vectors of every twentieth."""
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), 20)
