"""Approximate nearest neighbours by cosine: a navigable small-world graph for each shard of the vectors.

A shard's nodes are numbered from the highest layer down, so layer ``l`` is the nodes below ``sizes[l]``
and its links are one flat array of ``sizes[l] * width`` node numbers (-1: none). Nodes are linked in
batches: a batch searches the graph so far, as queries do later, and takes its links from what it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.session import materialize

SHARD_ROWS = 4096
QUERY_ROWS = 2048
LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 96
BATCH = 256
#: Nodes that each query expands in one step.
STEP = 4


@dataclass
class Graph:
    """Unit vectors and, from the lowest layer up, each layer's links."""

    units: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, cosines) of the ``width`` nearest found for each query, nearest first; -1 pads."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes, _ = search_layer(self.units, layer, queries, nodes, 8)
        return search_layer(self.units, self.layers[0], queries, nodes, width)


def search_layer(units, links, queries, entries, width):
    """Best-first search of all queries in step, each keeping its ``width`` nearest nodes."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    seen[rows, entries] = True
    nodes = np.full((n, width), -1, np.int32)
    near = np.full((n, width), -np.inf, np.float32)
    nodes[:, : entries.shape[1]] = entries[:, :width]
    near[:, : entries.shape[1]] = np.where(entries >= 0, np.einsum("qed,qd->qe", units[entries], queries), -np.inf)[:, :width]
    open_ = nodes >= 0
    active = np.arange(n)
    while len(active):
        rank = np.where(open_[active], near[active], -np.inf)
        pick = np.argpartition(-rank, min(STEP, width - 1), axis=1)[:, :STEP]
        local = np.arange(len(active))[:, None]
        fresh = rank[local, pick] > -np.inf
        going = fresh.any(axis=1)
        if not going.all():
            active, pick, fresh = active[going], pick[going], fresh[going]
            local = np.arange(len(active))[:, None]
            if not len(active):
                break
        chosen = np.where(fresh, nodes[active[:, None], pick], -1)
        open_[active[:, None], pick] = False
        found = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[active[:, None], found]] = -1
        seen[active[:, None], found] = True
        cosines = np.einsum("qmd,qd->qm", units[found], queries[active])
        cosines[found < 0] = -np.inf
        all_near = np.concatenate([near[active], cosines], axis=1)
        all_nodes = np.concatenate([nodes[active], found], axis=1)
        all_open = np.concatenate([open_[active], found >= 0], axis=1)
        best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        near[active], nodes[active], open_[active] = all_near[local, best], all_nodes[local, best], all_open[local, best]
    order = np.argsort(-near, axis=1, kind="stable")
    return nodes[rows, order], near[rows, order]


def choose_links(units, nodes, near, links):
    """Of each row's candidates (nearest first) those closer to the row than to any taken before, then the rest."""
    between = np.einsum("qad,qbd->qab", units[nodes], units[nodes])
    taken = np.zeros(nodes.shape, bool)
    for i in range(nodes.shape[1]):
        hidden = ((between[:, i, :] > near[:, i, None]) & taken).any(axis=1)
        taken[:, i] = ~hidden & (nodes[:, i] >= 0) & (taken.sum(axis=1) < links)
    order = np.argsort(np.where(taken, 0, 1) + np.where(nodes >= 0, 0, 2), axis=1, kind="stable")[:, :links]
    return np.take_along_axis(nodes, order, axis=1)


def link_back(units, layer, sources, targets):
    """Add a link from every target to its source; a full node keeps the links it would choose anew."""
    sources, targets = np.repeat(sources, targets.shape[1]), targets.ravel()
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    near = np.einsum("ed,ed->e", units[sources], units[targets])
    order = np.lexsort((-near, targets))
    sources, targets = sources[order], targets[order]
    owners, first, counts = np.unique(targets, return_index=True, return_counts=True)
    place = np.arange(len(targets)) - np.repeat(first, counts)
    width = layer.shape[1]
    fresh = np.full((len(owners), min(width, counts.max(initial=1))), -1, np.int32)
    fits = place < fresh.shape[1]
    fresh[np.repeat(np.arange(len(owners)), counts)[fits], place[fits]] = sources[fits]
    nodes = np.concatenate([layer[owners], fresh], axis=1)
    for i in range(0, len(owners), BATCH):
        part, own = nodes[i : i + BATCH], owners[i : i + BATCH]
        near = np.where(part >= 0, np.einsum("qed,qd->qe", units[part], units[own]), -np.inf)
        order = np.argsort(-near, axis=1, kind="stable")
        part, near = np.take_along_axis(part, order, axis=1), np.take_along_axis(near, order, axis=1)
        layer[own] = choose_links(units, part, near, width)


def build_graph(units: np.ndarray, links: int = LINKS, seed: int = 0) -> tuple[Graph, np.ndarray]:
    """The graph over ``units`` and the order in which it numbers them."""
    n = len(units)
    heights = (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(links)).astype(int)
    order = np.argsort(-heights, kind="stable")
    units, heights = np.ascontiguousarray(units[order], np.float32), heights[order]
    sizes = [int((heights >= level).sum()) for level in range(heights[0] + 1)]
    layers = [np.full((size, links * (2 if level == 0 else 1)), -1, np.int32) for level, size in enumerate(sizes)]
    done = 1
    while done < n:
        size = min(BATCH, max(1, done // 2), n - done)
        size = min(size, next((s for s in sorted(sizes) if s > done), n) - done)  # one height a batch
        batch, own = np.arange(done, done + size), units[done : done + size]
        entries = np.zeros((size, 1), np.int32)
        for level in range(len(layers) - 1, -1, -1):
            if sizes[level] <= done:
                entries, _ = search_layer(units, layers[level], own, entries, 8)
                continue
            nodes, near = search_layer(units, layers[level], own, entries, BUILD_WIDTH)
            peers = own @ own.T  # the batch's own members are not in the graph yet
            np.fill_diagonal(peers, -np.inf)
            nodes = np.concatenate([nodes, np.broadcast_to(batch.astype(np.int32), peers.shape)], axis=1)
            near = np.concatenate([near, peers], axis=1)
            best = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_WIDTH]
            near, entries = np.take_along_axis(near, best, axis=1), np.take_along_axis(nodes, best, axis=1)
            entries[near == -np.inf] = -1
            layers[level][batch] = -1
            chosen = choose_links(units, entries, near, links)
            layers[level][batch[:, None], np.arange(chosen.shape[1])] = chosen
            link_back(units, layers[level], batch.astype(np.int32), chosen)
            entries = np.where(entries < done, entries, -1)[:, :8]
            entries[:, 0] = np.where(entries[:, 0] < 0, 0, entries[:, 0])
        done += size
    return Graph(units, layers), order


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(vec_id, vector) of the rows whose vector has only finite components and isn't zero or null."""
    values = F.col(embedding).cast("array<double>")
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector"))
    return rows.where(good & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())


def build_index(vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard: its vectors, their ids and the graph as flat arrays.

    Equal vectors are one node that keeps its ``k`` smallest different ids, which is all that a search for
    fewer can return. ``vectors`` has vec_id and vector; vectors of different lengths never share a shard.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    kept = vectors.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k)
    nodes = materialize(kept.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "nodes")
    sizes = {r["dim"]: r["count"] for r in nodes.groupBy(F.size("vector").alias("dim")).count().collect()}
    if not sizes:
        shards = F.lit(1)
    else:
        counts = F.create_map(*(F.lit(v) for dim, n in sizes.items() for v in (dim, -(-n // shard_rows))))
        shards = counts[F.size("vector")]
    shard = F.concat_ws("-", F.size("vector"), F.pmod(F.xxhash64(F.col("ids")[0]), shards))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ids", key=lambda c: c.str[0])
        original = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        scaled = original / np.abs(original).max(axis=1, keepdims=True)
        graph, order = build_graph(scaled / np.linalg.norm(scaled, axis=1, keepdims=True))
        ids = np.full((len(rows), k), np.iinfo(np.int64).max)
        for i, own in enumerate(rows["ids"].to_numpy()[order]):
            ids[i, : len(own)] = own
        return pd.DataFrame(
            {
                "shard": [rows["shard"].iloc[0]],
                "dim": [original.shape[1]],
                "vectors": [original[order].tobytes()],
                "ids": [ids.tobytes()],
                "sizes": [[len(layer) for layer in graph.layers]],
                "links": [b"".join(layer.tobytes() for layer in graph.layers)],
            }
        )

    schema = "shard string, dim int, vectors binary, ids binary, sizes array<int>, links binary"
    total = sum(-(-n // shard_rows) for n in sizes.values())
    sharded = nodes.withColumn("shard", shard).repartition(max(1, 2 * total), "shard")
    return materialize(sharded.groupBy("shard").applyInPandas(build, schema), "graph-index")


def load_shard(row, k: int) -> tuple[Graph, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(row.vectors).reshape(-1, row.dim)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    flat, layers, at = np.frombuffer(row.links, np.int32), [], 0
    for level, size in enumerate(row.sizes):
        width = LINKS * (2 if level == 0 else 1)
        layers.append(flat[at : at + size * width].reshape(size, width))
        at += size * width
    units = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
    return Graph(units, layers), vectors, np.frombuffer(row.ids, np.int64).reshape(-1, k)


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest other vectors, ties to the smaller id.

    The index must keep at least ``k + 1`` ids a node. Queries travel in packed blocks, each to every
    shard of its vector length; only the best ``k`` of a shard come back to be merged. An id that stands
    for several vectors is one answer, by the nearest of them, and one query.
    """
    kept = k + 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for dim, same in rows.groupby(rows["vector"].str.len()):
                for i in range(0, len(same), QUERY_ROWS):
                    part = same.iloc[i : i + QUERY_ROWS]
                    vectors = np.stack(part["vector"].to_numpy()).astype(np.float64)
                    yield pd.DataFrame(
                        {"dim": [dim], "query_ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "query_vectors": [vectors.tobytes()]}
                    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples(index=False):
                graph, vectors, ids = load_shard(row, kept)
                query_ids = np.frombuffer(row.query_ids, np.int64)
                wanted = np.frombuffer(row.query_vectors).reshape(-1, row.dim)
                for i in range(0, len(wanted), BATCH):
                    yield nearest(graph, vectors, ids, query_ids[i : i + BATCH], wanted[i : i + BATCH], k)

    blocks = queries.select("vec_id", "vector").distinct().mapInPandas(pack, "dim int, query_ids binary, query_vectors binary")
    shards = index.select("dim", "shard").distinct()
    pairs = blocks.join(shards, "dim").join(index.drop("dim"), "shard")
    found = pairs.mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """[queries, candidates] of ``vectors`` [queries, candidates, dim], in double precision."""
    a = queries / np.abs(queries).max(axis=-1, keepdims=True)  # else very large components overflow
    b = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return (a[:, None, :] * b).sum(axis=-1) / (np.sqrt((a * a).sum(axis=-1))[:, None] * np.sqrt((b * b).sum(axis=-1)))


def nearest(graph: Graph, vectors, ids, query_ids, queries, k: int) -> pd.DataFrame:
    """The ``k`` best ids of one shard for each query, scored on the original vectors."""
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    units = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
    nodes, _ = graph.search(units, SEARCH_WIDTH)
    nodes = nodes[:, : 4 * (k + 1)]
    scores = np.where(nodes >= 0, cosines(queries, vectors[nodes]), -np.inf)
    owners = np.repeat(query_ids, nodes.shape[1] * ids.shape[1])
    out = pd.DataFrame(
        {"query_id": owners, "vec_id": ids[nodes].ravel(), "score": np.repeat(scores.ravel(), ids.shape[1])}
    )
    out = out[(out["vec_id"] != np.iinfo(np.int64).max) & (out["score"] > -np.inf) & (out["vec_id"] != out["query_id"])]
    out = out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
