"""Nearest vectors by inner product, with a navigable small-world graph per shard.

Vectors are dealt to shards of bounded size. Each shard holds a layered proximity graph in
flat neighbour arrays: an upper layer keeps a sixteenth of the nodes below it, and a node's
neighbours are near ones that lie in different directions. Every block of queries searches
every shard, and the shards' results are merged.

Nodes are linked by inner product too, and the upper layers hold the longest vectors: those are
the likely answers where lengths differ. Equal vectors are one node that knows its least ids, so repeated
vectors neither cut the graph apart nor fill it.

NULL or zero vectors, those with NULL or non-finite components and those of another length
than most take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spcflow.session import materialize

SHARD_ROWS = 8_192
QUERY_BLOCK = 1_024
LINKS = 16  # links a node chooses in a layer; with those that others add, at most three times as many
CHOICES = 48
LAYER_SHARE = 16
BEAM = 144
EXPANDED_TOGETHER = 4


def chosen_links(points: np.ndarray) -> np.ndarray:
    """Flat neighbour array of one layer, padded with -1. From its nearest points each node
    takes those that are nearer to it than to a neighbour already taken, then links both ways."""
    n = len(points)
    links = np.full((n, 3 * LINKS), -1, np.int32)
    count = min(CHOICES, n - 1)
    if count < 1:
        return links
    for start in range(0, n, 256):
        block = np.arange(start, min(n, start + 256))
        near = points[block] @ points.T
        near[np.arange(len(block)), block] = -np.inf
        order = np.argpartition(-near, count - 1, axis=1)[:, :count]
        score = np.take_along_axis(near, order, 1)
        rank = np.argsort(-score, axis=1)
        order, score = np.take_along_axis(order, rank, 1), np.take_along_axis(score, rank, 1)
        around = points[order]
        between = around @ around.swapaxes(1, 2)
        taken = np.zeros((len(block), count), bool)
        for j in range(count):
            hidden = (taken & (between[:, j] > score[:, j, None])).any(axis=1)
            taken[:, j] = ~hidden & (taken.sum(axis=1) < LINKS)
        rank = np.argsort(~taken, axis=1, kind="stable")[:, :LINKS]
        links[block, :rank.shape[1]] = np.where(np.take_along_axis(taken, rank, 1), np.take_along_axis(order, rank, 1), -1)
    source, target = np.repeat(np.arange(n), LINKS), links[:, :LINKS].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-np.einsum("ed,ed->e", points[source], points[target]), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    room = place < 2 * LINKS
    links[target[room], LINKS + place[room]] = source[room]
    return links


def built_graph(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Layers of a shard, from all nodes up to a few; a layer holds the first nodes."""
    points = vectors.astype(np.float32)
    sizes = [len(points)]
    while sizes[-1] > 2 * LAYER_SHARE:
        sizes.append(-(-sizes[-1] // LAYER_SHARE))
    return {"sizes": np.array(sizes, np.int32), "links": np.concatenate([chosen_links(points[:n]) for n in sizes])}


def searched(vectors: np.ndarray, sizes: np.ndarray, links: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """The k best nodes found for each query (-1 where there are fewer)."""
    points, asked = vectors.astype(np.float32), queries.astype(np.float32)
    layers = np.split(links, np.cumsum(sizes)[:-1])
    everyone = np.arange(len(asked))

    def scores(nodes: np.ndarray) -> np.ndarray:
        return np.where(nodes >= 0, np.einsum("qnd,qd->qn", points[nodes], asked), -np.inf)

    top = asked @ points[:sizes[-1]].T
    at, best = top.argmax(axis=1), top.max(axis=1)
    for layer in layers[-2:0:-1]:
        moving = True
        while moving:
            near = layer[at]
            score = scores(near)
            step = score.argmax(axis=1)
            better = score[everyone, step] > best
            at, best = np.where(better, near[everyone, step], at), np.where(better, score[everyone, step], best)
            moving = better.any()
    beam = max(BEAM, 2 * k)
    nodes = np.full((len(asked), beam), -1, np.int64)
    value = np.full((len(asked), beam), -np.inf, np.float32)
    open_ = np.zeros((len(asked), beam), bool)
    nodes[:, 0], value[:, 0], open_[:, 0] = at, best, True
    seen = np.zeros((len(asked), len(points) + 1), bool)  # the last column takes the padding
    seen[everyone, at] = True
    while open_.any():
        first = np.argsort(~open_, axis=1, kind="stable")[:, :EXPANDED_TOGETHER]
        chosen = np.take_along_axis(open_, first, 1)
        np.put_along_axis(open_, first, False, 1)
        near = np.where(chosen[:, :, None], layers[0][np.take_along_axis(nodes, first, 1)], -1).reshape(len(asked), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[everyone[:, None], near]] = -1
        seen[everyone[:, None], near] = True
        seen[:, -1] = False
        nodes, value = np.concatenate([nodes, near], 1), np.concatenate([value, scores(near)], 1)
        open_ = np.concatenate([open_, near >= 0], 1)
        kept = np.argsort(-value, axis=1, kind="stable")[:, :beam]
        nodes, value, open_ = (np.take_along_axis(x, kept, 1) for x in (nodes, value, open_))
    return np.where(np.isfinite(value), nodes, -1)[:, :k]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows that take part."""
    v = F.col("embedding").cast("array<double>")
    fine = (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.where(F.col("embedding").isNotNull() & fine).select("vec_id", v.alias("embedding"))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def index_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """A row per shard with its graph as flat arrays. Each distinct vector keeps its k + 1 least ids."""
    order = Window.partitionBy("embedding").orderBy("vec_id")
    kept = materialize(vectors.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place"),
                       "distinct-vectors")
    shards = max(1, -(-kept.count() // SHARD_ROWS))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        held, node = np.unique(np.stack(frame["embedding"]), axis=0, return_inverse=True)
        mix = np.random.default_rng(len(held)).permutation(len(held))
        # Longest first; about equal lengths stay in random order.
        size = np.linalg.norm(held[mix], axis=1)
        mix = mix[np.argsort(-np.round(size / size.max(), 2), kind="stable")]
        graph = built_graph(held[mix])
        rows = frame.assign(node=np.argsort(mix)[node.ravel()]).sort_values(["node", "vec_id"])
        return pd.DataFrame({"shard": frame["shard"].iloc[:1], "vectors": [held[mix].tobytes()], "dimension": held.shape[1],
                             "sizes": [graph["sizes"].tobytes()], "links": [graph["links"].tobytes()],
                             "nodes": [rows["node"].to_numpy(np.int64).tobytes()],
                             "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()]})

    graphs = kept.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")).groupBy("shard").applyInPandas(
        build, "shard int, vectors binary, dimension int, sizes binary, links binary, nodes binary, ids binary")
    return materialize(graphs, "graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest found for each query among all vectors but its own id: query_id, rank, vec_id
    and score, the inner product in double precision. Ties go to the smaller vec_id."""
    graphs = index_vectors(usable(vectors), k)
    asked = usable(queries)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list("vec_id").alias("query_ids"), F.flatten(F.collect_list("embedding")).alias("asked"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                held = np.frombuffer(row.vectors).reshape(-1, row.dimension)
                questions = np.asarray(row.asked, float).reshape(-1, row.dimension)
                nodes, ids = np.frombuffer(row.nodes, np.int64), np.frombuffer(row.ids, np.int64)
                found = searched(held, np.frombuffer(row.sizes, np.int32),
                                 np.frombuffer(row.links, np.int32).reshape(-1, 3 * LINKS), questions, k + 1)
                query, place = np.nonzero(found >= 0)
                node = found[query, place]
                score = (held[node] * questions[query]).sum(axis=1)
                first, last = np.searchsorted(nodes, node), np.searchsorted(nodes, node, side="right")
                copies = last - first
                at = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies - first, copies)
                result = pd.DataFrame({"query_id": np.repeat(np.asarray(row.query_ids)[query], copies), "vec_id": ids[at],
                                       "score": np.repeat(score, copies)})
                result = result[result["query_id"] != result["vec_id"]].sort_values(
                    ["query_id", "score", "vec_id"], ascending=[True, False, True])
                yield result.groupby("query_id").head(k)

    # Each block of queries meets each shard in a task of its own.
    shards = graphs.select("shard").agg(F.collect_set("shard").alias("shards")).first()["shards"]
    pairs = asked.select("*", F.explode(F.array(*map(F.lit, shards)) if shards else F.array().cast("array<int>")).alias("shard"))
    found = materialize(pairs.join(graphs, "shard").repartition("shard", "block").mapInPandas(
        search, "query_id long, vec_id long, score double"), "found")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
