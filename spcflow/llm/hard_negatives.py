"""Hard negatives for contrastive training: rows of another label whose inner product with an
anchor comes close to that of a positive, but not too close.

Vectors are scaled to integers, so scores are exact and ties are real; ties go to the smaller
vec_id. All rows are dealt to shards of bounded size, and each shard holds a cover tree. One
more coordinate makes its vectors equally long, so inner products follow from distances, and a
node's covering radius bounds the inner products of all rows below it. A search visits leaves
from the best bound down, skips those whose bounds lie outside its window of scores or below
what it has, and compares every row of the others.

Each shard stays in one task, which reads the anchors in blocks from the shared folder.

Rows take no part with a NULL vec_id, label or vector, with a NULL or non-finite component, or
with another number of components than most. Scores are exact up to 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spcflow.llm.worker import bound_batches, shared_file
from spcflow.session import materialize

# Components that a shard holds: 8,192 rows of 64.
SHARD_VALUES = 1 << 19
ANCHOR_BLOCK = 512
LEAF_ROWS = 64
# Balls tried per node; what they don't cover stays together.
BALLS = 32
# Bounds are rounded; scores are whole numbers.
SLACK = 0.5


def lengthened(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Vectors with a coordinate that makes all as long as the longest, and that length squared."""
    size = np.einsum("nd,nd->n", vectors, vectors)
    return np.c_[vectors, np.sqrt(size.max() - size)], float(size.max())


def cover_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """A cover tree as flat arrays. Node i covers rows[first[i]:last[i]] within radius[i] of
    centre[i]; the radius a child may have halves from level to level. ``parent`` is -1 for the
    root, and parents come before their children."""
    rows = np.arange(len(points))
    distance = np.linalg.norm(points - points[0], axis=1)
    found = [(0, len(points), 0, float(distance.max()), -1)]
    allowed, leaf = [found[0][3]], []
    for i, (first, last, _, radius, _) in enumerate(found):
        leaf.append(last - first <= LEAF_ROWS or not radius)
        if leaf[i]:
            continue
        reach, left, at = allowed[i] / 2, rows[first:last].copy(), first
        children = []
        for _ in range(BALLS):
            if not len(left):
                break
            distance = np.linalg.norm(points[left] - points[left[0]], axis=1)
            near = distance <= reach
            if np.count_nonzero(near) > LEAF_ROWS // 4 or len(left) <= LEAF_ROWS:
                ball = left[near]
                rows[at:at + len(ball)] = ball
                children.append((at, at + len(ball), int(left[0]), float(distance[near].max()), i))
                at, left = at + len(ball), left[~near]
            else:
                # A row with few others around: try another one first.
                left = np.r_[left[1:], left[0]]
        if not children:
            leaf[i] = True
            continue
        if len(left):
            distance = np.linalg.norm(points[left] - points[left[0]], axis=1)
            rows[at:last] = left
            children.append((at, last, int(left[0]), float(distance.max()), i))
        found += children
        allowed += [reach] * len(children)
    first, last, centre, radius, parent = map(np.array, zip(*found))
    for a, b in zip(first[leaf], last[leaf]):
        rows[a:b].sort()  # rows come by vec_id, so that of equal scores the first wins
    return {"rows": rows, "first": first, "last": last, "centre": centre, "radius": radius, "parent": parent,
            "leaf": np.array(leaf)}


class Shard:
    """The rows of one shard, in order of vec_id, with their tree."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, tree: dict[str, np.ndarray]):
        self.ids, self.labels, self.vectors, self.tree = ids, labels, vectors, tree
        self.points, self.length = lengthened(vectors)

    def bounds(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product that each node's rows can have with each vector."""
        centre, radius = self.points[self.tree["centre"]], self.tree["radius"]
        total = np.einsum("qd,qd->q", asked, asked)[:, None] + self.length
        distance = np.sqrt(np.maximum(total - 2 * asked @ centre[:, :-1].T, 0))
        return ((total - (distance + radius) ** 2) / 2 - SLACK, (total - np.maximum(distance - radius, 0) ** 2) / 2 + SLACK)

    def best(self, ids: np.ndarray, labels: np.ndarray, asked: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
             same: bool) -> tuple[np.ndarray, np.ndarray]:
        """For each vector asked and each of its windows (low to high, a column each) the k rows
        with the highest scores inside, of the same label or of others: vec_ids and scores,
        the latter -inf where there are fewer."""
        least, most = self.bounds(asked)
        alive = np.ones(least.shape, bool)
        for node, parent in enumerate(self.tree["parent"]):
            inside = (most[:, node] >= low.min(axis=1)) & (least[:, node] <= high.max(axis=1))
            alive[:, node] = inside & (alive[:, parent] if parent >= 0 else True)
        leaves = np.flatnonzero(self.tree["leaf"])
        most = np.where(alive[:, leaves], most[:, leaves], -np.inf)
        order = np.argsort(-most, axis=1)
        found_ids = np.full((*low.shape, k), np.iinfo(np.int64).max)
        found = np.full((*low.shape, k), -np.inf)
        for turn in range(len(leaves)):
            bound = most[np.arange(len(asked)), order[:, turn]]
            # A window that holds k rows needs only what can be as good as its last one.
            wanted = (bound > -np.inf) & (bound >= found[:, :, -1].min(axis=1))
            if not wanted.any():
                break
            for leaf in np.unique(order[wanted, turn]):
                who = np.flatnonzero(wanted & (order[:, turn] == leaf))
                a, b = self.tree["first"][leaves[leaf]], self.tree["last"][leaves[leaf]]
                rows = self.tree["rows"][a:b]
                scores = asked[who] @ self.vectors[rows].T
                fits = (self.labels[rows] == labels[who, None]) == same
                scores[~fits | (self.ids[rows] == ids[who, None])] = -np.inf
                for w in range(low.shape[1]):
                    held = np.where((scores >= low[who, w, None]) & (scores <= high[who, w, None]), scores, -np.inf)
                    new_ids, new = [found_ids[who, w]], [found[who, w]]
                    for _ in range(min(k, len(rows))):
                        top = held.argmax(axis=1)
                        new.append(held[np.arange(len(who)), top][:, None])
                        new_ids.append(self.ids[rows[top]][:, None])
                        held[np.arange(len(who)), top] = -np.inf
                    new, new_ids = np.concatenate(new, 1), np.concatenate(new_ids, 1)
                    kept = np.lexsort((new_ids, -new))[:, :k]
                    found[who, w], found_ids[who, w] = (np.take_along_axis(x, kept, 1) for x in (new, new_ids))
        return found_ids, found


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector, each component the integer part of ``scale`` times it, of the
    rows that take part."""
    v = F.col("embedding").cast("array<double>")
    fine = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(v) > 0) & fine).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(v, lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def build_shards(rows: DataFrame) -> DataFrame:
    """A row per shard: its rows and its tree as flat arrays."""
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("d")).first()
    shards = max(1, -(-size["n"] * (size["d"] or 1) // SHARD_VALUES))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id")
        vectors = np.stack(frame["vector"])
        tree = cover_tree(lengthened(vectors)[0])
        return pd.DataFrame({
            "shard": frame["shard"].iloc[:1], "ids": [frame["vec_id"].to_numpy(np.int64).tobytes()],
            "labels": [frame["label"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
            **{name: [array.astype(TREE[name]).tobytes()] for name, array in tree.items()}})

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    columns = ", ".join(f"{name} binary" for name in ("ids", "labels", "vectors", *TREE))
    return materialize(dealt.groupBy("shard").applyInPandas(build, f"shard int, {columns}"), "cover-trees")


TREE = {"rows": np.int64, "first": np.int64, "last": np.int64, "centre": np.int64, "radius": np.float64, "parent": np.int64,
        "leaf": np.bool_}


def best_in_shards(shards: DataFrame, asked: DataFrame, k: int, same: bool) -> DataFrame:
    """The k best rows of every shard for each anchor and window in ``asked`` (a written table
    with vec_id, label, vector and the arrays low and high): anchor_id, window, vec_id, score."""
    files = asked.inputFiles()
    count = max(1, shards.select("shard").count())

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq

        for frame in frames:
            for row in frame.itertuples():
                ids = np.frombuffer(row.ids, np.int64)
                shard = Shard(ids, np.frombuffer(row.labels, np.int64), np.frombuffer(row.vectors).reshape(len(ids), -1),
                              {name: np.frombuffer(getattr(row, name), kind) for name, kind in TREE.items()})
                for uri in files:
                    system, path = shared_file(uri)
                    with system.open_input_file(path) as source:
                        for batch in pq.ParquetFile(source).iter_batches(ANCHOR_BLOCK):
                            if batch.num_rows:
                                yield answers(shard, batch.to_pandas(), k, same)

    def answers(shard: Shard, block: pd.DataFrame, k: int, same: bool) -> pd.DataFrame:
        anchors = block["vec_id"].to_numpy()
        vec_ids, scores = shard.best(anchors, block["label"].to_numpy(), np.stack(block["vector"]), np.stack(block["low"]),
                                     np.stack(block["high"]), k, same)
        anchor, window, place = np.nonzero(scores > -np.inf)
        return pd.DataFrame({"anchor_id": anchors[anchor], "window": window, "vec_id": vec_ids[anchor, window, place],
                             "score": scores[anchor, window, place].astype(np.int64)})

    found = shards.repartition(count, "shard").mapInPandas(search, "anchor_id long, window int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Negatives for each anchor and each of its nearest ``positives`` rows of the same label:
    the ``negatives`` best rows of other labels whose score is within ``window`` percent of the
    positive's. Columns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.

    ``anchors`` are rows of ``vectors`` (vec_id, embedding, label). Pairs without a negative in
    the window give no row; a positive with a negative score has no window.
    """
    bound_batches(vectors.sparkSession, 64 << 20)
    shards = build_shards(scaled(vectors, scale))
    everything = {"low": F.array(F.lit(-np.inf)), "high": F.array(F.lit(np.inf))}
    asked = materialize(scaled(anchors, scale).withColumns(everything), "anchors")
    near = materialize(best_in_shards(shards, asked, positives, True), "positives")
    # 100 * score between both percentages of the positive's score, in whole numbers.
    low, high = (F.floor(F.col("score") * part / 100) for part in window)
    low = F.when(low * 100 < F.col("score") * window[0], low + 1).otherwise(low)
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", low.cast("double").alias("low"), high.cast("double").alias("high")))).alias("w"))
    # Anchors with fewer positives get windows that hold nothing.
    padded = [F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get(F.col(f"w.{side}"), i), F.lit(none)))
              for side, none in (("low", np.inf), ("high", -np.inf))]
    asked = materialize(asked.drop("low", "high").join(windows, "vec_id").select(
        "vec_id", "label", "vector", padded[0].alias("low"), padded[1].alias("high")), "anchor-windows")
    far = best_in_shards(shards, asked, negatives, False)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return far.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor_id", "window"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
