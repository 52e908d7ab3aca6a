"""Near-duplicate documents by weighted MinHash.

Documents are sets of five-word shingles weighted by TF-IDF. Improved consistent weighted
sampling draws signatures that agree with the probability of the weighted Jaccard
similarity; signatures are cut into bands, and texts that share a band are candidates.

Inside a band group every text is compared with every other, by their exact Jaccard
similarity, weighted or of the plain sets, whichever is larger. Large groups are cut into
blocks, and each pair of blocks is a unit of work of its own. No pairs are listed: a unit
returns how many links each text has and one text that it is connected with, and these are
joined into classes. Exact copies share one fingerprint and are never compared.

Words are runs of digits, ASCII letters (case folded) and non-ASCII characters; a text of
fewer than five words is one shingle. Texts without words match exact copies only. A NULL
text matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spcflow.llm.decontamination import words_of
from spcflow.llm.worker import Shared, bound_batches, by_size, spare_names
from spcflow.operators.sizing import broadcast_if_small
from spcflow.session import materialize

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
# Shingles in fewer than this share of documents weigh alike, as the rarest do. At most
# (mean document length / COMMON) shingles are more common, which bounds their table.
COMMON = 0.01
TABLE = 1 << 16
# Texts and characters in a block of a group; two blocks are compared at a time.
BLOCK_TEXTS, BLOCK_CHARACTERS = 500, 8_000_000
# Cells of the tables of texts and shingles that are multiplied at a time.
CELLS = 4_000_000
HASH_BITS = np.uint64(48)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


PLACES = mixed(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as ascending 48-bit hashes, how often each occurs, and
    where each text's begin (one more at the end). Takes at most 65,536 texts."""
    split = [words_of(t) for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    if not sizes.sum():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(split) + 1, np.int64)
    words = hash_array(np.fromiter(chain.from_iterable(split), object, sizes.sum()), categorize=False)
    rolled = words * PLACES[0]
    for k in range(1, WORDS):
        rolled[:-k] += words[k:] * PLACES[k]
    # The last windows of a text reach into the next one and go; a short text is one window of its own.
    edges = np.append(0, np.cumsum(sizes))
    left = np.repeat(edges[1:], sizes) - np.arange(len(words))
    whole = left >= WORDS
    for i in np.flatnonzero((sizes > 0) & (sizes < WORDS)):
        rolled[edges[i]] = (words[edges[i]:edges[i + 1]] * PLACES[:sizes[i]]).sum() + sizes[i].astype(np.uint64)
        whole[edges[i]] = True
    owner = np.repeat(np.arange(len(split), dtype=np.uint64) << np.uint64(48), sizes)
    keys = np.sort((mixed(rolled[whole]) >> np.uint64(16)) | owner[whole])
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    starts = np.searchsorted(keys[new], np.arange(len(split), dtype=np.uint64) << np.uint64(48))
    return keys[new] & np.uint64((1 << 48) - 1), np.diff(np.append(new, len(keys))), np.append(starts, len(new))


def distinct_shingles(part: pd.DataFrame) -> np.ndarray:
    """The distinct shingles of every text of a block, one text after the other. Words take much
    more memory than shingles, so few texts at a time are cut into words."""
    return np.concatenate([shingles(list(few["text"]))[0] for few in by_size(part, "text", 500_000)])


@dataclass
class Weights:
    """Inverse document frequency of the common shingles; all others weigh ``rare``."""

    common: np.ndarray
    idf: np.ndarray
    rare: float

    def of(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weight = np.full(len(hashes), self.rare, np.float32)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
            weight = np.where(self.common[at] == hashes, self.idf[at], weight)
        return weight * (1 + np.log(counts, dtype=np.float32))


def learn_weights(documents: DataFrame, common: float = COMMON) -> Weights:
    """Document frequencies over all documents. Each block of documents reports the shingles
    that hold more than half the share ``common`` there. What the blocks leave out is at most
    the other half, so every common shingle is among those reported for more than half the
    share of all documents. These are then counted in all of them."""

    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in by_size(frame, "text", 4_000_000):
                hashes = distinct_shingles(part)
                found, n = np.unique(hashes, return_counts=True)
                often = n > common / 2 * len(part)
                yield pd.DataFrame({"shingle": found[often].view(np.int64), "n": n[often]})

    bound_batches(documents.sparkSession)
    total = documents.count()
    reported = documents.select("text").mapInPandas(report, "shingle long, n long").groupBy("shingle") \
        .agg(F.sum("n").alias("n")).where(F.col("n") > common / 2 * total).toPandas()
    likely = Shared(documents.sparkSession, np.sort(reported["shingle"].to_numpy(np.int64).view(np.uint64)))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(len(likely.get()) + 1, np.int64)
        for frame in frames:
            for part in by_size(frame, "text", 4_000_000):
                hashes = distinct_shingles(part)
                at = np.searchsorted(likely.get(), hashes)
                n += np.bincount(at[np.append(likely.get(), np.uint64(0))[at] == hashes], minlength=len(n))
        yield pd.DataFrame({"shingle": likely.get().view(np.int64), "n": n[:-1]})

    often = documents.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle") \
        .agg(F.sum("n").alias("n")).where(F.col("n") > common * total).toPandas() if len(reported) else reported
    often = often.assign(shingle=often["shingle"].to_numpy(np.int64).view(np.uint64)).sort_values("shingle")
    # Damped to between a half and 1: what a large group of copies shares is common, too, and
    # must not lose its weight against the few words in which the copies differ.
    idf = 0.5 + 0.5 * np.log(1 + total / often["n"].to_numpy(float)) / np.log(1 + 1 / common)
    return Weights(often["shingle"].to_numpy(np.uint64), np.minimum(idf, 1).astype(np.float32), 1.0)


class Sampler:
    """Improved consistent weighted sampling. The random numbers of a shingle come from tables
    that its hash addresses, another place in them for every sample."""

    def __init__(self, usual: float):
        """``usual`` is the weight that most shingles have; their values are computed once."""
        random = np.random.default_rng(20)
        self.r = random.gamma(2, 1, TABLE)
        self.log_c = np.log(random.gamma(2, 1, TABLE))
        self.beta = random.random(TABLE)
        self.step = mixed(np.arange(100_001, 100_001 + BANDS * ROWS, dtype=np.uint64)) | np.uint64(1)
        self.usual = np.float32(usual)
        self.ready = self.draw(np.arange(TABLE), np.log(np.full(TABLE, self.usual, float)))

    def draw(self, at: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
        """The value that the least of is sampled, in the upper half, and the level in the lower."""
        r = self.r[at]
        t = np.floor(log_weight / r + self.beta[at])
        value = np.exp(self.log_c[at] - r * (t - self.beta[at] + 1)).astype(np.float32)
        level = t.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)
        return (value.view(np.uint32).astype(np.uint64) << np.uint64(32)) | level

    def bands(self, hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Band keys, a row for each text; every text must have a shingle."""
        low, keys = hashes & np.uint64(0xFFFFFFFF), np.zeros((len(starts) - 1, BANDS), np.uint64)
        other = np.flatnonzero(weights != self.usual)
        other_log = np.log(weights[other].astype(float))
        for k, step in enumerate(self.step):
            at = (hashes * step) >> np.uint64(48)
            drawn = self.ready[at]
            drawn[other] = self.draw(at[other], other_log)
            drawn ^= low
            least = np.minimum.reduceat(drawn, starts[:-1]) & np.uint64(0xFFFFFFFF)
            keys[:, k // ROWS] = mixed(keys[:, k // ROWS] + least + step)
        return keys


def fingerprint(text: str) -> Column:
    return F.unhex(F.md5(text))


def banded(documents: DataFrame, weights: Weights) -> DataFrame:
    """Columns id, print and length (of the text) and bands of every document with a text."""
    weights = Shared(documents.sparkSession, weights)

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = Sampler(weights.get().rare)
        for frame in frames:
            for part in by_size(frame, "text", 500_000):
                hashes, counts, starts = shingles(list(part["text"]))
                some = np.diff(starts) > 0
                bands: list = [[]] * len(part)
                if some.any():
                    begins = np.append(starts[:-1][some], starts[-1])
                    keys = sampler.bands(hashes, weights.get().of(hashes, counts), begins).view(np.int64)
                    for i, row in zip(np.flatnonzero(some), keys):
                        bands[i] = row
                yield pd.DataFrame({"id": part["id"], "print": part["print"], "length": part["text"].str.len(), "bands": bands})

    return documents.where("text is not null").select(F.col("doc_id").alias("id"), fingerprint("text").alias("print"), "text") \
        .mapInPandas(sign, "id long, print binary, length long, bands array<long>")


def band_groups(texts: DataFrame) -> DataFrame:
    """Members of the groups of distinct texts that share a band: band, key, print and blocks
    (how many the group is cut into). Of groups with the same members the first band's stays."""
    keys = materialize(texts.select("print", "length", F.posexplode("bands").alias("band", "key")), "bands")
    members = [F.bit_xor(F.xxhash64("print", F.lit(k))).alias(f"members_{k}") for k in range(2)]
    shared = keys.groupBy("band", "key").agg(F.count("*").alias("size"), F.sum("length").alias("length"), *members).where("size > 1")
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_TEXTS, F.col("length") / BLOCK_CHARACTERS)).cast("int")
    first = shared.groupBy("size", "length", "members_0", "members_1").agg(F.min(F.struct("band", "key")).alias("first")) \
        .select("first.*", blocks.alias("blocks"))
    return keys.join(materialize(first, "band-groups"), ["band", "key"]).select("band", "key", "print", "blocks")


def similarities(texts: list[tuple[np.ndarray, np.ndarray]], weights: Weights) -> np.ndarray:
    """Similarity of each text to each, from their distinct shingles and how often these occur."""
    hashes, counts = (np.concatenate(x) for x in zip(*texts))
    owner = np.repeat(np.arange(len(texts)), [len(h) for h, _ in texts])
    # A shingle is a feature for every count that it reaches, worth what that count adds to its
    # weight. The features that two texts share then add up to the lesser of their weights.
    reached, level = np.unique(counts, return_inverse=True)
    level += 1
    step = np.arange(level.sum()) - np.repeat(np.cumsum(level) - level, level)
    keys = np.repeat(hashes, level) | (step.astype(np.uint64) << HASH_BITS)
    owner = np.repeat(owner, level)
    features, feature = np.unique(keys, return_inverse=True)
    single = features & ((np.uint64(1) << HASH_BITS) - np.uint64(1))
    worth = weights.of(single, np.ones(len(single), np.int64)).astype(float)
    worth *= np.diff(1 + np.log(reached), prepend=0)[(features >> HASH_BITS).astype(np.int64)]
    worth = np.stack([worth, features >> HASH_BITS == 0])
    own = np.stack([np.bincount(owner, w[feature], len(texts)) for w in worth])
    both = np.zeros((2, len(texts), len(texts)))
    shared = np.bincount(feature) > 1
    place, worth = np.cumsum(shared) - 1, worth[:, shared]
    owner, place = owner[shared[feature]], place[feature[shared[feature]]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    width = max(CELLS // len(texts), 1)
    for start in range(0, worth.shape[1], width):
        part = slice(*np.searchsorted(place, [start, start + width]))
        has = np.zeros((len(texts), min(width, worth.shape[1] - start)))
        has[owner[part], place[part] - start] = 1
        for k in range(2):
            both[k] += (has * worth[k, start:start + width]) @ has.T
    return (both / np.maximum(own[:, :, None] + own[:, None, :] - both, 1e-9)).max(axis=0)


def least_connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links the first row that it is connected with."""
    least = np.full(len(linked), -1)
    for i in range(len(linked)):
        new = np.arange(len(linked)) == i if least[i] < 0 else np.zeros(0, bool)
        while new.any():
            least[new] = i
            new = linked[new].any(axis=0) & (least < 0)
    return least


def confirmed(groups: DataFrame, texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """Texts that have at least this similarity to others of their band groups: print, n_links
    and other (a text connected with it, or itself), in one row or several whose n_links add
    up. ``texts`` has one row (print, bands, text) for each fingerprint in the groups."""
    weights = Shared(groups.sparkSession, weights)
    unit = ["band", "key", "low", "high"]
    own, other = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"), F.col("other_block")
    rows = groups.withColumn("block", own).withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("band", "key", F.least("block", other).alias("low"), F.greatest("block", other).alias("high"), "block", "print") \
        .join(texts, "print").repartition(*unit).sortWithinPartitions(*unit)

    def links(members: list[tuple]) -> pd.DataFrame:
        band, low, high = members[0][0][0], *members[0][0][2:]
        _, blocks, prints, bands, sets = zip(*members)
        blocks, bands = np.array(blocks), np.stack(bands)
        # Each pair is compared in the first band that it shares, and in one pair of blocks.
        wanted = blocks[:, None] != blocks if low != high else ~np.eye(len(blocks), dtype=bool)
        for k in range(band):
            wanted &= bands[:, k, None] != bands[:, k]
        if not wanted.any():
            return pd.DataFrame({"print": [], "other": [], "n_links": []})
        linked = wanted & (similarities(sets, weights.get()) >= similarity * (1 - 1e-9))
        n, least = linked.sum(axis=0), least_connected(linked)
        some = np.flatnonzero(n)
        return pd.DataFrame({"print": [prints[i] for i in some], "other": [prints[i] for i in least[some]], "n_links": n[some]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members, found = [], []
        for frame in frames:
            for part in by_size(frame, "text", 500_000):
                hashes, counts, starts = shingles(list(part["text"]))
                for i, row in enumerate(part.itertuples()):
                    now = row.band, row.key, row.low, row.high
                    if members and members[0][0] != now:
                        found.append(links(members))
                        members = []
                    one = slice(starts[i], starts[i + 1])
                    members.append((now, row.block, row.print, row.bands, (hashes[one].copy(), counts[one].copy())))
            if found:
                yield pd.concat(found)
                found = []
        if members:
            yield links(members)

    return rows.select(*unit, "block", "print", "bands", "text").mapInPandas(compare, "print binary, other binary, n_links long")


def joined_classes(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): every linked node with the least node it reaches.
    Labels spread over links and along labels until nothing changes."""
    edges = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))),
                        "links")
    labels = materialize(edges.groupBy("a").agg(F.min("b").alias("least"))
                         .select(F.col("a").alias("node"), F.least("a", "least").alias("label")), "labels")
    while True:
        around = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        spread = materialize(labels.join(around.withColumnRenamed("a", "node"), "node")
                             .select("node", F.least("label", "near").alias("label"), F.col("label").alias("old")), "spread")
        next_hop = spread.select(F.col("node").alias("label"), F.col("label").alias("beyond"))
        found = materialize(spread.join(next_hop, "label").select(
            "node", F.least("label", "beyond").alias("label"), "old"), "labels")
        labels = found.drop("old")
        if found.where("label != old").isEmpty():
            return labels


def duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of every document: doc_id, print (fingerprint of the text), class_id (least doc_id
    in the class), n_links (confirmed links of its text to others). Repeated rows stay."""
    weights = learn_weights(documents)
    signed = materialize(banded(documents, weights), "signatures")
    texts = materialize(signed.groupBy("print", "bands").agg(
        F.min("id").alias("first"), F.first("length").alias("length"), F.count("*").alias("copies")), "distinct-texts")
    groups = materialize(band_groups(texts), "band-members")
    wanted = groups.select("print").distinct().join(texts, "print").select("print", "bands", F.col("first").alias("doc_id"))
    rows = documents.select("doc_id", "text", fingerprint("text").alias("print"))
    whole = rows.join(broadcast_if_small(materialize(wanted, "compared")), ["doc_id", "print"]).dropDuplicates(["print"]) \
        .select("print", "bands", "text")
    links = materialize(confirmed(groups, whole, weights, similarity), "confirmed")
    degree = links.groupBy("print").agg(F.sum("n_links").alias("n_links"))
    edges = links.where("print != other").select(F.col("print").alias("a"), F.col("other").alias("b"))
    labels = joined_classes(edges).join(texts.select(F.col("print").alias("node"), "first"), "node")
    least = labels.groupBy("label").agg(F.min("first").alias("class_id"))
    linked = labels.join(least, "label").select(F.col("node").alias("print"), "class_id").join(degree, "print")
    known = texts.join(linked, "print", "left").where("copies > 1 or class_id is not null") \
        .select("print", F.coalesce("class_id", "first").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    own = signed.select(F.col("id").alias("doc_id"), "print") \
        .unionByName(documents.where("text is null").select("doc_id", F.lit(None).cast("binary").alias("print")))
    return own.join(materialize(known, "classes"), "print", "left").select(
        "doc_id", "print", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near-duplicates: of each class the row with the least doc_id stays,
    and one row of those repeated exactly. Rows with a NULL text stay."""
    classes = duplicate_classes(documents, similarity).where("print is not null")
    rows = classes.groupBy("doc_id", "print", "class_id").agg(F.count("*").alias("n"))
    away = materialize(rows.where("not doc_id <=> class_id or n > 1"), "duplicates")
    [own] = spare_names(documents, "own_print")
    marked = documents.withColumn(own, fingerprint("text"))
    same = F.expr(f"d.doc_id <=> k.doc_id and d.{own} = k.print")
    kept = marked.alias("d").join(broadcast_if_small(away).alias("k"), same, "left_anti")
    repeated = away.where("doc_id <=> class_id")
    if not repeated.isEmpty():
        once = marked.alias("d").join(broadcast_if_small(repeated).alias("k"), same, "left_semi")
        kept = kept.unionByName(once.dropDuplicates(["doc_id", own]))
    return kept.drop(own)


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "class_id", "n_links")
