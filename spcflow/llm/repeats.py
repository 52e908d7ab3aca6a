"""Repeated passages: every byte inside a string of 100 bytes that also starts earlier.

Each string of ``LENGTH`` bytes is represented by its anchor, the piece inside it with the
least hash. Neighbouring strings mostly share an anchor, so a document is a short list of
stretches, and equal strings have equal anchors wherever they occur:

1. Stretches whose anchor occurs once hold nothing repeated and go.
2. Of equal stretches all but the first are repeated as a whole.
3. Where different stretches share an anchor, as at the ends of a repeated passage, they are
   cut into slices of eight neighbouring strings. Slices go or are marked like stretches, by
   the bytes that their eight strings share.
4. Only where slices with the same shared bytes differ are strings compared one by one.

All comparisons are aggregates and joins on hashes of about 128 bits, so a passage that very
many documents share is counted before it is shuffled. Documents are ordered by doc_id; rows
that share a doc_id are ordered by a hash of the text. A NULL text is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spcflow.llm.worker import Steps, bound_batches, worker_state
from spcflow.session import materialize

LENGTH = 100
PIECE = 32
# Strings in a slice; all of them hold the same CORE bytes.
SLICE = 8
CORE = LENGTH - SLICE + 1
# Texts are hashed in blocks of at most so many bytes. Short texts share a block; longer ones
# are cut into parts that overlap by LENGTH - 1.
BLOCK = 1 << 17


def powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes, and the powers of an odd base and of its inverse."""
    base = 0x9E3779B97F4A7C15
    grow = lambda b: np.multiply.accumulate(np.append(np.uint64(1), np.full(BLOCK, b, np.uint64)))
    return (np.random.default_rng(32).integers(1, 1 << 63, 256, np.uint64), grow(base), grow(pow(base, -1, 1 << 64)))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return h ^ (h >> np.uint64(29))


class HashedBlock:
    """Hashes of all substrings of a block of bytes, which holds parts of texts one after another."""

    def __init__(self, parts: list[bytes]):
        self.values, self.power, self.inverse = worker_state("byte powers", powers)
        self.edges = np.cumsum([0, *map(len, parts)])
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.codes = self.values[self.bytes]
        self.sums = np.append(np.uint64(0), np.cumsum(self.codes * self.power[:len(self.bytes)]))

    def substrings(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def part_at(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, at, "right") - 1

    def stretches(self) -> tuple[np.ndarray, ...]:
        """First and last start of the strings of each stretch, place of its anchor after the
        first start, hash of the anchor and of the stretch. No string crosses the edge of a part."""
        n = len(self.codes)
        at = np.arange(n - PIECE + 1)
        pieces = self.substrings(at, at + PIECE)
        least = (pieces & np.uint64(~(BLOCK * 2 - 1) & (1 << 64) - 1)) | at.astype(np.uint64)
        width, wanted = 1, LENGTH - PIECE + 1
        while width * 2 <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if wanted > width:
            least = np.minimum(least[:width - wanted], least[wanted - width:])
        anchor = (least & np.uint64(BLOCK * 2 - 1)).astype(np.int64)
        new = np.append(True, anchor[1:] != anchor[:-1])
        new[self.edges[:-1]] = new[self.edges[1:-1] - LENGTH + 1] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(anchor)) - 1
        inside = first + LENGTH <= self.edges[self.part_at(first) + 1]
        first, last = first[inside], last[inside]
        place = anchor[first] - first
        whole = mixed(self.substrings(first, last + LENGTH) + place.astype(np.uint64))
        return first, last, place, pieces[anchor[first]], whole

    def slices(self, first: np.ndarray, last: np.ndarray, place: np.ndarray) -> dict[str, np.ndarray]:
        """The slices of stretches. A string belongs to a slice by its distance to the anchor, so
        equal strings are in like slices. ``least`` to ``most`` are the distances there are, less
        those of the slice; ``left`` and ``right`` pack the bytes around the core, nearest lowest."""
        near, far = place - (last - first), place
        counts = far // SLICE - near // SLICE + 1
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - near // SLICE, counts)
        core = np.repeat(first + place, counts) - step * SLICE
        least = np.maximum(np.repeat(near, counts) - step * SLICE, 0)
        most = np.minimum(np.repeat(far, counts) - step * SLICE, SLICE - 1)
        left, right = np.zeros(len(core), np.int64), np.zeros(len(core), np.int64)
        for k in range(SLICE - 1):
            before, after = most > k, SLICE - 1 - least > k
            left[before] |= self.bytes[core[before] - 1 - k].astype(np.int64) << 8 * k
            right[after] |= self.bytes[core[after] + CORE + k].astype(np.int64) << 8 * k
        anchor = np.repeat(self.substrings(first + place, first + place + PIECE), counts)
        shared = mixed(self.substrings(core, core + CORE) + step.astype(np.uint64))
        return {"first": core - most, "anchor": anchor.view(np.int64), "core": shared.view(np.int64),
                "least": least.astype(np.int8), "most": most.astype(np.int8), "left": left, "right": right}


def parts_of(data: bytes) -> Iterator[tuple[int, bytes]]:
    for start in range(0, max(1, len(data) - LENGTH + 1), BLOCK - LENGTH + 1):
        if len(part := data[start:start + BLOCK]) >= LENGTH:
            yield start, part


def blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, HashedBlock]]:
    """Blocks of texts; for each part in a block the number of its text and its start there."""
    held, size = [], 0
    for number, data in enumerate(texts.to_pylist()):
        for start, part in parts_of(data):
            if size + len(part) > BLOCK:
                yield hashed(held)
                held, size = [], 0
            held.append((number, start, part))
            size += len(part)
    if held:
        yield hashed(held)


def hashed(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, HashedBlock]:
    numbers, starts, parts = zip(*held)
    return np.array(numbers), np.array(starts), HashedBlock(parts)


def located(batch: pa.RecordBatch, numbers: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Columns found in texts of a batch, with the keys of the texts."""
    keys = {name: batch[name].take(pa.array(numbers)) for name in ("doc_id", "tie")}
    return pa.RecordBatch.from_pydict(keys | {name: pa.array(values) for name, values in columns.items()})


def keyed(documents: DataFrame) -> DataFrame:
    data = F.coalesce("text", F.lit("")).cast("binary")
    return documents.select("doc_id", F.xxhash64("text").alias("tie"), data.alias("data"))


def stretches_of(documents: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers, starts, block in blocks(batch["data"]):
                first, last, place, anchor, whole = block.stretches()
                part = block.part_at(first)
                moved = starts[part] - block.edges[part]
                yield located(batch, numbers[part], {
                    "first": first + moved, "last": last + moved, "place": place.astype(np.int8),
                    "anchor": anchor.view(np.int64), "whole": whole.view(np.int64)})

    return keyed(documents).where(F.octet_length("data") >= LENGTH).mapInArrow(
        read, "doc_id long, tie long, first long, last long, place byte, anchor long, whole long")


def slices_of(documents: DataFrame, stretches: DataFrame) -> DataFrame:
    lists = stretches.groupBy("doc_id", "tie").agg(F.sort_array(F.collect_list(F.struct("first", "last", "place"))).alias("parts"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch["parts"].value_lengths().to_numpy())
            wanted = {name: batch["parts"].flatten().field(i).to_numpy() for i, name in enumerate(("first", "last", "place"))}
            text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            # Stretches in the order of the texts, as the parts of the blocks are.
            order = text * (1 << 40) + wanted["first"]
            for numbers, starts, block in blocks(batch["data"]):
                sizes = np.diff(block.edges)
                low = np.searchsorted(order, numbers * (1 << 40) + starts)
                high = np.searchsorted(order, numbers * (1 << 40) + starts + sizes - LENGTH, "right")
                part = np.repeat(np.arange(len(numbers)), high - low)
                if len(part):
                    own = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
                    moved = block.edges[part] - starts[part]
                    found = block.slices(wanted["first"][own] + moved, wanted["last"][own] + moved, wanted["place"][own].astype(np.int64))
                    part = block.part_at(found["first"])
                    yield located(batch, numbers[part], found | {"first": found["first"] + starts[part] - block.edges[part]})

    return with_lists(documents, lists, "inner").mapInArrow(
        read, "doc_id long, tie long, first long, anchor long, core long, least byte, most byte, left long, right long")


def strings_of(slices: DataFrame) -> DataFrame:
    """A row for each string of the slices, with the bytes that it has around the core."""
    low_bytes = lambda column, n: F.expr(f"{column} & (shiftleft(1L, 8 * ({n})) - 1)")
    return slices.withColumn("at", F.explode(F.sequence(F.col("least").cast("int"), F.col("most").cast("int")))).select(
        "doc_id", "tie", (F.col("first") + F.col("most") - F.col("at")).alias("first"), "anchor", "core", "at",
        low_bytes("left", "at").alias("left"), low_bytes("right", f"{SLICE - 1} - at").alias("right"))


def with_lists(documents: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    same = F.expr("d.doc_id <=> l.doc_id and d.tie = l.tie")
    return keyed(documents).alias("d").join(lists.alias("l"), same, how).select("d.*", "l.parts")


def in_company(rows: DataFrame, keys: list[str], steps: Steps) -> DataFrame:
    """The rows whose keys occur more than once."""
    several = steps.write(rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").drop("n"), "several")
    return steps.write(rows.join(several, keys), "in-company", done=[several])


def judged(rows: DataFrame, keys: list[str], steps: Steps) -> DataFrame:
    """The rows, those that equal an earlier one in ``keys`` marked in ``again``."""
    place = F.struct("doc_id", "tie", "first")
    earliest = steps.write(rows.groupBy(*keys).agg(F.min(place).alias("earliest"), F.count("*").alias("n"))
                           .where("n > 1").drop("n"), "earliest")
    marked = rows.join(earliest, keys, "left").withColumn(
        "again", F.col("earliest").isNotNull() & (place > F.col("earliest"))).drop("earliest")
    return steps.write(marked, "judged", done=[earliest, rows])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans of bytes (doc_id, tie, start, end) that cover what is repeated, apart from each other."""
    bound_batches(documents.sparkSession)
    steps = Steps(documents.sparkSession)
    stretches = judged(in_company(stretches_of(documents), ["anchor"], steps), ["anchor", "whole"], steps)
    differing = in_company(stretches.where("not again"), ["anchor"], steps)
    cut = steps.write(slices_of(documents, differing), "slices", done=[differing])
    shared = in_company(cut, ["anchor", "core"], steps)
    steps.remove(cut)
    slices = judged(shared, ["anchor", "core", "least", "most", "left", "right"], steps)
    differing = in_company(slices.where("not again"), ["anchor", "core"], steps)
    strings = judged(steps.write(strings_of(differing), "strings", done=[differing]),
                     ["anchor", "core", "at", "left", "right"], steps)
    last = {"last": stretches, "first + most - least": slices, "first": strings}
    spans = [rows.where("again").selectExpr("doc_id", "tie", "first as start", f"{end} + {LENGTH} as end")
             for end, rows in last.items()]
    before = Window.partitionBy("doc_id", "tie").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    runs = reduce(DataFrame.unionByName, spans).withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True))) \
        .withColumn("run", F.sum(F.col("new").cast("int")).over(before.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("doc_id", "tie", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")
    return steps.write(runs, "runs", done=[stretches, slices, strings])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans (removed runs)."""
    lists = materialize(repeated_spans(documents).groupBy("doc_id", "tie").agg(
        F.collect_set(F.struct("start", "end")).alias("parts")), "spans")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, data, parts in zip(frame["doc_id"], frame["data"], frame["parts"]):
                kept, at, runs = [], 0, 0
                for start, end in sorted((p["start"], p["end"]) for p in (parts if parts is not None else ())):
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs += 1
                    at = max(at, end)
                rest = b"".join([*kept, data[at:]])
                rows.append((doc_id, rest, len(data), len(data) - len(rest), runs))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return with_lists(documents, lists, "left").mapInPandas(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without its repeated passages."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
