"""Benchmark decontamination with a generalised suffix automaton.

Test items are normalised to words and put into one suffix automaton. The words of
every document are streamed through it; the automaton state gives the longest piece
of any item that ends at the current word, and with it the item windows that occur.

Words are runs of digits, ASCII letters and any non-ASCII characters, with A-Z lower
cased. A window is ``window`` consecutive words of one item; an item with fewer words
is one window of its own. A NULL text has no words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spcflow.llm.worker import Shared, spare_names
from spcflow.session import materialize

# Characters of benchmark text in one automaton, which is broadcast; more text takes several.
PART_CHARS = 2_000_000
# A run of words has its words (from first to before last) and its place in the text (from start to before end).
RUNS = "array<struct<first:int,last:int,start:int,end:int>>"
HIT = f"n_words int, runs {RUNS}, items array<string>"

LOWER_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """Normalised words of a text, as UTF-8."""
    return text.encode("utf-8").translate(LOWER_WORDS).split() if text else []


class SuffixAutomaton:
    """Generalised suffix automaton over word numbers."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _clone(self, p: int, word: int, q: int) -> int:
        clone = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        while p != -1 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        self.link[q] = clone
        return clone

    def extend(self, last: int, word: int) -> int:
        """Append a word to the sequence that ends in state ``last`` (0 starts a new one)."""
        q = self.next[last].get(word)
        if q is not None:
            return q if self.length[q] == self.length[last] + 1 else self._clone(last, word, q)
        state, p = self._state(self.length[last] + 1, 0, {}), last
        while p != -1 and word not in self.next[p]:
            self.next[p][word] = state
            p = self.link[p]
        if p != -1:
            q = self.next[p][word]
            self.link[state] = q if self.length[q] == self.length[p] + 1 else self._clone(p, word, q)
        return state

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest indexed sequence that ends with ``word``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)


class BenchmarkIndex:
    """Automaton of the test items, with the windows that end in each state."""

    def __init__(self, items: list[tuple[object, str | None]], window: int = 10):
        self.vocabulary: dict[bytes, int] = {}
        self.automaton = SuffixAutomaton()
        texts = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)])
                 for item, text in items]
        for _, words in texts:
            last = 0
            for w in words:
                last = self.automaton.extend(last, w)
        a = self.automaton
        own: dict[int, dict[int, set]] = {}
        for item, words in texts:
            size, state, length = min(window, len(words)), 0, 0
            for i, w in enumerate(words):
                state, length = a.step(state, length, w)
                if i + 1 >= size:
                    at = state
                    while a.length[a.link[at]] >= size:
                        at = a.link[at]
                    own.setdefault(at, {}).setdefault(size, set()).add(item)
        self.shortest = min((n for sizes in own.values() for n in sizes), default=0)
        self.windows: list[tuple] = [()] * len(a.next)
        for s in sorted(range(1, len(a.next)), key=a.length.__getitem__):
            self.windows[s] = (*own.get(s, {}).items(), *self.windows[a.link[s]])
        self.known = re.compile(b"\x01{%d,}" % max(1, self.shortest))

    def hits(self, words: list[bytes]) -> tuple[bytearray | None, set]:
        """Marks of the words inside any occurring window (None: no hit), and the items."""
        found: set = set()
        if not self.shortest or len(words) < self.shortest:
            return None, found
        marks, step, vocabulary = None, self.automaton.step, self.vocabulary
        for run in self.known.finditer(bytes(map(vocabulary.__contains__, words))):
            state = length = 0
            for i in range(*run.span()):
                state, length = step(state, length, vocabulary[words[i]])
                for size, items in self.windows[state]:
                    if length >= size:
                        marks = marks or bytearray(len(words))
                        marks[i + 1 - size:i + 1] = b"\x01" * size
                        found |= items
        return marks, found


def indexes(benchmark: DataFrame, window: int) -> Iterator[BenchmarkIndex]:
    """Indexes that hold all items together, each of bounded size and one at a time. An empty
    benchmark has one, without items."""
    items = benchmark.select("item_id", "text").where("text is not null")
    parts = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS))
    dealt = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    for part in range(parts):
        yield BenchmarkIndex([tuple(r) for r in dealt.where(F.col("part") == part).drop("part").collect()], window)


def runs_of(marks: bytes | bytearray) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(b"\x01+", marks)]


def placed_runs(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of words with the code points where they start and end."""
    spans = [m.span() for m in WORD.finditer(text)] if runs else []
    return [{"first": a, "last": b, "start": spans[a][0], "end": spans[b - 1][1]} for a, b in runs]


def hit_by(spark: SparkSession, index: BenchmarkIndex) -> Callable[[str], Column]:
    """A function of a text column: its number of words, the runs of words inside occurring
    windows and the ids of their items."""
    shared = Shared(spark, index)

    @F.pandas_udf(HIT)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            marks, found = shared.get().hits(words)
            rows.append((len(words), placed_runs(text, runs_of(marks or b"")),
                         [None if x is None else str(x) for x in found]))
        return pd.DataFrame(rows, columns=["n_words", "runs", "items"])

    # What is asked of the result must not search the texts again.
    return find.asNondeterministic()


def with_hits(documents: DataFrame, benchmark: DataFrame, window: int, name: str) -> DataFrame:
    """Documents with what ``hit_by`` finds for the whole benchmark in the column ``name``.

    A large benchmark is indexed in parts. Every part reads all texts and keeps what it hits;
    the parts' results are then united for each text.
    """
    spark = documents.sparkSession
    parts = indexes(benchmark, window)
    first = next(parts)
    second = next(parts, None)
    if second is None:
        return documents.withColumn(name, hit_by(spark, first)("text"))
    texts = documents.select(F.sha2("text", 256).alias("print"), "text")
    found = [materialize(texts.select("print", hit_by(spark, index)("text").alias("hit")).where("size(hit.runs) > 0")
                         .select("print", "hit.runs", "hit.items"), "benchmark-part") for index in (first, second, *parts)]

    @F.pandas_udf(RUNS)
    def united(column: pd.Series) -> pd.Series:
        result = []
        for runs in column:
            marks = bytearray(max((r["last"] for r in runs), default=0))
            for r in runs:
                marks[r["first"]:r["last"]] = b"\x01" * (r["last"] - r["first"])
            starts, ends = {r["first"]: r["start"] for r in runs}, {r["last"]: r["end"] for r in runs}
            result.append([{"first": a, "last": b, "start": starts[a], "end": ends[b]} for a, b in runs_of(marks)])
        return pd.Series(result)

    # Equal texts have equal results, so one of each is enough.
    all_parts = reduce(DataFrame.unionByName, [f.dropDuplicates(["print"]) for f in found])
    hits = all_parts.groupBy("print").agg(F.flatten(F.collect_list("runs")).alias("runs"),
                                          F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    hits = materialize(hits.select("print", united("runs").alias("runs"), "items"), "benchmark-hits")
    own, key, runs, items = spare_names(documents, "own_print", "hit_print", "hit_runs", "hit_items")
    joined = documents.withColumn(own, F.sha2("text", 256)).join(hits.toDF(key, runs, items), F.col(own) == F.col(key), "left")
    count = hit_by(spark, BenchmarkIndex([], window))("text")["n_words"]
    none = F.from_json(F.lit('{"runs": [], "items": []}'), HIT)
    return joined.withColumn(name, F.struct(count.alias("n_words"), F.coalesce(runs, none["runs"]).alias("runs"),
                                            F.coalesce(items, none["items"]).alias("items"))).drop(own, key, runs, items)


def words_hit(hit: Column) -> Column:
    return F.aggregate(hit["runs"], F.lit(0), lambda n, run: n + run["last"] - run["first"])


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside an occurring window), n_items and
    items_sha256 (the items with occurring windows: ids sorted as strings, joined by commas),
    contaminated. An empty benchmark hits nothing."""
    hit = F.col("hit")
    return with_hits(documents.select("doc_id", "text"), benchmark, window, "hit").select(
        "doc_id", hit["n_words"].cast("long").alias("n_words"), words_hit(hit).cast("long").alias("n_hit"),
        F.size(hit["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(hit["items"]), ","), 256).alias("items_sha256"),
        (F.size(hit["runs"]) > 0).alias("contaminated"))


def without_runs(text: Column, runs: Column) -> Column:
    """The text without these runs of words and what stands between the words of a run."""
    ends = F.concat(F.array(F.lit(0)), runs["end"])
    starts = F.concat(runs["start"], F.array(F.length(text)))
    return F.array_join(F.zip_with(ends, starts, lambda a, b: F.substring(text, a + 1, b - a)), "")


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                         max_coverage: float = 0.3) -> DataFrame:
    """Documents with every occurring benchmark window cut out of the text. A document
    goes altogether if more than ``max_coverage`` of its words are hit. ``n_chars`` follows
    the new text; clean documents pass unchanged, those with NULL texts too. Other columns
    stay, whatever their names."""

    [name] = spare_names(documents, "hit")
    hit = F.col(name)
    dirty = F.size(hit["runs"]) > 0
    marked = with_hits(documents, benchmark, window, name).where(words_hit(hit) <= max_coverage * hit["n_words"])
    # Spark cuts the texts: a second Python function would need a second worker for every task.
    cleaned = marked.withColumn("text", F.when(dirty, without_runs(F.col("text"), hit["runs"])).otherwise(F.col("text")))
    return cleaned.withColumn("n_chars", F.when(dirty, F.length("text").cast("long")).otherwise(F.col("n_chars"))).drop(name)


def benchmark_contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of every document by the benchmark items."""
    return contamination(spark.read.parquet(f"{root}/documents.parquet"),
                         spark.read.parquet(f"{root}/benchmark.parquet"))
