"""Language identification for mixed-language text.

A word's script, told by code point ranges, narrows the languages it may belong to.
Character trigrams score the word in each of them, and a Viterbi pass over the words
with a penalty for every switch labels spans. A document's language is the one whose
spans hold most of its letters.

Learned from labelled rows only. A text that is NULL or has no letter is ``und``; so is
every text if no labelled row was given.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spcflow.llm.worker import Shared, bound_batches, by_size, worker_state

UNDETERMINED = "und"
# Labelled rows learned from per language (about; all of them if there are fewer).
TRAINING_ROWS = 10_000
SWITCH_PENALTY = 12.0
# A single word moves no language further ahead than this.
WORD_LIMIT = 8.0
BUCKETS = 1 << 16
# Texts are labelled together in parts of so many characters; a longer one is a part of its own.
PART = 500_000
# First code point of each block of scripts; a script reaches to the next one.
SCRIPTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "thai": 0x0E00, "tibetan": 0x0F00, "georgian": 0x10A0, "hangul jamo": 0x1100, "ethiopic": 0x1200,
    "khmer": 0x1780, "mongolian": 0x1800, "latin extended": 0x1E00, "greek extended": 0x1F00, "kana": 0x3040,
    "han": 0x3100, "hangul": 0xAC00, "other": 0xD7B0,
}
# A language uses a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01


def folded_letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if unicodedata.category(char := chr(c))[0] in "LM":
            low = char.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def real_letters() -> np.ndarray:
    """Whether a code point is a letter by itself; accents and other marks are not."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])


def script_of(letters: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.array(list(SCRIPTS.values()), np.uint32), letters, side="right") - 1


@dataclass
class Letters:
    """The letters of a list of texts, in order."""

    at: np.ndarray  # position in the joined texts
    code: np.ndarray  # folded code point
    trigram: np.ndarray  # bucket of the letter with its neighbours in the word
    word: np.ndarray  # index in the arrays above of each word's first letter
    text: np.ndarray  # first position of each text in the joined texts


def letters_of(texts: list[str | None]) -> Letters:
    texts = [t or "" for t in texts]
    joined = "\0".join(["", *texts, ""])
    code = worker_state("folded letters", folded_letters)[np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")]
    at = np.flatnonzero(code)
    mix = code[at - 1] * np.uint32(0x9E3779B1) + code[at] * np.uint32(0x85EBCA6B) + code[at + 1] * np.uint32(0xC2B2AE35)
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Letters(at, code[at], (mix ^ (mix >> np.uint32(15))) % np.uint32(BUCKETS), np.flatnonzero(code[at - 1] == 0),
                   starts)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log-probability by bucket and language
    allowed: np.ndarray  # by script and language

    def word_scores(self, letters: Letters) -> np.ndarray:
        scores = np.add.reduceat(self.weights[letters.trigram], letters.word, axis=0)
        scores = np.where(self.allowed[script_of(letters.code[letters.word])], scores, -np.inf)
        best = scores.max(axis=1, keepdims=True)
        return np.where(np.isfinite(best), np.maximum(scores - np.where(np.isfinite(best), best, 0), -WORD_LIMIT), 0)


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best label for each word, where text i has the words from bounds[i] to bounds[i + 1]
    and every change of label inside a text costs ``penalty``. All texts advance together."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = bounds[:-1][order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")
    labels = np.zeros(len(scores), np.int16)
    switched, source = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    value = np.zeros((len(sizes), scores.shape[1]), scores.dtype)
    for t, n in enumerate(active):
        at, v = first[:n] + t, value[:n]
        if t:
            source[at] = v.argmax(axis=1)
            change = v.max(axis=1, keepdims=True) - penalty
            switched[at] = v < change
            np.maximum(v, change, out=v)
        v += scores[at]
    current = value.argmax(axis=1).astype(np.int16)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at, now = first[:n] + t, current[:n]
        labels[at] = now
        current[:n] = np.where(switched[at, now], source[at], now)
    return labels


def training_rows(documents: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` labelled rows of each language, chosen by a hash of doc_id."""
    known = documents.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return known.limit(0)
    place = F.xxhash64(F.lit("training"), "doc_id").bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    return known.where(place < share[F.col("lang")])


def learn_languages(documents: DataFrame, per_language: int = TRAINING_ROWS) -> LanguageModel:
    """Fit the model on a bounded sample of rows with a text and a ``lang``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for part in by_size(frame, "text", PART):
                for lang, rows in part.groupby("lang"):
                    letters = letters_of(list(rows["text"]))
                    total = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                    total[:BUCKETS] += np.bincount(letters.trigram, minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(script_of(letters.code), minlength=len(SCRIPTS))
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    bound_batches(documents.sparkSession)
    counts = training_rows(documents, per_language).select("text", "lang") \
        .mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toPandas()  # at most BUCKETS rows for each language
    languages = sorted(table["lang"].unique())
    totals = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    totals[table["bucket"].astype(int), [languages.index(x) for x in table["lang"]]] = table["n"]
    grams, scripts = totals[:BUCKETS], totals[BUCKETS:]
    weights = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * BUCKETS))
    return LanguageModel(languages, weights.astype(np.float32), scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def label_texts(model: LanguageModel, texts: list[str | None]) -> list[tuple[str, float, list[tuple[int, int, str]]]]:
    """Language, share of the letters in it, and the spans (start, end, language) of each text."""
    result = [(UNDETERMINED, 0.0, [])] * len(texts)
    letters = letters_of(texts)
    if not model.languages or not len(letters.at):
        return result
    starts = letters.at[letters.word]
    ends = letters.at[np.append(letters.word[1:], len(letters.at)) - 1] + 1
    bounds = np.searchsorted(starts, letters.text)
    labels = best_path(model.word_scores(letters), bounds)
    sizes = np.diff(np.append(letters.word, len(letters.at)))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    # Emoji and lone accents hold marks, but no letter: such texts have no language.
    real = np.logical_or.reduceat(worker_state("real letters", real_letters)[letters.code], letters.word)
    lettered = np.bincount(owner, weights=real, minlength=len(texts)) > 0
    held = np.zeros((len(texts), len(model.languages)))
    np.add.at(held, (owner, labels), sizes)
    first = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])))
    last = np.append(first[1:], len(labels)) - 1
    spans: dict[int, list] = {}
    for a, b, label, text in zip(starts[first], ends[last], labels[first], owner[first]):
        spans.setdefault(text, []).append((int(a - letters.text[text]), int(b - letters.text[text]),
                                           model.languages[label]))
    for i, of_text in spans.items():
        if not lettered[i]:
            continue
        best = int(held[i].argmax())
        result[i] = (model.languages[best], float(held[i, best] / held[i].sum()), of_text)
    return result


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (share of the letters in that language) and lang_spans (start and
    end in code points, language). Columns of those names are replaced. Equal shares go to
    the language first in the alphabet."""
    bound_batches(documents.sparkSession)
    model = Shared(documents.sparkSession, model)

    # Only texts go to Python; all other columns stay where they are.
    @F.pandas_udf("lang_pred string, score double, lang_spans array<struct<start:int,end:int,lang:string>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        found = [x for part in by_size(texts.to_frame("text"), "text", PART) for x in label_texts(model.get(), list(part["text"]))]
        return pd.DataFrame({"lang_pred": [x[0] for x in found], "score": [x[1] for x in found],
                             "lang_spans": [[{"start": a, "end": b, "lang": k} for a, b, k in x[2]] for x in found]})

    # A filter on the result must not label the texts a second time.
    label = label.asNondeterministic()
    named = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    labelled = documents.select(named, label("text").alias("found"))
    results = ["lang_pred", "score", "lang_spans"]
    return labelled.select(*[F.col(f"row.`{c}`") for c in documents.columns if c.lower() not in results],
                           *[F.col(f"found.{c}") for c in results])


def held_out(doc_id: Column) -> Column:
    """Rows kept from training to measure accuracy: a quarter, by the checksum of doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the rows that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet").withColumn("held_out", held_out(F.col("doc_id")))
    model = learn_languages(documents.where(~F.col("held_out")))
    return identify_languages(documents.select("doc_id", "text", "held_out"), model) \
        .select("doc_id", "held_out", "lang_pred", "score")
