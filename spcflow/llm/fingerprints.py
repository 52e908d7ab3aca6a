"""Fingerprints of texts by locally consistent parsing.

A text is parsed into short phrases, phrases into longer ones, and so on up to the whole text.
Where phrases end is decided by deterministic coin tossing over neighbouring symbols, so it
depends only on the few symbols around: equal passages get equal phrases, wherever in a text
they stand, but for those at their edges. A phrase's name is a hash of its content.

The fingerprint keeps one phrase name out of each of ``BINS`` classes, the least. The share of
classes in which two fingerprints agree estimates how many phrases the texts share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spcflow.llm.worker import bound_batches, worker_state

BINS = 64
CODE_WIDTH = 4
# Phrases count from this level on; those below are no longer than a word.
FIRST_LEVEL = 2
# Texts are parsed together in parts of so many characters; a longer one is a part of its own.
PART = 500_000
ODD_1, ODD_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
PLACES = np.cumprod(np.full(64, ODD_2, np.uint64))
ABSENT = np.uint64(0xFFFFFFFFFFFFFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; different inputs stay different."""
    x = (x ^ (x >> np.uint64(32))) * ODD_2
    return (x ^ (x >> np.uint64(29))) * ODD_1 ^ np.uint64(0x5BF03635)


def toss(symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One round of coin tossing: twice the place of the lowest bit in which a symbol differs
    from the one before it, plus that bit. Unequal neighbours get unequal labels."""
    differ = symbols ^ before
    place = np.bitwise_count((differ & -differ) - symbols.dtype.type(1))
    return 2 * place + ((symbols >> place.astype(symbols.dtype)) & symbols.dtype.type(1)).astype(np.uint8)


def toss_table() -> np.ndarray:
    """``toss`` for all pairs of labels below 128, by 128 * symbol + symbol before."""
    symbols, before = np.divmod(np.arange(1 << 14, dtype=np.uint16), np.uint16(128))
    before[symbols == before] ^= np.uint16(1)
    return toss(symbols, before).astype(np.uint8)


def previous(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The symbol before each; the first of a text has a neighbour that differs in the lowest bit."""
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[starts] = symbols[starts] ^ symbols.dtype.type(1)
    return before


def next_level(names: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that symbols form, for texts that begin at the places ``starts``."""
    fresh = np.empty(len(names), bool)
    fresh[0] = True
    np.not_equal(names[1:], names[:-1], out=fresh[1:])
    fresh[starts] = True
    if not fresh.all():
        # Repeats of a symbol become one symbol, so that neighbours differ.
        kept = np.flatnonzero(fresh)
        lengths = np.diff(np.append(kept, len(names)))
        starts = np.searchsorted(kept, starts)
        names = names[kept]
        many = lengths > 1
        names[many] = mixed(names[many] + lengths[many].astype(np.uint64) * ODD_1)
    labels = toss(names, previous(names, starts))
    for _ in range(3):
        # From 128 labels down to 6.
        before = previous(labels, starts)
        labels = table[labels.astype(np.int16) * np.int16(128) + before]
    # A phrase begins at each label that exceeds both neighbours, but not beside a text's edges.
    begins = np.zeros(len(names), bool)
    np.greater(labels[1:], labels[:-1], out=begins[1:])
    begins[:-1] &= labels[:-1] > labels[1:]
    inner = starts[starts + 1 < len(names)] + 1
    begins[inner] = begins[starts[1:] - 1] = begins[-1] = False
    begins[starts] = True
    places = np.flatnonzero(begins)
    offsets = np.arange(len(names)) - np.repeat(places, np.diff(np.append(places, len(names))))
    return mixed(np.add.reduceat(mixed(names) * PLACES[offsets & 63], places)), np.searchsorted(places, starts)


def fingerprints(texts: list[str], table: np.ndarray) -> list[str]:
    """Fingerprints of texts that aren't empty, parsed together."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    names = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    starts, of_text = np.cumsum(sizes) - sizes, np.arange(len(texts))
    least = np.full(len(texts) * BINS, ABSENT)
    level = 0
    while len(of_text):
        names, starts = next_level(names, starts, table)
        level += 1
        sizes = np.diff(np.append(starts, len(names)))
        whole = sizes == 1
        counted = np.repeat(whole | (level >= FIRST_LEVEL), sizes)
        found, owner = names[counted], np.repeat(of_text, sizes)[counted]
        np.minimum.at(least, owner * BINS + (found & np.uint64(BINS - 1)).astype(np.int64), found >> np.uint64(6))
        if whole.any():
            # Texts that have become one phrase are done.
            names, of_text = names[np.repeat(~whole, sizes)], of_text[~whole]
            starts = np.cumsum(sizes[~whole]) - sizes[~whole]
    codes = np.where(least == ABSENT, 0, mixed(least) % np.uint64(0xFFFF) + np.uint64(1)).astype(">u2")
    line = codes.tobytes().hex()
    width = BINS * CODE_WIDTH
    return [line[i:i + width] for i in range(0, len(line), width)]


def text_fingerprint(spark: SparkSession, text: Column | str) -> Column:
    """Fingerprint of a text column: ``BINS`` codes of four hexadecimal digits, 0000 where the
    text has no phrase of a class. Equal texts have equal fingerprints; a NULL or empty text
    has the empty one."""
    bound_batches(spark)

    @F.pandas_udf("string")
    def of_texts(column: pd.Series) -> pd.Series:
        table = worker_state("coin tossing", toss_table)
        result, part, held = [""] * len(column), [], 0
        values = column.tolist()
        for i, value in enumerate([*values, None]):
            if part and (i == len(values) or held + len(value or "") > PART):
                for k, code in zip(part, fingerprints([values[k] for k in part], table)):
                    result[k] = code
                part, held = [], 0
            if value:
                part.append(i)
                held += len(value)
        return pd.Series(result, dtype=object)

    return of_texts(F.col(text) if isinstance(text, str) else text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal codes among those that either fingerprint has, 0 to 1. Two empty texts
    are alike, an empty and another one are not; NULL if either is NULL."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    codes = [F.regexp_extract_all(x, F.lit(f"(.{{{CODE_WIDTH}}})")) for x in (a, b)]
    none = "0" * CODE_WIDTH
    pairs = F.arrays_zip(codes[0].alias("a"), codes[1].alias("b"))
    either = F.filter(pairs, lambda p: (F.coalesce(p["a"], F.lit(none)) != none) | (F.coalesce(p["b"], F.lit(none)) != none))
    same = F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != none))
    return F.when(a == b, 1.0).otherwise(F.size(same) / F.size(either))
