"""Conversation repair against a search over all edits, on made-up turns."""

import hashlib
import heapq
import itertools
import random

import numpy as np

from spcflow.llm import conversations as cv

STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "": {}}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, letters and result of the cheapest edits; turns are (role, fault, text)."""
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, letters, i, state, out = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in (0, 3):
            return cost, letters, out
        for c in "ua":
            if state in STEPS[c]:
                heapq.heappush(heap, (cost + 3, letters + "I", i, STEPS[c][state], (*out, (NAMES[c], ""))))
        if i == len(turns):
            continue
        role, fault, text = turns[i]
        heapq.heappush(heap, (cost + 4, letters + "D", i + 1, state, out))
        if fault in (cv.FINE, cv.TRUNCATED):
            extra = 3 * (fault == cv.TRUNCATED)
            if state in STEPS.get(role[:1], {}):
                heapq.heappush(heap, (cost + extra, letters + "K", i + 1, STEPS[role[:1]][state], (*out, (role, text))))
            for c in "ua":
                if state in STEPS[c]:
                    heapq.heappush(heap, (cost + extra + 3, letters + "R", i + 1, STEPS[c][state], (*out, (NAMES[c], text))))


def test_edits_equal_the_cheapest_of_all():
    editor, r = cv.LeastEdits(), random.Random(3)
    short = [s for n in range(4) for s in itertools.product(range(0, 16, 1), repeat=n) if n < 3 or r.random() < 0.1]
    runs = [[x for _ in range(r.randint(1, 5)) for x in [r.randrange(16)] * r.choice([1, 2, 3, 9, 20])] for _ in range(150)]
    for symbols in [*short, *runs]:
        turns = [("sua"[s // 4] if s < 12 else "", s % 4, "") for s in symbols]
        assert editor.edits(np.array(symbols, np.uint8)) == cheapest(turns)[:2], symbols


def test_a_run_of_a_million_equal_turns_is_short_work():
    cost, letters = cv.LeastEdits().edits(np.full(1_000_000, 4, np.uint8))
    assert cost == 3 * 500_000 and len(letters) == 1_000_000


def test_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 9, "user", "cut"), (2, None, "assistant", "early."),
        (3, 0, None, None), (3, 1, "", " \t\n"), (3, 2, "tool", "x."),
        (None, 0, "user", "Nobody's."), (4, 1, "user", "y" * 300_000 + "."), (4, 2, "assistant", "Long."),
        *[(5, i, "user", "Same.") for i in range(300)],
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    listed = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    got = {r.conv_id: r for r in cv.repair_report(turns, listed).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 9, None}
    assert (got[1].cost, got[1].audit, got[1].illegal) == (0, "KKK", 0)
    assert (got[2].gaps, got[2].duplicate, got[2].truncated, got[2].illegal) == (3, 1, 1, 2)
    assert (got[3].blank, got[3].truncated, got[3].audit) == (2, 0, "DDD")
    assert got[5].duplicate == 299
    assert (got[9].cost, got[9].audit, got[9].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    for conv_id in (1, 2, 3, 4, 5, None):
        told = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id)
        seen, turns_ = set(), []
        for _, _, role, text in told:
            last = text.rstrip(cv.WHITE)[-1:]
            fault = cv.BLANK if not last else cv.DUPLICATE if (role, text) in seen else cv.FINE if last in ".!?" else cv.TRUNCATED
            seen.add((role, text))
            turns_.append((role, fault, text))
        cost, letters, out = cheapest(turns_)
        text = "\n".join(f"{r}:{t}" for r, t in out)
        assert (got[conv_id].cost, got[conv_id].audit, got[conv_id].repaired_sha256) == (
            cost, letters, hashlib.sha256(text.encode()).hexdigest())
    assert cv.repair_report(turns.where("false"), turns.where("false")).count() == 0
