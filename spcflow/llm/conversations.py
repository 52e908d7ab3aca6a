"""Repair the structure of chat conversations at the least cost.

A well-formed conversation is an optional system turn, then user and assistant in turn, ending
with the assistant. Real logs have blank, repeated and cut-off turns, wrong roles and gaps.
``audit_conversations`` finds the cheapest edits and ``repaired_turns`` applies them:

- ``K`` keeps a turn (free), ``R`` gives it the role user or assistant (3), ``D`` deletes it (4)
  and ``I`` inserts an empty user or assistant turn (3);
- blank and repeated turns must go; a cut-off turn that stays costs 3 more.

Equal consecutive turns (same role, same fault) form a run. The cost of a run of any length
comes from the powers of its transition, a 4 x 4 table of least costs between the states of the
pattern; the edits are then read off from the same powers.

Rows are ordered by turn (NULL first), role, then text. A NULL text is blank, a NULL role is no
known role, NULL conv_ids form one conversation. An empty table gives an empty result. Other
columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spcflow.llm.worker import bound_batches, worker_state
from spcflow.operators.keys import null_safe_join
from spcflow.session import materialize

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
NEVER = 1 << 60
# States of the pattern: nothing yet, after system, after user, after assistant.
ACCEPTED = (0, NEVER, NEVER, 0)
TO_USER, TO_ASSISTANT = {0: 2, 1: 2, 3: 2}, {2: 3}
ALTERNATE = TO_USER | TO_ASSISTANT
ROLES = {2: "user", 3: "assistant"}
# A turn's symbol is 4 * role + fault.
ROLE_STEPS = [{0: 1}, TO_USER, TO_ASSISTANT, {}]
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
LEGAL_PAIRS = np.zeros((4, 4), bool)
LEGAL_PAIRS[[0, 1, 2], [1, 2, 1]] = True
NULL_ID = -(1 << 63)
WHITE = " \t\n\x0b\x0c\r"
AUDIT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def after(table: tuple, ends: tuple) -> tuple:
    """Least cost from each state through a transition to the costs ``ends`` behind it."""
    return tuple(min(a + b for a, b in zip(row, ends)) for row in table)


class LeastEdits:
    """Cheapest edits of sequences of turn symbols, with its tables kept between calls."""

    def __init__(self):
        self.inserts = [[0 if a == b else NEVER for b in range(4)] for a in range(4)]
        for a in range(4):
            once = ALTERNATE[a]
            self.inserts[a][once] = min(self.inserts[a][once], INSERT)
            twice = ALTERNATE[once]
            self.inserts[a][twice] = min(self.inserts[a][twice], 2 * INSERT)
        self.powers: dict[int, list[tuple]] = {}
        self.walks: dict[tuple, tuple[str, int]] = {}
        self.known: dict[bytes, tuple[int, str]] = {}

    def choices(self, symbol: int, state: int) -> list[tuple[str, int, int]]:
        """(edit, next state, cost) for a turn met in a state, in the order of the letters."""
        role, fault = divmod(symbol, 4)
        found = [("D", state, DELETE)]
        if fault <= TRUNCATED:
            extra = CUT_OFF if fault == TRUNCATED else 0
            if state in ROLE_STEPS[role]:
                found.append(("K", ROLE_STEPS[role][state], KEEP + extra))
            found.append(("R", ALTERNATE[state], REROLE + extra))
        return found

    def power(self, symbol: int, k: int) -> tuple:
        """Least costs between states over 2**k turns with this symbol."""
        tables = self.powers.setdefault(symbol, [])
        if not tables:
            one = [[NEVER] * 4 for _ in range(4)]
            for start in range(4):
                for middle in range(4):
                    for _, end, cost in self.choices(symbol, middle):
                        one[start][end] = min(one[start][end], self.inserts[start][middle] + cost)
            tables.append(tuple(map(tuple, one)))
        while len(tables) <= k:
            last = tables[-1]
            columns = list(zip(*last))
            tables.append(tuple(tuple(min(min(a + b for a, b in zip(row, column)), NEVER) for column in columns)
                                for row in last))
        return tables[k]

    def walk(self, symbol: int, k: int, state: int, ends: tuple) -> tuple[str, int]:
        """Edits of 2**k equal turns and the state behind them, if what follows costs ``ends``.
        Of equally cheap edits those whose letters come first."""
        least = min(ends)
        key = symbol, k, state, tuple(min(e - least, NEVER) for e in ends)
        if key not in self.walks:
            if len(self.walks) > 100_000:
                self.walks.clear()
            if k:
                first, middle = self.walk(symbol, k - 1, state, after(self.power(symbol, k - 1), ends))
                second, end = self.walk(symbol, k - 1, middle, ends)
                self.walks[key] = first + second, end
            else:
                self.walks[key] = self.one_turn(symbol, state, ends)
        return self.walks[key]

    def one_turn(self, symbol: int, state: int, ends: tuple) -> tuple[str, int]:
        best, letters = after(self.power(symbol, 0), ends), ""
        while True:
            options = self.choices(symbol, state)
            options.insert(1, ("I", None, INSERT + best[ALTERNATE[state]]))
            for letter, end, cost in options:
                if cost + (0 if end is None else ends[end]) == best[state]:
                    letters += letter
                    break
            if end is not None:
                return letters, end
            state = ALTERNATE[state]

    def edits(self, symbols: np.ndarray) -> tuple[int, str]:
        """Cost and letters of the cheapest edits."""
        key = symbols.tobytes()
        if key in self.known:
            return self.known[key]
        starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]]) if len(symbols) else np.zeros(0, int)
        runs = [(int(symbols[a]), int(n)) for a, n in zip(starts, np.diff(np.r_[starts, len(symbols)]))]
        ends = [after(self.inserts, ACCEPTED)]
        for symbol, n in reversed(runs):
            costs = ends[-1]
            for k in range(n.bit_length()):
                if n >> k & 1:
                    costs = after(self.power(symbol, k), costs)
            ends.append(costs)
        cost, state, letters = ends.pop()[0], 0, []
        for symbol, n in runs:
            behind = ends.pop()
            # Costs behind each part of the run, from its end to its start.
            parts = [(k, behind) for k in range(n.bit_length()) if n >> k & 1]
            for i in range(1, len(parts)):
                parts[i] = parts[i][0], after(self.power(symbol, parts[i - 1][0]), parts[i - 1][1])
            for k, costs in reversed(parts):
                text, state = self.walk(symbol, k, state, costs)
                letters.append(text)
        while ACCEPTED[state]:
            letters.append("I")
            state = ALTERNATE[state]
        result = cost, "".join(letters)
        if len(key) <= 64 and len(self.known) < 100_000:
            self.known[key] = result
        return result


class Conversation:
    """What is gathered of one conversation: a byte per turn and the span of its turn numbers."""

    def __init__(self, conv_id: int):
        self.conv_id, self.parts = conv_id, []
        self.first = self.last = None
        self.numbers = 0

    def add(self, symbols: np.ndarray, turns: np.ndarray) -> None:
        self.parts.append(symbols)
        turns = turns[turns != NULL_ID]
        if len(turns):
            self.numbers += int(np.count_nonzero(np.diff(turns))) + (self.last != turns[0])
            self.first = int(turns[0]) if self.first is None else self.first
            self.last = int(turns[-1])

    def row(self, editor: LeastEdits) -> tuple:
        symbols = np.concatenate(self.parts)
        faults, roles = np.bincount(symbols % 4, minlength=4), symbols // 4
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        illegal = int(np.count_nonzero(~LEGAL_PAIRS[roles[:-1], roles[1:]]))
        return (self.conv_id, gaps, int(faults[BLANK]), int(faults[DUPLICATE]), int(faults[TRUNCATED]), illegal,
                *editor.edits(symbols))


def ordered(turns: DataFrame) -> DataFrame:
    """Turns with what orders them inside a conversation; ``digest`` stands for the whole text."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(F.coalesce("conv_id", F.lit(NULL_ID)).alias("conv_id"), F.coalesce("turn", F.lit(NULL_ID)).alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.substring(text, 1, 40).alias("head"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))


ORDER = ["conv_id", "turn", "role", "head", "digest"]


def fault(text: Column) -> Column:
    """Fault of a turn by its own text: its last visible character tells if it was cut off."""
    last = F.substring(F.rtrim(text, F.lit(WHITE)), -1, 1)
    return F.when(last == "", BLANK).when(last.isin(".", "!", "?"), FINE).otherwise(TRUNCATED)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps in its turn numbers, its blank, duplicate and
    truncated turns (each turn counts for the first fault it has), illegal role pairs, and cost
    and letters (audit) of the cheapest edits; of equally cheap ones the first by ASCII.

    No text leaves its place: a conversation is told by one byte per turn, no more than its audit.
    """
    bound_batches(turns.sparkSession)
    role = F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1))
    # Equal turns are counted before they are shuffled, and only the first of equal texts stays.
    counted = ordered(turns).withColumn("fault", fault(F.col("text"))).groupBy(*ORDER, "fault").agg(F.count(F.lit(1)).alias("n"))
    first = counted.groupBy("conv_id", "role", "digest").agg(F.min("turn").alias("turn")).withColumn("is_first", F.lit(True))
    marked = counted.join(first, ["conv_id", "turn", "role", "digest"], "left").withColumn(
        "role_code", F.when(role > 0, role - 1).otherwise(3).cast("int"))
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    symbols = marked.select(*ORDER, "n", (F.col("role_code") * 4 + F.when(F.col("is_first"), F.col("fault")).otherwise(again))
                            .cast("int").alias("symbol"), (F.col("role_code") * 4 + again).cast("int").alias("again"))

    def audit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        editor, current = worker_state("conversation edits", LeastEdits), None
        columns = [c.split()[0] for c in AUDIT_SCHEMA.split(", ")]
        for frame in frames:
            ids, turn, n = (frame[c].to_numpy() for c in ("conv_id", "turn", "n"))
            done = []
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else []
            for a, b in zip(starts, np.r_[starts[1:], len(ids)] if len(ids) else []):
                if current is None or current.conv_id != ids[a]:
                    done += [current.row(editor)] if current else []
                    current = Conversation(int(ids[a]))
                first, rest, copies = frame["symbol"].to_numpy()[a:b], frame["again"].to_numpy()[a:b], n[a:b]
                places = np.cumsum(copies) - copies
                symbols = np.repeat(rest, copies).astype(np.uint8)
                symbols[places] = first
                current.add(symbols, turn[a:b])
            if done:
                yield pd.DataFrame(done, columns=columns)
        if current:
            yield pd.DataFrame([current.row(editor)], columns=columns)

    audits = symbols.repartition("conv_id").sortWithinPartitions(*ORDER).select("conv_id", "turn", "n", "symbol", "again") \
        .mapInPandas(audit, AUDIT_SCHEMA)
    return audits.withColumn("conv_id", F.nullif("conv_id", F.lit(NULL_ID)))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that remain or are new after the edits of ``audits``: conv_id, place (from 1),
    edit, role and text. Each task holds whole conversations, in order, and reads them as a
    stream, so a long one takes no more memory than its audit."""
    bound_batches(turns.sparkSession)
    texts = ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select(F.coalesce("conv_id", F.lit(NULL_ID)).alias("conv_id"), F.lit(None).cast("long").alias("turn"),
                          "audit")
    both = texts.unionByName(plans, allowMissingColumns=True)

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, plan, at, state, place, out = None, "", 0, 0, 0, []

        def inserted(at, state, place):
            while at < len(plan) and plan[at] == "I":
                at, state, place = at + 1, ALTERNATE[state], place + 1
                out.append((conv_id, place, "I", ROLES[state], ""))
            return at, state, place

        for frame in frames:
            for new_id, audit, role, text in zip(frame["conv_id"], frame["audit"], frame["role"], frame["text"]):
                if audit is not None:
                    # The plan of a conversation comes before its turns.
                    conv_id, plan, at, state, place = new_id, audit, 0, 0, 0
                    at, state, place = inserted(at, state, place)
                    continue
                edit, at = plan[at], at + 1
                if edit != "D":
                    state = ROLE_STEPS["sua".index(role[0])][state] if edit == "K" else ALTERNATE[state]
                    place += 1
                    out.append((conv_id, place, edit, role if edit == "K" else ROLES[state], text))
                at, state, place = inserted(at, state, place)
            yield pd.DataFrame(out, columns=["conv_id", "place", "edit", "role", "text"])
            out = []

    # NULL sorts first: the row with the plan has no turn.
    applied = both.repartition("conv_id").sortWithinPartitions(*ORDER).select("conv_id", "audit", "role", "text") \
        .mapInPandas(apply, "conv_id long, place long, edit string, role string, text string")
    return applied.withColumn("conv_id", F.nullif("conv_id", F.lit(NULL_ID)))


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, as lines of ``role:text``. ``repaired`` comes
    straight from ``repaired_turns``, whose tasks hold whole conversations in order."""

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        current, state, done = None, None, []
        for frame in frames:
            for conv_id, place, role, text in zip(frame["conv_id"], frame["place"], frame["role"], frame["text"]):
                if place == 1:
                    done += [(current, state.hexdigest())] if state else []
                    current, state = conv_id, hashlib.sha256()
                state.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode("utf-8"))
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
            done = []
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["conv_id", "repaired_sha256"])

    hashed = repaired.withColumn("conv_id", F.coalesce("conv_id", F.lit(NULL_ID))).select("conv_id", "place", "role", "text") \
        .mapInPandas(digest, "conv_id long, repaired_sha256 string")
    return hashed.withColumn("conv_id", F.nullif("conv_id", F.lit(NULL_ID)))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Audit and hash of the repaired text of every conversation listed in ``conversations``
    (column conv_id); those without turns have nothing to repair."""
    audits = materialize(audit_conversations(turns), "conversation-audits")
    hashes = conversation_hashes(repaired_turns(turns, audits))
    report = conversations.select("conv_id").distinct()
    for part in (audits, hashes):
        report = null_safe_join(report, part, ["conv_id"], "left", part.columns)
    counts = [c for c in audits.columns if c not in ("conv_id", "audit")]
    nothing = F.sha2(F.lit(""), 256)
    return report.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
