"""Repair the structure of conversations with the fewest edits.

A repaired conversation is empty or has an optional system turn followed by pairs of a user
and an assistant turn, without blank, repeated or cut-off turns. A turn is kept (K),
given the role of user or assistant (R) or deleted (D), and empty turns are inserted (I).

What an edit costs depends only on the turn's role and fault and on where in the pattern the
turns before it end. So a stretch of turns is a small matrix: the cost of getting from
each such place to each other one, with a rope of the edits. Matrices of neighbouring
stretches multiply, with sums for products and minima for sums. Conversations look much
alike, so the turns of many are first compressed by Re-Pair: the most frequent pair of
neighbouring symbols becomes a new symbol until no pair is frequent. Each rule's
matrix is made once from those of its two symbols and serves all conversations; a
conversation then takes one step per symbol that is left.

Of equally cheap repairs the one whose edits sort first as text is taken. Edits of a stretch
end with that of its last turn, so none is the beginning of another, and comparing them
part by part is enough: ropes carry ranks and are only written out for the result.

Two passes read each conversation in order: one over roles and hashes finds the edits, the
other hashes the repaired text, which can only be done in one sequence. Neither holds
a conversation in memory: the first keeps a few numbers for each compressed symbol.

Defined results: null roles and texts count as one space; turns stand by number, nulls first,
then by role and text hash; conversations without turns have zeros, no edits and the hash
of the empty text; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import slices

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5  # for each cut-off turn that stays
# Places in the pattern: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = PLACES = range(4)
#: Where an inserted or re-roled turn leads from each place.
NEXT = [USER, USER, ASSISTANT, USER]
#: Empty turns that complete the pattern from each place.
CLOSING = ["", INSERT * 2, INSERT, ""]
#: Turns as symbols: 0 must go; others are 1 + 2 * role (system, user, assistant, other) + whether cut off.
TURNS = 9
INITIALS = "sua"
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
FAULTS = BLANK, REPEATED, CUT = 1, 2, 3
NOWHERE = -(1 << 63)  # where turns without a number stand

Matrix = list[tuple[int, int, int] | None]  # by 4 * from + to: cost, rank of the edits, place between the two halves


def _ranked(entries: dict[int, tuple[int, object, int]]) -> Matrix:
    """A matrix of entries (cost, edits in any comparable form, place between)."""
    rank = {edits: i for i, edits in enumerate(sorted({e[1] for e in entries.values()}))}
    return [(entries[i][0], rank[entries[i][1]], entries[i][2]) if i in entries else None for i in range(16)]


def _turn_edits(symbol: int) -> dict[int, tuple[int, str]]:
    """By 4 * from + to: the cheapest edits that end with that of one turn."""
    role, cut = divmod(symbol - 1, 2)
    found: dict[int, tuple[int, str]] = {}
    for start in PLACES:
        at = start
        for inserted in range(3):
            steps = [(DELETE, at, 0)]
            if symbol:
                steps.append((REROLE, NEXT[at], cut * CUT_OFF))
                if role == 0 and at == START or role == 1 and at != USER or role == 2 and at == USER:
                    steps.append((KEEP, (SYSTEM, USER, ASSISTANT)[role], cut * CUT_OFF))
            for edit, to, more in steps:
                way = (inserted * COSTS[INSERT] + COSTS[edit] + more, INSERT * inserted + edit)
                found[4 * start + to] = min(way, found.get(4 * start + to, way))
            at = NEXT[at]
    return found


TURN_EDITS = [_turn_edits(s) for s in range(TURNS)]
TURN_MATRICES = [_ranked({i: (*way, 0) for i, way in edits.items()}) for edits in TURN_EDITS]


class Grammar:
    """Rules shared by many sequences of turns, each with its matrix."""

    def __init__(self) -> None:
        self.rules: list[tuple[int, int]] = []
        self.matrices = list(TURN_MATRICES)

    def compress(self, symbols: np.ndarray, least: int) -> np.ndarray:
        """Replace pairs that occur ``least`` times or more by rules; -1 separates sequences."""
        while len(symbols) > 1:
            size = len(self.matrices)
            a, b = symbols[:-1], symbols[1:]
            pairs = np.where((a >= 0) & (b >= 0), a * size + b, -1)
            seen = np.bincount(pairs[pairs >= 0], minlength=1)
            best = int(seen.argmax())
            if seen[best] < least:
                break
            at = np.flatnonzero(pairs == best)
            # of overlapping pairs (x x x) every other one counts
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            symbols = symbols.copy()
            symbols[at] = size
            symbols = np.delete(symbols, at + 1)
            self._add(*divmod(best, size))
        return symbols

    def _add(self, left: int, right: int) -> None:
        a, b = self.matrices[left], self.matrices[right]
        entries = {}
        for i in range(16):
            ways = [
                (x[0] + y[0], (x[1], y[1]), k)
                for k in PLACES
                if (x := a[i // 4 * 4 + k]) and (y := b[4 * k + i % 4])
            ]
            if ways:
                entries[i] = min(ways)
        self.rules.append((left, right))
        self.matrices.append(_ranked(entries))

    def edits(self, symbol: int, start: int, to: int) -> str:
        """Write out the rope of a symbol."""
        out, todo = [], [(symbol, start, to)]
        while todo:
            symbol, start, to = todo.pop()
            if symbol < TURNS:
                out.append(TURN_EDITS[symbol][4 * start + to][1])
            else:
                left, right = self.rules[symbol - TURNS]
                between = self.matrices[symbol][4 * start + to][2]
                todo += [(right, between, to), (left, start, between)]
        return "".join(out)


class Repair:
    """The cheapest edits of one conversation, found symbol by symbol."""

    def __init__(self) -> None:
        self.ways: dict[int, tuple[int, int]] = {START: (0, 0)}  # by place: cost, rank of the edits so far
        self.steps: list[tuple[Grammar, int, bytes]] = []  # where the best way to each place came from

    def extend(self, grammar: Grammar, symbols: list[int]) -> None:
        for symbol in symbols:
            matrix = grammar.matrices[symbol]
            found = {
                to: min(
                    (cost + x[0], (rank, x[1]), start)
                    for start, (cost, rank) in self.ways.items()
                    if (x := matrix[4 * start + to])
                )
                for to in PLACES
                if any(matrix[4 * start + to] for start in self.ways)
            }
            rank = {edits: i for i, edits in enumerate(sorted({w[1] for w in found.values()}))}
            self.ways = {to: (cost, rank[edits]) for to, (cost, edits, _) in found.items()}
            self.steps.append((grammar, symbol, bytes(found[to][2] if to in found else 0 for to in PLACES)))

    def finish(self) -> tuple[int, str]:
        """Cost and edits."""
        cost, _, closing, at = min((cost + len(CLOSING[to]) * COSTS[INSERT], rank, CLOSING[to], to) for to, (cost, rank) in self.ways.items())
        out = [closing]
        for grammar, symbol, back in reversed(self.steps):
            out.append(grammar.edits(symbol, back[at], at))
            at = back[at]
        return cost, "".join(reversed(out))


class _Conversation:
    """What is known of the conversation that is being read."""

    def __init__(self, name: object) -> None:
        self.name, self.repair = name, Repair()
        self.faults = [0] * 4
        self.illegal, self.last = 0, None
        self.numbers, self.low, self.high = 0, None, None

    def row(self, solved: tuple[int, str] | None = None) -> tuple:
        cost, edits = solved or self.repair.finish()
        gaps = self.high - self.low + 1 - self.numbers if self.numbers else 0
        return self.name, gaps, self.faults[BLANK], self.faults[REPEATED], self.faults[CUT], self.illegal, cost, edits


SUMMARY = "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _sorted_turns(batches: Iterator[pa.RecordBatch], turns: int) -> Iterator[pa.Table]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= turns:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def _summaries(tables: Iterator[pa.Table], least: int) -> Iterator[list[tuple]]:
    """Rows of ``SUMMARY`` for turns sorted by conversation; a conversation may span tables.

    Rows of kind 0 name a conversation, those of kind 1 announce that the next turn is the first with its role and text.
    """
    open_: _Conversation | None = None
    first = False
    for table in tables:
        kind = table.column("kind").to_numpy()
        names = table.column("conv_id")
        turn = kind == 2
        new = np.append(first, kind[:-1] == 1)
        first = bool(kind[-1] == 1)
        fault = table.column("fault").to_numpy()
        fault = np.where(turn & (fault != BLANK) & ~new, REPEATED, fault)
        roles = table.column("role").to_pylist()
        code = {r: INITIALS.find(r[:1]) % 4 if r else 3 for r in set(roles)}
        role = np.fromiter(map(code.__getitem__, roles), np.int64, len(roles))
        symbol = np.where((fault == BLANK) | (fault == REPEATED), 0, 1 + 2 * role + (fault == CUT))
        ids = names.to_pylist()
        cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
        groups = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))[turn]
        # equal sequences are compressed and solved once
        symbol, role, fault = symbol[turn], role[turn], fault[turn]
        ends = np.searchsorted(groups, np.arange(len(cuts)))
        parts = [symbol[a:b].tobytes() for a, b in zip(ends, ends[1:])]
        number = {p: i for i, p in enumerate(dict.fromkeys(parts))}
        grammar = Grammar()
        joined = [np.append(np.frombuffer(p, np.int64), -1) for p in number]
        packed = grammar.compress(np.concatenate(joined), least)
        short = [s[:-1].tolist() for s in np.split(packed, np.flatnonzero(packed == -1) + 1)[:-1]]
        solved: dict[int, tuple[int, str]] = {}
        numbers = table.column("turn").to_pylist()
        numbers = [n for n, t in zip(numbers, turn) if t]
        out = []
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            name = ids[cuts[i]]
            goes_on = open_ is not None and open_.name == name
            if open_ is not None and not goes_on:
                out.append(open_.row())
                open_ = None
            now = open_ or _Conversation(name)
            for r, f in zip(role[a:b].tolist(), fault[a:b].tolist()):
                now.faults[f] += 1
                initial = "sua?"[r]
                now.illegal += now.last is not None and (now.last, initial) not in LEGAL
                now.last = initial
            for n in numbers[a:b]:
                if n is not None and n != now.high:  # in ascending order
                    now.numbers, now.low, now.high = now.numbers + 1, n if now.low is None else now.low, n
            at = number[parts[i]]
            if i == len(ends) - 2 or goes_on:  # it may go on in the next table
                now.repair.extend(grammar, short[at])
                open_ = now
                continue
            if at not in solved:
                repair = Repair()
                repair.extend(grammar, short[at])
                solved[at] = repair.finish()
            out.append(now.row(solved[at]))
        yield out
    if open_ is not None:
        yield [open_.row()]


def _repaired_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Each summary row, which stands before its conversation's turns, with the hash of the repaired text."""
    summary, digest, edits, at, place, any_text = None, None, "", 0, START, False

    def say(text: str) -> None:
        nonlocal any_text
        digest.update(("\n" * any_text + text).encode())
        any_text = True

    def move(edit: str, role: str = "", text: str = "") -> None:
        nonlocal place
        if edit == KEEP:
            place = (SYSTEM, USER, ASSISTANT)[INITIALS.index(role[0])]
        elif edit != DELETE:
            place = NEXT[place]
            role = "user" if place == USER else "assistant"
        if edit != DELETE:
            say(f"{role}:{text}")

    def close() -> tuple:
        for edit in edits[at:]:
            move(edit)
        return *summary, digest.hexdigest()

    for batch in batches:
        out = []
        audits, roles, texts = (batch.column(c).to_pylist() for c in ("audit", "role", "text"))
        for i, (audit, role, text) in enumerate(zip(audits, roles, texts)):
            if audit is not None:
                if summary is not None:
                    out.append(close())
                summary = tuple(batch.column(c)[i].as_py() for c in range(8))
                digest, edits, at, place, any_text = hashlib.sha256(), audit, 0, START, False
                continue
            while edits[at] == INSERT:
                move(INSERT)
                at += 1
            move(edits[at], role, text)
            at += 1
        yield out
    if summary is not None:
        yield [close()]


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, least: int = 8, turns_at_once: int = 200_000) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits with their cost, and the hash of the repaired text.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) names others that have
    no turns left. Pairs of symbols that occur ``least`` times among ``turns_at_once`` turns become rules.
    """
    text = F.coalesce("text", F.lit(" "))
    last = F.regexp_extract(text, r"(?s)([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    turns = turns.select(
        "conv_id",
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        text.alias("text"),
        F.coalesce(F.col("turn").cast("long"), F.lit(NOWHERE)).alias("at"),
        F.unhex(F.md5(text.cast("binary"))).alias("digest"),
        F.when(last == "", BLANK).when(~last.isin(*".!?"), CUT).otherwise(0).alias("fault"),
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "at", "role", "digest", "kind"]
    light = turns.drop("text").withColumn("kind", F.lit(2))
    firsts = light.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).withColumn("kind", F.lit(1))
    named = [light, firsts]
    if conversations is not None:
        named.append(conversations.select("conv_id").distinct().select("conv_id", F.lit(NOWHERE).alias("at"), F.lit("").alias("role"), F.lit(0).alias("kind")))
    light = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), named)
    light = light.repartition("conv_id").sortWithinPartitions(*order)
    light = light.select("conv_id", "turn", "role", F.coalesce("fault", F.lit(0)).alias("fault"), "kind")

    def made(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)

    def schema_of(batch: pa.Schema, hashed: bool) -> pa.Schema:
        fields = [("conv_id", batch.field("conv_id").type), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())]
        return pa.schema(fields + [("repaired_sha256", pa.string())] * hashed)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def tables() -> Iterator[pa.Table]:
            nonlocal schema
            for table in _sorted_turns(batches, turns_at_once):
                schema = schema or schema_of(table.schema, False)
                yield table

        for rows in _summaries(tables(), least):
            yield made(rows, schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def known() -> Iterator[pa.RecordBatch]:
            nonlocal schema
            for batch in slices(batches, "text"):
                schema = schema or schema_of(batch.schema, True)
                yield batch

        for rows in _repaired_hashes(known()):
            yield made(rows, schema)

    summaries = light.mapInArrow(find, SUMMARY.format(kind))
    texts = turns.select("conv_id", "at", "role", "digest", "text")
    both = summaries.withColumns({"at": F.lit(NOWHERE), "role": F.lit("")}).unionByName(texts, allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "at", "role", "digest")
    both = both.select(*summaries.columns, "role", "text")
    return both.mapInArrow(write, SUMMARY.format(kind) + ", repaired_sha256 string")
