"""Finding the cheapest edits that give a conversation a valid sequence of roles.

A valid conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Blank and repeated turns have to go, and a turn
that breaks off is dear to keep.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsense.llm.corpus import BLANKS

#: Costs of the edits; keeping a turn is free, unless it is cut short.
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
#: Turns that one table lookup passes.
BLOCK = 4

# Where a conversation can stand: at its start, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The only turn that may be added or renamed to at each place.
WANTED = (USER, USER, ASSISTANT, USER)
FOLLOWS = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
OTHER = 4
# A turn is read as one symbol: padding, a turn that must go, or a role that is whole or cut short.
PADDING, DOOMED, FIRST_ROLE = 0, 1, 2
SYMBOLS = FIRST_ROLE + 2 * OTHER
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPORT_COLUMNS = [c.split()[0] for c in REPORT.split(", ")]


class BlockTables:
    """Steps of the edit costs for every block of BLOCK turns, worked out once.

    The state is the cost of the rest of a conversation for each place it can
    be entered at, less the least of the four. As inserts bound the
    differences, there are only a few such vectors, so a block leads from one to another
    by lookup.
    """

    def __init__(self) -> None:
        end = self._with_inserts([0, np.inf, np.inf, 0])
        self.vectors, known = [end], {end: 0}
        step, cost = [], []
        for after in self.vectors:
            moves = []
            for symbol in range(SYMBOLS):
                before = self._before(after, symbol)
                least = min(before)
                vector = tuple(x - least for x in before)
                if vector not in known:
                    known[vector] = len(self.vectors)
                    self.vectors.append(vector)
                moves.append((known[vector], least))
            step.append([m[0] for m in moves])
            cost.append([m[1] for m in moves])
        self.step = np.array(step)
        self.block, self.block_cost = self.step, np.array(cost, np.int64)
        for _ in range(BLOCK - 1):
            rest, rest_cost = self.block, self.block_cost
            self.block = np.concatenate([self.step[rest, s] for s in range(SYMBOLS)], axis=1)
            self.block_cost = np.concatenate([rest_cost + np.array(cost, np.int64)[rest, s] for s in range(SYMBOLS)], axis=1)
        self.from_start = np.array([v[START] for v in self.vectors], np.int64)
        self.letters, self.place = self._choices()
        self.at_end = ["", "II", "I", ""]

    @staticmethod
    def _with_inserts(costs: list[float]) -> tuple[float, ...]:
        for _ in range(3):
            costs = [min(c, INSERT + costs[WANTED[q]]) for q, c in enumerate(costs)]
        return tuple(costs)

    @staticmethod
    def _edits(after: tuple[float, ...], symbol: int, place: int) -> list[tuple[str, float, int]]:
        """Ways to pass a turn as (letter, cost of it and the rest, next place), by letter."""
        edits = [("D", DELETE + after[place], place)]
        if symbol >= FIRST_ROLE:
            role, cut = divmod(symbol - FIRST_ROLE, 2)
            role += 1
            if place in FOLLOWS.get(role, ()):
                edits.append(("K", cut * KEEP_TRUNCATED + after[role], role))
            edits.append(("R", REROLE + cut * KEEP_TRUNCATED + after[WANTED[place]], WANTED[place]))
        return edits

    def _before(self, after: tuple[float, ...], symbol: int) -> tuple[float, ...]:
        if symbol == PADDING:
            return after
        return self._with_inserts([min(cost for _, cost, _ in self._edits(after, symbol, place)) for place in range(4)])

    def _choices(self) -> tuple[list[str], np.ndarray]:
        """The least letters among the cheapest edits for each (vector after a turn, turn, place), and where they lead."""
        letters, places = [], []
        for after in self.vectors:
            for symbol in range(SYMBOLS):
                before = self._before(after, symbol)
                for place in range(4):
                    done = ""
                    while symbol != PADDING:
                        edits = [*self._edits(after, symbol, place), ("I", INSERT + before[WANTED[place]], WANTED[place])]
                        letter, _, following = min(e for e in edits if e[1] == before[place])
                        done, place = done + letter, following
                        if letter != "I":
                            break
                    letters.append(done)
                    places.append(place)
        return letters, np.array(places)

    def cheapest_edits(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """Cost and edits of each conversation; ``symbols`` holds their turns one after another.

        Blocks are passed from the last to the first, keeping only the vector
        at each block's end. Then each block is expanded backward from there,
        and the edits are read off from the start, where the first cheapest letter is right for good.
        """
        n, blocks = len(sizes), -(-sizes // BLOCK)
        first_block = np.r_[0, np.cumsum(blocks)[:-1]]
        begins = first_block * BLOCK + blocks * BLOCK - sizes
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        grid = np.zeros(int(blocks.sum()) * BLOCK, np.int64)
        grid[np.repeat(begins - starts, sizes) + np.arange(len(symbols))] = symbols
        turns = grid.reshape(-1, BLOCK)
        codes = turns @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)

        vector, cost = np.zeros(n, np.int64), np.zeros(n, np.int64)
        after = np.zeros_like(turns)
        by_size = np.argsort(-blocks, kind="stable")
        longer = n - np.searchsorted(np.sort(blocks), np.arange(1, blocks.max(initial=0) + 1))
        for i, active in enumerate(longer.tolist()):
            some = by_size[:active]
            at = first_block[some] + blocks[some] - 1 - i
            after[at, -1] = vector[some]
            cost[some] += self.block_cost[vector[some], codes[at]]
            vector[some] = self.block[vector[some], codes[at]]
        cost += self.from_start[vector]

        for i in range(BLOCK - 1, 0, -1):
            after[:, i - 1] = self.step[after[:, i], turns[:, i]]
        choice, place = (after * SYMBOLS + turns).ravel() * 4, np.zeros(n, np.int64)
        for i in range(BLOCK * len(longer)):
            some = by_size[:longer[i // BLOCK]]
            at = first_block[some] * BLOCK + i
            choice[at] += place[some]
            place[some] = self.place[choice[at]]
        letters = list(map(self.letters.__getitem__, choice.tolist()))
        return cost, ["".join(letters[a:b]) + self.at_end[p]
                      for a, b, p in zip(begins.tolist(), (begins + sizes).tolist(), place.tolist(), strict=True)]


_TABLES: list[BlockTables] = []


def _tables() -> BlockTables:
    if not _TABLES:
        _TABLES.append(BlockTables())
    return _TABLES[0]


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest edits of conversations given as sorted lists of (turn, role, hash, second hash, kind, blank, cut)."""
    for batch in batches:
        lists = batch.column(1)
        turn, _, one, two, kind, blank, cut = lists.flatten().flatten()
        sizes = np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        blank, cut, kind = (c.to_numpy(zero_copy_only=False) for c in (blank, cut, kind))
        order = np.lexsort((np.arange(len(owner)), two.to_numpy(), one.to_numpy(), owner))
        keys = np.stack([owner, one.to_numpy(), two.to_numpy()])[:, order]
        repeated = np.zeros(len(owner), bool)
        repeated[order[1:]] = (keys[:, 1:] == keys[:, :-1]).all(axis=0)
        repeated &= ~blank
        cut = cut & ~blank & ~repeated
        symbols = np.where(blank | repeated, DOOMED, FIRST_ROLE + 2 * (kind - 1) + cut)
        cost, audits = _tables().cheapest_edits(symbols, sizes)

        same = owner[1:] == owner[:-1]
        legal = np.zeros((OTHER + 1, OTHER + 1), bool)
        legal[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True
        illegal = owner[1:][same & ~legal[kind[:-1], kind[1:]]]
        # The turns are sorted with the missing ones first, so each step up between neighbours counts what it leaves out.
        known = turn.is_valid().to_numpy(zero_copy_only=False)
        number = turn.fill_null(0).to_numpy()
        steps = np.where(same & known[:-1], number[1:] - number[:-1], 0)
        gaps = np.zeros(len(sizes), np.int64)
        np.add.at(gaps, owner[1:], np.maximum(steps - 1, 0))

        def count(owners: np.ndarray) -> pa.Array:
            return pa.array(np.bincount(owners, minlength=len(sizes)), pa.int64())

        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(gaps), count(owner[blank]), count(owner[repeated]), count(owner[cut]), count(illegal),
             pa.array(cost), pa.array(audits, pa.string())],
            ["conv_id", *REPORT_COLUMNS])


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's report, followed by its turns in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                        F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two"))
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    visible = F.rtrim("text", F.lit(BLANKS))
    facts = F.struct("turn", "role", "one", "two", kind.alias("kind"), (visible == "").alias("blank"),
                     (~F.substring(visible, -1, 1).isin(".", "!", "?")).alias("cut"))
    reports = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(facts)).alias("turns"))
               .mapInArrow(_reports, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}"))
    return (reports.select("conv_id", F.struct(F.expr("* except (conv_id)")).alias("report"))
            .unionByName(rows, allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("report").isNull(), "turn", "role", "one", "two"))


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, dict, str | None, str | None]]:
    """Apply the edits while the turns stream by: (conv_id, report, role, text), with a null role at the start of each conversation."""
    conv_id, report, audit, at, place = None, None, "", 0, START

    def inserted() -> Iterator[tuple]:
        nonlocal at, place
        while audit[at:at + 1] == "I":
            at, place = at + 1, WANTED[place]
            yield conv_id, report, ROLES[place], ""

    for batch in batches:
        for row in batch.to_pylist():
            if row["report"] is not None:
                yield from inserted()
                conv_id, report, at, place = row["conv_id"], row["report"], 0, START
                audit = report["audit"]
                yield conv_id, report, None, None
                continue
            yield from inserted()
            letter, role = audit[at], row["role"]
            at += 1
            if letter == "D":
                continue
            place = WANTED[place] if letter == "R" else {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            yield conv_id, report, ROLES[place] if letter == "R" else role, row["text"]
    yield from inserted()


def _turn_rows(edited: Iterable[tuple]) -> Iterator[tuple]:
    position = 0
    for conv_id, _, role, text in edited:
        if role is None:
            position = 0
        else:
            yield conv_id, position, role, text
            position += 1


def _report_rows(edited: Iterable[tuple]) -> Iterator[tuple]:
    current, digest, mark = None, hashlib.sha256(), b""
    for conv_id, report, role, text in edited:
        if role is None:
            if current:
                yield *current, digest.hexdigest()
            current, digest, mark = (conv_id, *map(report.__getitem__, REPORT_COLUMNS)), hashlib.sha256(), b""
        else:
            digest.update(mark + f"{role}:{text}".encode())
            mark = b"\n"
    if current:
        yield *current, digest.hexdigest()


def _stream(turns: DataFrame, rows: Callable[[Iterable[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """Run ``rows`` over the edited turns of each partition."""
    names = ["conv_id", *[c.split()[0] for c in columns.split(", ")]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for first in batches:
            found = rows(_edited(chain([first], batches)))
            types = [first.schema.field("conv_id").type, *[pa.int64() if "long" in c else pa.string() for c in columns.split(", ")]]
            while held := list(islice(found, 1000)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)

    return _sorted_turns(turns).mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {columns}")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its cheapest edits, as conv_id, position (from 0), role and text.

    Takes one row per turn: conv_id, turn, role and text, in the order of
    ``turn``, nulls first, and by role and content where it is equal. A null role
    or text counts as empty, and rows without a conv_id form one
    conversation. Other columns are ignored. A conversation's texts are
    streamed; only a few bytes per turn are held at once.
    """
    return _stream(turns, _turn_rows, "position long, role string, text string")


def report_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a fingerprint of the repaired turns, one row per conversation.

    Takes the same rows as :func:`repair_conversations`. ``gaps`` counts the
    numbers missing between a conversation's turns. Each turn counts for
    its first fault: ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (no closing mark at the end). ``illegal`` counts neighbours
    whose roles may not follow each other. ``audit`` has one letter per edit:
    Keep, Rerole, Delete or Insert; of equally cheap ones it is the first in
    the alphabet. ``repaired_sha256`` is taken from the repaired turns, each
    as ``role:text``, joined by line feeds.
    """
    return _stream(turns, _report_rows, f"{REPORT}, repaired_sha256 string")
