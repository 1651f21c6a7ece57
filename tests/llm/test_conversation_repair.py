import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from revsense.llm.conversation_repair import BlockTables, repair_conversations, report_conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Search all edits of (initial, must go, cut short) turns by cost, then by letters."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in seen:
            continue
        seen.add((i, last))
        heapq.heappush(queue, (cost + 5, audit + "I", i, NEXT[last]))
        if i < len(turns):
            role, doomed, cut = turns[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last))
            if not doomed:
                heapq.heappush(queue, (cost + 1 + 5 * cut, audit + "R", i + 1, NEXT[last]))
                if role == NEXT[last] or (role == "s" and last == ""):
                    heapq.heappush(queue, (cost + 5 * cut, audit + "K", i + 1, role))


def test_tables_find_the_cheapest_edits_and_the_least_letters():
    kinds = [("x", True, False), *itertools.product("suax", [False], [False, True])]
    draw = random.Random(3)
    cases = [list(c) for n in range(1, 4) for c in itertools.product(kinds, repeat=n)]
    cases += [draw.choices(kinds, k=draw.randrange(4, 40)) for _ in range(1500)]
    symbols = np.array([1 + kinds.index(t) for c in cases for t in c])
    cost, audits = BlockTables().cheapest_edits(symbols, np.array([len(c) for c in cases]))
    for case, *got in zip(cases, cost.tolist(), audits, strict=True):
        assert tuple(got) == cheapest(case), case


def expected(rows):
    """The report of one conversation, by the definition."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    seen, turns, faults = set(), [], defaultdict(int)
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else ""
        seen.add((role, text))
        faults[fault] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = cheapest(turns)
    numbers = {t for t, _, _ in rows if t is not None}
    out, at, last = [], 0, ""
    for letter in audit:
        role, text = rows[at][1:] if letter != "I" else (None, "")
        at += letter != "I"
        if letter == "D":
            continue
        last = role[0] if letter == "K" else NEXT[last]
        out.append((role if letter == "K" else {"u": "user", "a": "assistant"}[last], text))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults["blank"], "duplicate": faults["duplicate"], "truncated": faults["truncated"],
        "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        "cost": cost, "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()}, out


def test_reports_and_repairs_equal_a_plain_search(spark):
    # Conversations made up for this test, with broken turns on purpose.
    draw = random.Random(5)
    roles, texts = ["user", "assistant", "system", "User", None, "tool", ""], ["a.", "b?", "cut", " \t", None, "é! \n", "x. y", "."]
    talks = {c: [(None if draw.random() < 0.03 else 3 * i + draw.randrange(3), draw.choice(roles[:draw.choice([2, 7])]), draw.choice(texts))
                 for i in range(draw.choice([1, 2, 5, 9]))] for c in [None, *range(60)]}
    # Where two turns have no number, their order is by role and content, which the plain version leaves open.
    talks = {c: t for c, t in talks.items() if sum(n is None for n, _, _ in t) < 2}
    talks[1000] = [(i, ["user", "assistant"][i % 2], f"turn {i}.") for i in range(3000)]
    df = spark.createDataFrame([(c, *t, "x") for c, turns in talks.items() for t in turns], "conv_id long, turn long, role string, text string, report string")
    reports = {r.conv_id: r.asDict() for r in report_conversations(df).collect()}
    repaired = defaultdict(list)
    for r in repair_conversations(df).orderBy("position").collect():
        repaired[r.conv_id].append((r.role, r.text))
    assert reports.keys() == talks.keys()
    for conv_id, turns in talks.items():
        want, out = expected(turns)
        got = reports[conv_id]
        assert {k: got[k] for k in want} == want, (conv_id, turns)
        assert repaired[conv_id] == out
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out))
    assert report_conversations(df.limit(0)).count() == 0


def test_equal_turn_numbers_give_one_result(spark):
    df = spark.createDataFrame([(1, 0, "user", "b."), (1, 0, "assistant", "a."), (1, 0, "user", "b."), (1, None, "user", "c.")],
                               "conv_id int, turn int, role string, text string")
    first = report_conversations(df).collect()
    assert first == report_conversations(df.orderBy(F.desc("text")).repartition(3)).collect()
