"""Repairs compared with a search through all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from trackframe.llm import conversations as C

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(rows):
    """Counts, cost, audit and repaired lines of one conversation's rows in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    # Cheapest first, then by letters; a prefix of role initials settles what may follow.
    best, queue = {}, [(0, "", 0, "", ())]
    while queue:
        cost, audit, i, roles, lines = heapq.heappop(queue)
        if i == len(rows) and SOUND.fullmatch(roles):
            break
        key = (i, roles[-1:] or "-")
        if best.setdefault(key, cost) < cost:
            continue
        options = [(2, "I", 0, r[0], (f"{r}:",)) for r in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            options.append((3, "D", 1, "", ()))
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                options += [(cut, "K", 1, role[:1] or "?", (f"{role}:{text}",))]
                options += [(2 + cut, "R", 1, r[0], (f"{r}:{text}",)) for r in ("user", "assistant")]
        for more, letter, taken, initial, added in options:
            now = roles + initial
            if SOUND.fullmatch(now) or SOUND.fullmatch(now + "a") or now == "s":
                heapq.heappush(queue, (cost + more, audit + letter, i + taken, now, lines + added))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit), hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(rng, n):
    return [(i if rng.random() < 0.9 else None, rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(["Yes.", "No", " ", "Why? ", f"{i}!", f"{i}?"])) for i in range(n)]


@pytest.fixture(scope="module")
def repaired(spark):
    rng = random.Random(3)
    made = {i: made_up(rng, rng.randint(1, 7)) for i in range(400)}
    made = {i: sorted(rows, key=lambda r: (r[0] is not None, r[0])) for i, rows in made.items() if sum(r[0] is None for r in rows) < 2}
    turns = spark.createDataFrame([(i, *r) for i, rows in made.items() for r in rows], SCHEMA).repartition(5)
    audits = C.audit_conversations(turns)
    sums = {r[0]: r[1] for r in C.conversation_checksums(C.repaired_turns(turns, audits)).collect()}
    return made, {r.conv_id: tuple(r)[1:] for r in audits.collect()}, sums


def test_repairs_are_the_cheapest_and_first(repaired):
    made, audits, sums = repaired
    assert audits.keys() == made.keys()
    for i, rows in made.items():
        wanted, digest = plain_repair(rows)
        assert audits[i] == wanted, rows
        assert sums.get(i, hashlib.sha256().hexdigest()) == digest


def test_long_conversations_in_parts_have_the_same_edits():
    rng, costs = random.Random(8), C.EditCosts()
    turns = [bytes(4 * rng.randrange(4) + rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(n)) for n in (1, 5, 300, 301, 1000, 2500)]
    whole = C.cheapest_edits(costs, turns)
    assert whole == C.cheapest_edits(costs, turns, part=64)
    for t, (_, audit) in zip(turns, whole):
        assert sum(letter != "I" for letter in audit) == len(t)


def test_odd_rows_have_a_result(spark):
    rows = [(1, 0, None, None), (2, None, "user", "Hi."), (2, None, "user", "Hi."), (None, 1, "user", "So?"), (None, 2, "assistant", "Yes."), (3, 5, "", "x" * 100_000), (3, 9, "user", "Same."), (3, 9, "user", "Same.")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"audit": F.lit(1), "position": F.lit("p")})
    audits = C.audit_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {1: (0, 1, 0, 0, 0, 3, "D"), 2: (0, 0, 1, 0, 1, 5, "KDI"), 3: (3, 0, 1, 1, 2, 8, "DKDI"), None: (0, 0, 0, 0, 0, 0, "KK")}
    texts = {(r.conv_id, r.position): (r.role, r.text) for r in C.repaired_turns(turns, audits).collect()}
    assert texts == {
        (None, 0): ("user", "So?"), (None, 1): ("assistant", "Yes."),
        (2, 0): ("user", "Hi."), (2, 1): ("assistant", ""), (3, 0): ("user", "Same."), (3, 1): ("assistant", ""),
    }
    assert C.audit_conversations(turns.limit(0)).collect() == []
