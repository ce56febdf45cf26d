from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tidewatch.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, codes int"
WORD = re.compile("[^\x20\x09-\x0d]")


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        characters = WORD.findall(text)
        fault = "blank" if not characters else "duplicate" if (role, text) in seen else "truncated" if characters[-1] not in ".!?" else None
        seen.add((role, text))
        out.append(fault)
    return out


def brute_force(rows):
    """Cheapest edits by trying all of them: every way to drop, keep or rename turns and to insert up to two between."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    marks, best = faults(rows), None
    options = []
    for (_, role, text), mark in zip(rows, marks):
        extra = 5 if mark == "truncated" else 0
        moves = [("D", 2, None)]
        if mark in (None, "truncated"):
            moves += [("K", extra, (role, text)), ("R", 1 + extra, ("user", text)), ("R", 1 + extra, ("assistant", text))]
        options.append(moves)
    inserts = [("", 0, []), *[("I", 5, [(r, "")]) for r in ("user", "assistant")], ("II", 10, [("user", ""), ("assistant", "")])]
    for moves in itertools.product(*options, repeat=1):
        spent = sum(m[1] for m in moves)
        if best and spent > best[0]:
            continue
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            cost = spent + sum(a[1] for a in added)
            if best and cost > best[0]:
                continue
            out, audit = [], ""
            for a, m in itertools.zip_longest(added, moves):
                audit += a[0] + (m[0] if m else "")
                out += a[2] + ([m[2]] if m and m[2] else [])
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
                best = min(best or (cost, audit, out), (cost, audit, out))
    turns = [t for t, *_ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *[marks.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        best[0],
        best[1],
        hashlib.sha256("\n".join(f"{r}:{x}" for r, x in best[2]).encode()).hexdigest(),
    )


def made_up_turns(seed, conversations, longest):
    draw = random.Random(seed)
    for conv in range(conversations):
        for turn in range(draw.randint(1, longest)):
            role = draw.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None])
            yield conv, draw.choice([turn, turn, turn, turn + 1, None]), role, draw.choice(["Yes.", "No!", "Why?", "cut", "", " \n", None, "ü.\t", f"{turn}."])


def repaired(spark, rows, **options):
    found = repair_conversations(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), **options).collect()
    assert len({r.conv_id for r in found}) == len(found)
    return {r.conv_id: tuple(r)[1:] for r in found}


@pytest.mark.parametrize("chunk", [4096, 2])
def test_equals_brute_force(spark, chunk):
    """Made-up conversations; small chunks need the fix-up passes."""
    rows = list(made_up_turns(5, 60, 5))
    want = {c: brute_force([r[1:] for r in group]) for c, group in itertools.groupby(rows, lambda r: r[0])}
    assert repaired(spark, rows, chunk_turns=chunk) == want


def test_long_conversation_in_many_chunks(spark):
    """One conversation over all tasks gives what a single chunk gives."""
    draw = random.Random(8)
    rows = [(7, i, draw.choice(["user", "assistant"]), draw.choice(["Yes.", f"{i}.", f"{i}!", "cut"])) for i in range(3000)]
    want = repaired(spark, rows)
    assert repaired(spark, rows, chunk_turns=50) == want and len(want[7][6]) >= 3000


def test_odd_rows(spark):
    """Repeated rows, conversations without turns, rows without conversation, and an empty table."""
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (None, 0, "user", "Hi.")]
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id bigint")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {1: (0, 0, 1, 0, 1, 2, "KDK", digest("user:Hi.\nassistant:Yes.")), 2: (0, 0, 0, 0, 0, 0, "", digest(""))}
    assert repaired(spark, rows, conversations=ids) == want
    assert repaired(spark, []) == {}
