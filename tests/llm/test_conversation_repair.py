import hashlib
import itertools
import random
import re
from collections import defaultdict

from fieldcatalog.llm.conversation_repair import SYMBOLS, cheapest_edits, ordered_turns, plan_repairs, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, position int, symbol string"
WHITE = " \t\n\x0b\x0c\r"
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}


def scripts(rows):
    """(cost, edits, repaired rows) of every repair with up to three inserts at
    any place, by plain enumeration. Rows are (role, text, fault)."""
    choices = [[("", [])] + [("I" * n, [(r, "") for r in roles]) for n in (1, 2, 3) for roles in itertools.product(("user", "assistant"), repeat=n)]]
    for role, text, fault in rows:
        own = [("D", [], 0)]
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            own += [("K", [(role, text)], extra)] + [("R", [(r, text)], extra) for r in ("user", "assistant")]
        choices.append([(e + i, out + more, x) for e, out, x in own for i, more in choices[0]])
    for parts in itertools.product(*choices):
        edits, out = "".join(p[0] for p in parts), [t for p in parts for t in p[1]]
        if edits.count("I") <= 3 and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
            yield sum(map(COSTS.get, edits)) + sum(p[2] for p in parts[1:]), edits, out


def faults_of(rows):
    seen, found = set(), []
    for role, text in rows:
        last = text.rstrip(WHITE)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def expected(rows):
    """What the report says of one conversation, [(turn, role, text)]."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = [t for t, _, _ in rows if t is not None]
    pairs = [(r, x) for _, r, x in rows]
    faults = faults_of(pairs)
    cost, audit, out = min(scripts([(r, x, f) for (r, x), f in zip(pairs, faults)]))
    initials = [r[:1] for r, _ in pairs]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
        hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest(),
    )


def test_repairs_equal_enumeration(spark):
    # Chat turns made up for the test.
    pick = random.Random(5)
    rows = [
        (c, pick.choice([0, 1, 2, 5, None]), pick.choice(["user", "assistant", "system", "tool", None]), pick.choice(["Yes.", "No", " \t", "", None, "Why?\n", "a" * 9000 + "!"]), 1, "x")
        for c in range(90) for _ in range(c % 4)
    ]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "x.", 1, "x")], SCHEMA)
    want = defaultdict(list)
    for c, *row in rows:
        want[c].append(row[:3])
    found = repair_report(turns, spark.range(90).selectExpr("id as conv_id", "1 as audit")).collect()
    assert len(found) == 90
    assert {r.conv_id: tuple(r)[1:] for r in found} == {c: expected(want[c]) for c in range(90)}
    assert repair_report(turns.limit(0)).count() == 0
    assert repair_report(turns).count() == len({row[0] for row in rows})


def plain_costs(symbols):
    """Least cost by a walk over single rows."""
    costs = {"": 0}
    step = {"": "us", "s": "u", "u": "a", "a": "u"}
    grow = lambda old: {k: min(old.get(k, 99**9), *(old.get(p, 99**9) + 5 for p in step if k in step[p] and k != "s"), 99**9) for k in step}
    for symbol in symbols:
        role, fault = divmod(SYMBOLS.index(symbol), 4)
        costs, new = grow(grow(costs)), {}
        for state, cost in costs.items():
            options = [(state, 2)]
            if fault < 2:
                options += [(n, 5 * fault + (n != "suax"[role])) for n in step[state] if n != "s" or role == 0]
            for to, more in options:
                new[to] = min(new.get(to, 99**9), cost + more)
        costs = new
    costs = grow(grow(costs))
    return min(costs[""], costs["a"])


def test_long_runs():
    pick = random.Random(3)
    for _ in range(200):
        symbols = "".join(pick.choice(SYMBOLS) * pick.choice([1, 2, 7, 64, 65]) for _ in range(6))
        cost, edits = cheapest_edits(symbols)
        assert cost == plain_costs(symbols)
        assert len(edits) - edits.count("I") == len(symbols)


def test_conversation_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        turns = spark.range(3000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
        rows = ordered_turns(turns)
        plans = plan_repairs(rows)
        assert plans.first().audit == "K" * 3000
        assert [r.text for r in repaired_turns(rows, plans).collect()] == [f"{i}." for i in range(3000)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
