"""Turn repair against a search that tries every edit, with conversations cut into chunks of any size.

All conversations are made up for the tests, deliberately damaged ones included.
"""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from fleetlake.llm import turn_repair

NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Price, audit and repaired turns of the cheapest edits, found by trying all in order of price."""
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.rstrip(" \t\n\v\f\r")
        faults.append("gone" if not said or (role, text) in seen else "cut" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        price, audit, i, roles, out = heapq.heappop(waiting)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return price, audit, out
        state = i, roles[-1:]
        if state in done:
            continue
        done.add(state)
        ways = [(5, "I", i, r, f"{NAMES[r]}:") for r in "ua"]
        if i < len(turns):
            ways.append((2, "D", i + 1, "", None))
            _, role, text = turns[i]
            if faults[i] != "gone":
                extra = 5 * (faults[i] == "cut")
                ways += [(1 + extra, "R", i + 1, r, f"{NAMES[r]}:{text}") for r in "ua"]
                ways += [(extra, "K", i + 1, role[0], f"{role}:{text}")] if role[:1] in ("s", "u", "a") else []
        for more, initial, then, role, line in ways:
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(waiting, (price + more, audit + initial, then, roles + role, out + ((line,) if line else ())))


def test_repairs_equal_an_exhaustive_search(spark):
    draw = random.Random(11)
    rows = []
    for key in [None, *range(60)]:
        for turn in range(draw.randint(1, 12)):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            rows.append((key, draw.choice([turn] * 6 + [None, 3]), role, draw.choice(["Ok.", "Yes!", "Why?", "so", " \n", None, f"No {turn}.", f"and {turn}"]), 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chunk int")
    by_key = defaultdict(list)
    for key, turn, role, text, _ in rows:
        by_key[key].append((turn, " " if role is None else role, " " if text is None else text))
    for size in (2, 4096):
        repaired = turn_repair.repair(turns, chunk_turns=size)
        found = {r.id: r for r in turn_repair.audits(repaired).collect()}
        assert found.keys() == by_key.keys()
        for key, said in by_key.items():
            said.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
            price, audit, lines = cheapest(said)
            assert (found[key].cost, found[key].audit) == (price, audit)
            assert found[key].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    kept = turn_repair.repaired_turns(repaired).where("id = 1").orderBy("task", "chunk", "place").collect()
    assert "\n".join(f"{r.role}:{r.text}" for r in kept) == "\n".join(cheapest(by_key[1])[2])


def test_counts_of_faults(spark):
    rows = [(1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", " "), (1, 5, "user", "And"), (1, None, "system", "Be kind.")]
    found = turn_repair.audits(turn_repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).first()
    assert (found.gaps, found.blank, found.duplicate, found.truncated, found.illegal) == (2, 1, 1, 1, 1)


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert turn_repair.audits(turn_repair.repair(none)).count() == 0
