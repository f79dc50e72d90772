"""Core numbers, roster moves, listing effects and long rings against plain-Python models, on claims made up here."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import date
from itertools import permutations

import pyarrow as pa
import pytest

from claimgraph.operators import cores, rings, rosters
from claimgraph.plans import traversal
from tests.helpers import as_bag, spark_rows, write_claims, write_table

LISTED = [("03", date(2020, 3, 9)), ("03", date(2021, 1, 1)), ("07", date(2020, 1, 31)), ("11", date(2018, 1, 1)), ("12", None), (None, date(2020, 1, 1)), (" 07", date(2020, 1, 1))]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(5)
    months = [f"{2019 + k // 12}-{k % 12 + 1:02}" for k in range(30)]
    out = []
    for k in range(1500):
        billing = "07" if k % 3 == 0 else f"{pick.randrange(14):02}"
        servicing = pick.choice([None, "", "s0", *(f"s{min(pick.randrange(40), pick.randrange(40))}" for _ in range(3)), f"{pick.randrange(14):02}"])
        month = pick.choice([None, "202001", "2020-13"]) if k % 19 == 0 else pick.choice(months[k % 25 : k % 25 + 5])
        out.append((billing, servicing, pick.choice(["A", "B", "b", "", None]), month, 1, 2, pick.choice([None, -5.0, 0.0, 12.5, 99.99])))
    return out


@pytest.fixture(scope="module")
def data(rows, tmp_path_factory) -> str:
    folder = write_claims(str(tmp_path_factory.mktemp("businesses")), rows)
    npis, days = zip(*LISTED)
    return write_table(folder, "watchlist", pa.table({"npi": pa.array(npis, pa.string()), "listed_on": pa.array(days, pa.date32())}))


def _dated(month: str | None) -> bool:
    return bool(month and re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month))


def _peeled(ties: dict[str, set[str]]) -> dict[str, int]:
    """Core numbers by taking away the provider with the fewest ties left."""
    left, core, depth = {n: set(near) for n, near in ties.items()}, {}, 0
    while left:
        npi = min(left, key=lambda n: len(left[n]))
        depth = max(depth, len(left[npi]))
        core[npi] = depth
        for other in left.pop(npi):
            left[other].discard(npi)
    return core


def _tied(pairs) -> dict[str, set[str]]:
    ties = defaultdict(set)
    for a, b in pairs:
        ties[a].add(b)
        ties[b].add(a)
    return ties


def test_referral_cores(spark, rows, data):
    ties = _tied((a, b) for a, b, *_ in rows if a and b and a != b)
    found = {r["npi"]: (r["ties"], r["core"]) for r in traversal.referral_cores(spark, data).collect()}
    assert found == {n: (len(ties[n]), k) for n, k in _peeled(ties).items()}


def test_cores_of_a_chain_a_star_and_a_clique(spark):
    pairs = [(f"c{k:02}", f"c{k + 1:02}") for k in range(20)] + [("hub", f"leaf{k}") for k in range(50)]
    pairs += [(a, b) for a in "wxyz" for b in "wxyz" if a != b] + [("hub", "w")]
    frame = spark.createDataFrame(pairs, "from_npi string, to_npi string")
    found = {r["npi"]: r["core"] for r in cores.referral_cores(frame).collect()}
    assert found == _peeled(_tied(pairs)) and found["hub"] == 1 and found["w"] == 3
    assert cores.referral_cores(frame.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1000, 2])
def test_roster_moves(spark, rows, data, block, monkeypatch):
    monkeypatch.setattr(rosters, "BLOCK_STAYS", block)
    months, roster = defaultdict(list), defaultdict(set)
    for a, b, _, month, *_ in rows:
        if a and b and a != b and _dated(month):
            months[b, a].append(month)
            roster[a].add(b)
    moves = defaultdict(list)
    for (person, old), before in months.items():
        for (same, new), after in months.items():
            if person == same and max(before) < min(after):
                moves[old, new].append(min(after))
    expected = [(a, b, len(m), len(roster[a]), len(m) / len(roster[a]), min(m)) for (a, b), m in moves.items()]
    assert len(expected) > 20 and as_bag(spark_rows(traversal.roster_moves(spark, data))) == as_bag(expected)


def test_rings_of_five(spark):
    """Every simple cycle of up to five providers, one of whom is tied to all others."""
    pick = random.Random(3)
    pairs = {(a, b): pick.randrange(100) for a, b in permutations("abcdefg", 2) if "d" in (a, b) or pick.random() < 0.4}
    expected = {}
    for length in range(2, 6):
        for ring in permutations("abcdefg", length):
            steps = list(zip(ring, ring[1:] + ring[:1]))
            if ring[0] == min(ring) and all(s in pairs for s in steps):
                expected[">".join(ring)] = (length, min(pairs[s] for s in steps))
    frame = spark.createDataFrame([(a, b, p) for (a, b), p in pairs.items()], "from_npi string, to_npi string, paid int")
    found = [(r["ring"], (r["length"], r["min_paid"])) for r in rings.billing_rings(frame, max_len=5).collect()]
    assert len(found) == len(expected) and dict(found) == expected
