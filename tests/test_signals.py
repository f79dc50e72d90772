"""Late rows, risk spread, similar billers and leads against plain-Python models, on claims made up here."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from claimgraph.operators import similarity
from claimgraph.plans import claims as claim_plans
from claimgraph.plans import traversal
from tests.helpers import as_bag, spark_rows, write_claims, write_table

NPIS = [f"{k:02}" for k in range(30)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(11)
    months = [f"{2019 + k // 12}-{k % 12 + 1:02}" for k in range(40)]
    out = []
    for k in range(900):
        month = pick.choice([None, "202001", "2020-13"]) if k % 17 == 0 else months[max(0, k // 25 - (k % 9 == 0) * pick.randrange(9))]
        billing = "07" if k % 3 == 0 else pick.choice([*NPIS[:25], None, ""])
        servicing = None if billing in NPIS[20:25] else pick.choice([*NPIS[:28], None])
        code = pick.choice(["J1", "J1", "j1", "99", "A", "B", None])
        out.append((billing, servicing, code, month, 3, pick.choice([None, -2, 0, 1, 5, 40]), pick.choice([None, -5.0, 0.0, 12.5, 99.99])))
    return out


@pytest.fixture(scope="module")
def data(rows, tmp_path_factory) -> str:
    folder = write_claims(str(tmp_path_factory.mktemp("signals")), rows)
    listed = ["03", "07", "07", "22", "29", " 07", "unknown"]
    return write_table(folder, "watchlist", pa.table({"npi": listed}))


def _valid(key: str | None) -> bool:
    return key is not None and key != ""


@pytest.mark.parametrize("split_bytes", ["128m", "2k"])
def test_late_rows(spark, rows, data, split_bytes):
    expected, running = [], None
    for row in rows:
        month = row[3]
        if month and re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
            if running:
                late = (int(running[:4]) - int(month[:4])) * 12 + int(running[5:]) - int(month[5:])
                if late > 3:
                    expected.append((*row, running, late))
            running = max(running or month, month)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = spark_rows(claim_plans.late_claim_rows(spark, data))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(expected) > 20 and as_bag(found) == as_bag(expected)


def _spread(rows: list[tuple], listed: set[str]) -> dict[str, float]:
    claims, nodes = defaultdict(lambda: defaultdict(int)), set()
    for a, b, _, _, _, n, _ in rows:
        if _valid(a) and _valid(b) and a != b:
            nodes |= {a, b}
            claims[a][b] += n or 0
    links = {a: {b: n for b, n in to.items() if n > 0} for a, to in claims.items()}
    sources = nodes & listed
    start = {n: 1 / len(sources) if n in sources else 0.0 for n in nodes}
    scores = dict(start)
    for _ in range(20):
        got = dict.fromkeys(nodes, 0.0)
        for a in nodes:
            total = sum(links.get(a, {}).values())
            for b, n in links[a].items() if total else [(s, 1) for s in sources]:
                got[b] += scores[a] * n / (total or len(sources))
        scores = {n: 0.15 * start[n] + 0.85 * got[n] for n in nodes}
    return scores


def test_risk_spread(spark, rows, data):
    found = {r["npi"]: r["score"] for r in traversal.watchlist_risk_spread(spark, data).collect()}
    assert found == pytest.approx(_spread(rows, {"03", "07", "22", "29"}), abs=1e-12)
    assert sum(found.values()) == pytest.approx(1)


def test_risk_spread_without_sources(spark, rows, tmp_path):
    folder = write_table(write_claims(str(tmp_path), rows), "watchlist", pa.table({"npi": pa.array([None, "x"], pa.string())}))
    scores = {r["score"] for r in traversal.watchlist_risk_spread(spark, folder).collect()}
    assert scores == {0.0}


@pytest.mark.parametrize("group", [128, 1])
def test_similar_billers(spark, rows, data, group, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SOURCES", 2 * group)
    sums = defaultdict(lambda: defaultdict(int))
    for a, _, code, _, _, n, _ in rows:
        if _valid(a) and _valid(code):
            sums[a][code] += n or 0
    profiles = {a: {c: n for c, n in own.items() if n > 0} for a, own in sums.items()}
    expected = {}
    for source in {"03", "07", "22", "29"} & {a for a, own in profiles.items() if own}:
        near = []
        for npi, other in profiles.items():
            shared = profiles[source].keys() & other.keys()
            if npi != source and shared:
                length = math.hypot(*profiles[source].values()) * math.hypot(*other.values())
                near.append((-round(sum(profiles[source][c] * other[c] for c in shared) / length, 6), npi))
        expected |= {(source, rank): (npi, -s) for rank, (s, npi) in enumerate(sorted(near)[:10], 1)}
    found = {(r["source"], r["rank"]): (r["npi"], r["similarity"]) for r in traversal.similar_billers(spark, data).collect()}
    assert found == expected and len(found) > 20


def test_similar_billers_with_many_equals(spark):
    """Thousands of equal profiles: the smallest numbers win, and a source is not its own match."""
    edges = [(f"{k:05}", "J1", 1 + k % 7) for k in range(5000)] + [("00003", "J1", 2)]
    found = similarity.similar_billers(
        spark.createDataFrame(edges, "provider_npi string, hcpcs_code string, claims int").repartition(5), spark.createDataFrame([("00003",)], "source string")
    )
    assert [r["npi"] for r in found.orderBy("rank").collect()] == [f"{k:05}" for k in range(11) if k != 3]


def test_similar_billers_work_out_few_cosines():
    """Most profiles are too unlike a source to be among its best, which their bounds show."""
    pick, worked_out = np.random.default_rng(5), []

    class Counted(similarity._Sources):
        def _take(self, rows, *others):
            worked_out.append(len(rows))
            super()._take(rows, *others)

    dense = pick.random((3000, 400)) * (pick.random((3000, 400)) < 0.05) * pick.pareto(1, (3000, 400))
    dense /= np.linalg.norm(dense, axis=1)[:, None]
    names, used = np.array([f"{k:04}" for k in range(3000)], object), [np.flatnonzero(row) for row in dense]
    asked = Counted(list(names[:50]), [[str(c) for c in own] for own in used[:50]], [dense[k, own] for k, own in enumerate(used[:50])], 10)
    place = {c: n for n, c in enumerate(asked.codes.to_pylist())}
    for start in range(0, 3000, 500):
        owner, codes = np.nonzero(dense[start : start + 500])
        known = np.array([str(c) in place for c in codes])
        at = np.array([place[str(c)] for c in codes[known]])
        asked.compare(names[start : start + 500], owner[known], at, dense[start + owner, codes][known])
    cosines = np.round(dense @ dense[:50].T, 6)
    for source in range(50):
        expected = sorted((-cosines[k, source], names[k]) for k in range(3000) if k != source and cosines[k, source] > 0)[:10]
        assert asked.best[source] == [(pytest.approx(s), n) for s, n in expected]
    assert sum(worked_out) < 3000 * 50 / 4
