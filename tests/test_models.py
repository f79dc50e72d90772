"""Property tests: the Spark operators against small plain-Python models.

Claims are drawn from a tiny key alphabet that holds NULL, '', ' ', case and
leading-zero variants, so collisions, repeats and self-billing are common.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from claimgraph.operators.communities import provider_communities
from claimgraph.operators.graph import (
    billed_for_edges,
    procedure_nodes,
    provider_nodes,
    referral_pairs,
    referred_to_edges,
)
from claimgraph.operators.rings import billing_rings
from claimgraph.sources.claims import CLAIMS_SCHEMA

NPIS = st.sampled_from([None, "", " ", "0001", "1", "A", "a", "B", "C"])
CODES = st.sampled_from([None, "", "J1", "j1", "J1 ", "99"])
claim_rows = st.lists(
    st.tuples(
        NPIS,
        NPIS,
        CODES,
        st.sampled_from([None, "2024-01", "202401"]),
        st.one_of(st.none(), st.integers(0, 50)),
        st.one_of(st.none(), st.integers(-5, 50)),
        st.one_of(st.none(), st.sampled_from([0.0, 1.25, -3.5, 100.0])),
    ),
    max_size=30,
)


def _valid(k):
    return k is not None and k != ""


@settings(max_examples=15, deadline=None)
@given(claim_rows)
def test_graph_matches_model(spark, rows):
    claims = spark.createDataFrame(rows, CLAIMS_SCHEMA)
    providers = {k for r in rows for k in (r[0], r[1]) if _valid(k)}
    codes = {r[2] for r in rows if _valid(r[2])}
    billed = Counter((r[0], r[2]) for r in rows if _valid(r[0]) and _valid(r[2]))
    referred = Counter((r[0], r[1]) for r in rows if _valid(r[0]) and _valid(r[1]) and r[0] != r[1])
    assert {r[0] for r in provider_nodes(claims).collect()} == providers
    assert provider_nodes(claims).count() == len(providers)
    assert {r[0] for r in procedure_nodes(claims).collect()} == codes
    assert Counter((r[0], r[1]) for r in billed_for_edges(claims).collect()) == billed
    got_pairs = {(r["from_npi"], r["to_npi"]): r["edges"] for r in referral_pairs(referred_to_edges(claims)).collect()}
    assert got_pairs == dict(referred)


def _pairs_frame(spark, pairs):
    rows = [(a, b, 1, c, None if p is None else Decimal(p)) for (a, b), (c, p) in pairs.items()]
    return spark.createDataFrame(rows, "from_npi string, to_npi string, edges bigint, claims bigint, paid decimal(38,2)")


NODES = st.sampled_from(["n1", "n2", "n3", "n4", "n5", "n6"])
pair_maps = st.dictionaries(
    st.tuples(NODES, NODES).filter(lambda t: t[0] != t[1]),
    st.tuples(st.one_of(st.none(), st.integers(0, 9)), st.one_of(st.none(), st.sampled_from(["1.00", "2.50", "7.25"]))),
    max_size=14,
)


def _model_rings(pairs, max_len=4):
    out = {}
    succ = defaultdict(list)
    for a, b in pairs:
        succ[a].append(b)

    def walk(start, path):
        last = path[-1]
        for nxt in succ[last]:
            if nxt == start and len(path) >= 2:
                paid = [pairs[(path[i], path[(i + 1) % len(path)])][1] for i in range(len(path))]
                known = [Decimal(p) for p in paid if p is not None]
                out[">".join(path)] = (len(path), min(known) if known else None)
            elif nxt > start and nxt not in path and len(path) < max_len:
                walk(start, path + [nxt])

    for s in sorted({a for a, _ in pairs}):
        walk(s, [s])
    return out


@settings(max_examples=15, deadline=None)
@given(pair_maps)
def test_rings_match_cycle_enumeration(spark, pairs):
    got = {r["ring"]: (r["length"], r["min_paid"]) for r in billing_rings(_pairs_frame(spark, pairs)).collect()}
    assert got == _model_rings(pairs)


def _model_communities(pairs, rounds=10):
    w = defaultdict(int)
    for (a, b), (c, _) in pairs.items():
        w[frozenset((a, b))] += c or 0
    nbrs = defaultdict(dict)
    for key, weight in w.items():
        a, b = tuple(key)
        nbrs[a][b] = weight
        nbrs[b][a] = weight
    labels = {n: n for n in nbrs}
    for _ in range(rounds):
        new = {}
        for n, around in nbrs.items():
            score = defaultdict(int)
            for m, weight in around.items():
                score[labels[m]] += weight
            score[labels[n]] += max(around.values())
            new[n] = min(score, key=lambda label: (-score[label], label))
        if new == labels:
            break
        labels = new
    return labels


@settings(max_examples=15, deadline=None)
@given(pair_maps)
def test_communities_match_label_propagation_model(spark, pairs):
    got = {r["npi"]: r["community"] for r in provider_communities(_pairs_frame(spark, pairs)).collect()}
    assert got == _model_communities(pairs)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["g1", "g2"]), st.integers(0, 40), st.integers(-5, 9)), max_size=30),
    st.integers(1, 7),
    st.booleans(),
)
def test_blocked_running_sum_matches_cumulative_sum(spark, rows, block_size, include_current):
    from pyspark.sql import functions as F

    from claimgraph.functions.windows import blocked_running_sum

    # One row per (group, order) so the order is total.
    unique = list({(g, o): (g, o, v) for g, o, v in rows}.values())
    df = spark.createDataFrame(unique, "g string, o int, v bigint")
    out = blocked_running_sum(
        df, ["g"], F.floor(F.col("o") / F.lit(block_size)), ["o"], F.col("v"), "s", include_current=include_current
    )
    want = {}
    for g, o, _ in unique:
        want[(g, o)] = sum(v for g2, o2, v in unique if g2 == g and (o2 <= o if include_current else o2 < o))
    assert {(r["g"], r["o"]): r["s"] for r in out.collect()} == want
