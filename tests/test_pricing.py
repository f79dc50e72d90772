"""Price ratios and payment surges against plain-Python models."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest

from claimgraph.operators.pricing import provider_payment_surges, provider_price_ratios

SCHEMA = "provider_npi string, hcpcs_code string, month string, claims int, paid decimal(18,2), beneficiaries int"
MONTHS = ["2022-12", "2023-01", "2023-02", "2023-12", "2024-01", "2024-02", "2024-13", "202401", "2024-01\n", None]


@pytest.fixture(scope="module")
def edges() -> list[tuple]:
    """Made-up billing edges; one procedure holds most of them."""
    pick = random.Random(7)
    paid = [None, Decimal("-20.00"), Decimal("0.00"), Decimal("12.50"), Decimal("99.99"), Decimal("5000.00")]
    codes = ["J1", "J1", "J1", "j1", "J1 ", "99"]
    return [
        (f"{pick.randrange(25)}", pick.choice(codes), pick.choice(MONTHS), pick.choice([None, -1, 0, 1, 3, 8]), pick.choice(paid), 1)
        for _ in range(400)
    ]


def test_price_ratios(spark, edges):
    sums = defaultdict(lambda: [0, Decimal(0)])
    for npi, code, _, claims, paid, _ in edges:
        if claims is not None and paid is not None:
            sums[npi, code][0] += claims
            sums[npi, code][1] += paid
    prices = {k: float(paid) / claims for k, (claims, paid) in sums.items() if claims > 0}
    got = {(r["provider_npi"], r["hcpcs_code"]): r for r in provider_price_ratios(spark.createDataFrame(edges, SCHEMA)).collect()}
    assert got.keys() == prices.keys()
    for (npi, code), row in got.items():
        peers = [p for (_, c), p in prices.items() if c == code]
        middle = median(peers)
        assert (row["claims"], row["paid"], row["peers"]) == (*sums[npi, code], len(peers))
        assert row["median_price"] == pytest.approx(middle)
        assert row["price_ratio"] == (pytest.approx(prices[npi, code] / middle) if middle > 0 else None)


def test_payment_surges(spark, edges):
    sums = defaultdict(Decimal)
    for npi, _, month, _, paid, _ in edges:
        if month in MONTHS[:6]:
            sums[npi, month] += paid or 0
    got = {(r["provider_npi"], r["month"]): r for r in provider_payment_surges(spark.createDataFrame(edges, SCHEMA)).collect()}
    assert got.keys() == sums.keys()

    def number(month: str) -> int:
        return int(month[:4]) * 12 + int(month[5:])

    for (npi, month), row in got.items():
        prior = [float(p) for (n, m), p in sums.items() if n == npi and 1 <= number(month) - number(m) <= 12]
        average = sum(prior) / len(prior) if prior else None
        assert (row["paid"], row["prior_months"]) == (sums[npi, month], len(prior))
        assert row["prior_average"] == (pytest.approx(average) if prior else None)
        assert row["growth"] == (pytest.approx(float(sums[npi, month]) / average) if prior and average > 0 else None)
