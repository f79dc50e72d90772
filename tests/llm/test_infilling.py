"""Texts with their middle moved last, against a plain version, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from claimgraph.llm.infilling import BoundarySet, fill_in_middle, restored

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id: int | None, text: str) -> tuple:
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, chance, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((a % (len(tokens) + 1), b % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if order % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_match_and_restore(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choices(["é", "a", "b ", " ", "\n", "<", "S>", "日", "\x1c", " "], k=pick.randrange(40))) for _ in range(300)]
    texts += [None, "", " \n", "word", "see <P> here", "a b " * 50_000, "x" * 200_000 + " y", "one. " * 70_000]
    texts += [texts[-1]] * 8
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id at all, yet cut")]
    documents = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, tokens int").repartition(3)
    made = fill_in_middle(documents)
    found = made.withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:-1] for r in found), key=str) == sorted(((k, *expected(k, t or "")) for k, t in rows), key=str)
    assert sorted(r["restored"] for r in found) == sorted(t or "" for _, t in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(documents.limit(0)).count() == 0


def test_boundary_sets_select_any_member():
    """Sets of every kind of container, also several at once."""
    pick = random.Random(1)
    kinds = set()
    for top in (60, 3000, 70_000, 200_000):
        for size in (1, 50, 5000, 60_000):
            chosen = {pick.randrange(top) for _ in range(size)} | set(range(0, pick.choice((0, 2500))))
            members = np.array(sorted(chosen))
            found = BoundarySet(members)
            kinds |= {type(c).__name__ for c in found.containers}
            assert len(found) == len(members)
            for n in {0, len(members) - 1, len(members) // 2, pick.randrange(len(members))}:
                assert found.select(n) == members[n]
    assert len(kinds) == 3
