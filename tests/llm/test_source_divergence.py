"""Distances of sources against sums over every term, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from bundlelake.llm import source_divergence as sd

SCHEMA = "doc_id long, lang string, source string, text string, term string, n long"


def brute_force(rows: list[tuple], least: int) -> list[tuple]:
    groups: dict = {}
    docs: dict = {}
    for _, lang, source, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower)
        groups.setdefault((lang or "", source or ""), Counter()).update(found)
        docs.setdefault(lang or "", Counter()).update(set(found))
    out = []
    for lang in docs:
        terms = [t for t, n in docs[lang].items() if n >= least]
        sources = {s: c for (its, s), c in groups.items() if its == lang}

        def shares(counts: Counter) -> dict:
            total = sum(counts[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in terms}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))

        def f(a: int, b: int) -> int:
            return (a - b) ** 2 // (a + b)

        for s, counts in sources.items():
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in terms), o.encode()) for o in sources if o != s]
            own = [(-f(p[s][t], q[t]), t.encode()) for t in terms if counts[t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:10])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def made_up_rows(seed: int, size: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcDEé漢", k=rng.randint(1, 4))) for _ in range(150)]
    rows = []
    for i in range(size):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "é", "", None, "web", "web", "web"])
        text = rng.choice([" ", "-", "9"]).join(rng.choices(words[:rng.randint(5, 150)], k=rng.randint(0, 40)))
        rows.append((i, lang, source, text, "extra", 3))
    rows += [(1000, "xx", "alone", "few terms", "", 0), (1001, "yy", "one", None, "", 0), (1001, "yy", "two", "", "", 0)]
    return rows + rows[:5]


@pytest.mark.parametrize(("seed", "size"), [(1, 400), (2, 60)])
def test_matches_sums_over_all_terms(spark, seed, size):
    rows = made_up_rows(seed, size)
    found = sd.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    expected = brute_force(rows, 10)
    assert sorted(map(tuple, found)) == expected
    assert {row[2] for row in expected} == {"pair", "term"}


def test_terms_of_long_texts_are_listed_in_blocks(monkeypatch):
    monkeypatch.setattr(sd, "_BLOCK", 5)
    text = "Some wörds-of VERY different lengths, é漢 \u212a and x" + "y" * 50
    found = [t.decode() for block in sd.terms(text) for t in block]
    assert found == ["some", "wörds", "of", "very", "different", "lengths", "é漢", "\u212a", "and", "x" + "y" * 50]
    assert list(sd.terms("")) == []


def test_frequent_terms_have_exact_shares(spark):
    n, total, terms = 3_000_000_000_001, 10_000_000_000_007, 12_345_678
    row = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long").select(sd.share("n", "total", "terms")).first()
    assert row[0] == 1 + 10**9 * (n + 2) // (total + 2 * terms)


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
