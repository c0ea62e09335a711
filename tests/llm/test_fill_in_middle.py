"""Fill-in-the-middle against a plain version that lists the units, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from bundlelake.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, n string, form long"


def rearranged(doc_id: int | None, text: str | None) -> tuple:
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, len(units))))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    texts = ["".join(rng.choices("abZ é漢😀\n<>P[`@{1", k=rng.randint(0, 80))) for _ in range(300)]
    return [None, "", "a", "é", "word", "two words", "a <P> b", "<S>", "x<M>", "<<P", "P>", "<\n", "wörd " * 40_000, *texts]


def test_matches_the_plain_version_and_is_restored(spark):
    rows = [(i, text, "extra", 1) for i, text in enumerate(made_up_texts())]
    rows += [(3, "again", "", 0), (3, "again", "", 0), (None, "no id", "", 0), (-4, "negative id", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = fim.fill_in_middle(docs)
    restored = found.select("*", fim.restored_text(F.col("output"), F.col("form")).alias("restored")).collect()

    def key(row):
        return str(row[0]), row[-1]

    expected = [(i, *rearranged(i, text), text or "") for i, text, *_ in rows]
    assert sorted(map(tuple, restored), key=key) == sorted(expected, key=key)
    assert {r.form for r in restored} == {"plain", "psm", "spm"}


def test_shares_of_the_forms(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    forms = dict(fim.fill_in_middle(docs).groupBy("form").count().collect())
    assert abs(forms["plain"] / 4000 - 0.1) < 0.02 and abs(forms["spm"] / 4000 - 0.18) < 0.03
    none = fim.fill_in_middle(docs, rearranged_percent=0)
    assert none.where("form != 'plain'").isEmpty()
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_ranks_of_the_wavelet_matrix():
    for size in (0, 1, 63, 64, 65, 1000):
        codes = np.random.default_rng(size).integers(0, 4, size).astype(np.uint8)
        matrix, places = fim.WaveletMatrix(codes), np.arange(size + 1)
        for code in range(4):
            assert matrix.rank(code, places).tolist() == [int((codes[:i] == code).sum()) for i in places]


def test_texts_are_cut_alike_in_any_batch():
    texts = [(t or "").encode() for t in made_up_texts()]
    draws = np.random.default_rng(1).integers(0, 1 << 32, (2, len(texts)))
    together = np.array(fim.cut_texts(texts, *draws)).T.tolist()
    alone = [np.array(fim.cut_texts([t], *draws[:, i:i + 1])).T.tolist()[0] for i, t in enumerate(texts)]
    assert together == alone
