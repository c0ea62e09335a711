"""Near copies, languages, benchmark items, source mixing, toxicity, page text and token counts on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import xxhash

from bundlelake.llm import simhash_dedup
from bundlelake.llm.components import connected_components
from bundlelake.llm.decontamination import contaminated, drop_contaminated, successive_windows
from bundlelake.llm.html_text import extract_text, main_text
from bundlelake.llm.language_id import fit_languages, keep_known_languages, predict_language
from bundlelake.llm.simhash_dedup import candidate_keys, drop_near_duplicates, near_duplicates, near_error_table
from bundlelake.llm.source_mixing import mix_sources
from bundlelake.llm.token_counts import PieceCounter, count_pieces
from bundlelake.llm.toxicity import fit_toxicity, toxicity_score

DOCS = "doc_id long, text string, lang string, source string, copy int, h long"


def docs(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i], 5, 6)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng: random.Random, n: int, letters: str = "abcdefghijk", size: int = 400) -> str:
    words = ["".join(random.Random(i).choices(letters, k=3 + i % 5)) for i in range(size)]
    return " ".join(rng.choices(words, k=n))


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("group_rows", [4096, 8])
def test_near_copies_match_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash_dedup, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(simhash_dedup, "_LOCAL_LEAST", 1)
    rng = random.Random(8)
    texts = [None, "", " \n", "One", "one", "One two three", prose(rng, 70_000)]
    for _ in range(12):
        words = prose(rng, 250).split()
        for _ in range(8):
            changed = list(words)
            changed[rng.randrange(250)] = "other"
            texts.append(" ".join(changed))
    prints = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:  # the smallest id spreads over links until nothing changes
        after = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
        if after == root:
            break
        root = after
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs(spark, texts)).collect()}
    assert found == {i: (prints[i], root[i]) for i in range(len(texts))}
    kept = drop_near_duplicates(docs(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(root) and kept.columns == docs(spark, texts).columns


def test_fingerprints_within_four_bits_share_a_key():
    rng, table = np.random.default_rng(3), near_error_table()
    for _ in range(500):
        a = rng.integers(0, 2**63, dtype=np.uint64)
        b = a ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, rng.integers(1, 5), replace=False).astype(np.uint64))
        keys, owners = candidate_keys(np.array([a, b]), table)
        assert len(np.intersect1d(keys[owners == 0], keys[owners == 1]))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    letters = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "opqrstuv"}
    names = [rng.choice(list(letters)) for _ in range(300)]
    model = fit_languages(docs(spark, [prose(rng, 40, letters[n]) for n in names], lang=names))
    names = [rng.choice(list(letters)) for _ in range(60)]
    table = docs(spark, [*(prose(rng, 30, letters[n]) for n in names), None, "", "12 !", "ωψ ξζ φχψ ωω ζξφ ψψω " * 20])
    found = [r.p for r in table.select(predict_language(table["text"], model).alias("p")).collect()]
    assert [p.lang_pred for p in found[:60]] == names and not any(p.rejected for p in found[:60])
    assert [p.lang_pred for p in found[60:63]] == ["und"] * 3 and all(p.rejected for p in found[60:])
    assert all(0 <= p.score <= 1 for p in found)
    assert keep_known_languages(docs(spark, ["ab cd", None])).count() == 0


def test_benchmark_items_with_other_values(spark):
    item = ("A train leaves Paris with 30 passengers and travels 120 km before Anna counts 30 passengers again; "
            "how many hours does the slow journey through the valley take")
    other = item.replace("30", "45").replace("120", "7").replace("Anna", "Bob").replace("Paris", "Rome")
    mixed = item.replace("30", "45", 1)
    rng = random.Random(2)
    around = [prose(rng, 50) + ". ", ". " + prose(rng, 50)]
    texts = [item.join(around), other.join(around), mixed.join(around), "".join(around), None, "", item[:60], item.upper(),
             other.replace("Bob", "Anna").replace("Rome", "Paris").lower().join(around)]
    benchmark = spark.createDataFrame([(7, item, 1), (8, None, 1), (9, "two words", 1)], "item_id long, text string, h int")
    found = {(r.doc_id, r.item_id): r.other_values for r in contaminated(docs(spark, texts), benchmark).collect()}
    assert found == {(0, 7): False, (1, 7): True, (7, 7): False, (8, 7): True}
    assert {r.doc_id for r in drop_contaminated(docs(spark, texts), benchmark).collect()} == {2, 3, 4, 5, 6}
    assert contaminated(docs(spark, texts), benchmark.limit(0)).count() == 0
    assert contaminated(docs(spark, []), benchmark).count() == 0


def test_successive_windows_is_a_lower_bound():
    for n in range(1, 12):
        runs = []
        for missing in range(1 << n):
            if missing.bit_count() <= n * 0.2 + 1e-9:
                runs.append(max(map(len, "".join("01"[missing >> i & 1 == 0] for i in range(n)).split("0"))))
        assert min(runs) == successive_windows(n, 0.8)


def test_mixture_has_target_weights(spark):
    source = ["hot"] * 3000 + ["b"] * 600 + [None] * 400
    table = docs(spark, ["t"] * 4000, source=source)
    mixed = mix_sources(table)
    assert sorted(mixed.columns) == sorted(table.columns)
    rows = mixed.select("doc_id", "source", "copy").collect()
    assert len(set(rows)) == len(rows)
    for name in ("hot", "b", None):
        assert abs(sum(r.source == name for r in rows) - 4000 / 3) < 5 * math.sqrt(4000 / 3)
    assert sorted(rows, key=str) == sorted(mix_sources(table).select("doc_id", "source", "copy").collect(), key=str)
    ids = [r.doc_id for r in rows]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.1
    chosen = mix_sources(table, {"b": 3.0, "hot": 1.0}, size=40.0).groupBy("source").count().collect()
    counts = {r.source: r["count"] for r in chosen}
    assert set(counts) == {"b", "hot"} and abs(counts["b"] / 120_000 - 1) < 0.03 and abs(counts["hot"] / 40_000 - 1) < 0.03
    assert mix_sources(table.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)

    def made_up(toxic: bool) -> str:  # insults as a word list gives them, and invented ones with many endings
        words = prose(rng, 60).split()
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(["idiot", "scum", "loser", "zzork" + rng.choice("abcdefgh")])
        return " ".join(words)

    marks = [i % 6 == 0 for i in range(900)]
    table = docs(spark, [made_up(m) for m in marks])
    labels = spark.createDataFrame([(i, int(m)) for i, m in enumerate(marks)], "doc_id long, toxic int")
    model = fit_toxicity(table.where("doc_id < 600"), labels)
    test = docs(spark, [*(made_up(m) for m in marks[:300]), None, ""])
    scores = [r.s for r in test.select(toxicity_score(test["text"], model).alias("s")).collect()]
    assert np.mean([(s >= 0.5) == m for s, m in zip(scores, marks[:300], strict=False)]) > 0.97
    assert all(0 <= s < 0.5 for s in scores[300:])
    assert fit_toxicity(table, labels.limit(0)).intercept == -np.inf


PAGE = """<html><head><title>Title</title><style>p{}</style></head><body><header><h2>Site</h2></header>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies, a lot of cookies, on all pages.</div>
<div id=main><article><h1>Heading</h1><p>First <b>para</b>graph &amp; more of it,\n so that it is long enough to count.
<p>Short.<p>Second paragraph, long enough as well, with an <a href=x>inner link</a> and an end.<aside>See also</aside>
<form><input><button>Send</button></form></article><section class="comments"><p>A reader wrote a rather long comment here,
with many words in it.</p></section></div><footer>&copy; all rights</footer><script>var a = "<p>no</p>";</script></body></html>"""


def test_main_text_of_pages(spark):
    text = ("Heading First paragraph & more of it, so that it is long enough to count. Short. "
            "Second paragraph, long enough as well, with an inner link and an end.")
    assert main_text(PAGE) == text
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav>menu</nav>"), (5, "u", "just té&#120;t <"), (5, "u", "a")]
    found = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [(r.text, r.n_chars) for r in found[:4]] == [(text, len(text)), ("", 0), ("", 0), ("", 0)]
    assert found[4].text.startswith("just téxt")


@pytest.mark.parametrize("around", [
    '<div class="content with-sidebar">', '<div class="no-sidebar">', '<section id="search-algorithms">', '<section id="related">',
    '<div class="widget">', '<div class="sidebar"><div class="widget">', '<form id="page">'])
@pytest.mark.parametrize("inner", ["<article>", "<div>"])
def test_names_around_the_text_leave_it_whole(around, inner):
    body = "A paragraph that is long enough to count as text of the page. " * 3
    page = f'<body><nav>Menu</nav>{around}{inner}<h2 id="related-work">Related work</h2><p>{body}</p></body>'
    assert main_text(page) == f"Related work {body}".strip()


@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_inner_containers_lose_no_text(element):
    long, short = "A long section with many words in it. " * 20, "A short section, but with enough words to count as content."
    page = (f"<body><nav>Menu</nav><{element}><div><h1>Heading</h1><p>{short}</p></div><div><p>{long}</p></div>"
            f"<section><p>{short}</p></section></{element}></body>")
    assert main_text(page) == f"Heading {short} {long}{short}"
    page = f"<body><article><h1>Heading</h1><div><p>{long}</p></div></article><p>Other</p></body>"
    assert main_text(page) == f"Heading {long}".strip()


def test_piece_counts_match_greedy_search(spark, tmp_path):
    import base64

    rng = random.Random(9)
    pieces = {bytes([b]) for b in range(256)} | {"".join(rng.choices("abc é", k=rng.randint(2, 7))).encode() for _ in range(400)}

    def greedy(word: bytes) -> int:
        at = count = 0
        while at < len(word):
            at += max(n for n in range(1, 12) if word[at:at + n] in pieces)
            count += 1
        return count

    counter = PieceCounter(sorted(pieces))
    words = ["".join(rng.choices("abcé ", k=rng.randint(0, 30))) for _ in range(3000)]
    assert [counter[w] for w in words] == [greedy(w.encode()) for w in words]
    path = tmp_path / "pieces"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(sorted(pieces))))
    found = count_pieces(docs(spark, ["abc cab", None, "", "é"]), str(path)).collect()
    assert [(r.n_words, r.n_tokens) for r in found] == [(2, greedy(b"abc") + greedy(b" cab")), (0, 0), (0, 0), (1, greedy("é".encode()))]
