"""Repeated strings, chunks and exact copies against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from bundlelake.llm.byte_spans import merged
from bundlelake.llm.chunk_dedup import LEAST_REMOVED, chunk_ends, remove_repeated_chunks
from bundlelake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from bundlelake.llm.suffix_dedup import WINDOW, front_code, front_decode, merge_runs, remove_repeated_strings

SCHEMA = "doc_id long, text string, start string, h long"


def made_up_texts() -> list[tuple]:
    """Texts that share passages, with copies, repeats of one letter, nulls and clashing extra columns."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 9))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    shared = [prose(40) for _ in range(4)]
    texts = [None, "", "short", "x" * 350, "ab" * 200, prose(3000)]
    for _ in range(60):
        parts = [prose(rng.randint(0, 60)), rng.choice(shared), prose(rng.randint(0, 30)), rng.choice(shared)[20:]]
        texts.append("".join(parts))
    texts += [texts[20], texts[20], texts[30][5:], texts[31] + "!", shared[0], shared[1][:130]]
    rng.shuffle(texts)
    return [(i * 3, t, "extra", 7) for i, t in enumerate(texts)]


def brute_force(rows: list[tuple]) -> dict:
    """Bytes covered by windows seen before, in order of doc_id."""
    seen, out = set(), {}
    for doc, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - WINDOW + 1):
            window = data[p:p + WINDOW]
            if window in seen:
                gone[p:p + WINDOW] = b"\1" * WINDOW
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = (b"\0" + bytes(gone)).count(b"\0\1")
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_strings_match_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in remove_repeated_strings(docs).collect()}
    assert found == brute_force(rows)


def test_small_merge_tasks_give_the_same(spark, monkeypatch):
    from bundlelake.llm import suffix_dedup

    monkeypatch.setattr(suffix_dedup, "_MERGED_BYTES", 1000)
    monkeypatch.setattr(suffix_dedup, "_PIECE", 16)
    rows = made_up_texts()
    found = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: r.n_removed for r in found} == {k: v[1] for k, v in brute_force(rows).items()}


def test_repeated_rows_and_missing_ids(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=400))
    rows = [(4, text, "", 0), (4, text, "", 0), (9, text, "", 0), (None, "z" + text, "", 0)]
    for remove in (remove_repeated_strings, remove_repeated_chunks):
        found = [(r.doc_id, r.n_removed > 300) for r in remove(spark.createDataFrame(rows, SCHEMA)).collect()]
        assert sorted(found, key=str) == [(4, True), (4, True), (9, True), (None, False)]
    rows = rows[:3]
    for remove in (remove_repeated_strings, remove_repeated_chunks):
        found = [(r.doc_id, r.n_removed) for r in remove(spark.createDataFrame(rows, SCHEMA)).collect()]
        assert sorted(found) == [(4, 0), (4, 0), (9, 400)]


def test_merge_keeps_order_and_prefixes():
    rng = random.Random(2)
    runs = [sorted((bytes(rng.choices(b"ab", k=rng.randint(1, 12))), i, j, 1) for j in range(rng.randint(0, 30)))
            for i in range(7)]
    order = list(merge_runs([front_decode(front_code(r)) for r in runs if r]))
    assert [s[1] for s in order] == sorted(s[0] for r in runs for s in r)
    for (_, a, *_), (prefix, b, *_) in zip(order, order[1:], strict=False):
        assert a[:prefix] == b[:prefix] and (a == b or a[prefix:prefix + 1] != b[prefix:prefix + 1])


def test_chunks_resist_shifts():
    rng = random.Random(3)
    text = "".join(rng.choices("abcdefghij é", k=5000)).encode()

    def pieces(data: bytes) -> list[bytes]:
        ends = chunk_ends(data, 5, 32)
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    assert b"".join(pieces(text)) == text and all(len(p) >= 32 for p in pieces(text)[:-1])
    assert all(p.decode() for p in pieces(text))
    moved = set(pieces("ünlike ".encode() + text))
    assert len(moved & set(pieces(text))) > 0.9 * len(pieces(text))


def test_chunks_of_short_passages_reach_the_least_removed():
    rng = random.Random(12)
    missed = 0
    for _ in range(1000):
        before, passage, after = (bytes(rng.choices(b"abcdefghijklm ", k=n)) for n in (300, 300, 300))
        other = bytes(rng.choices(b"abcdefghijklm ", k=300))
        common = set(chunk_ends(before + passage + after)) & set(chunk_ends(other + passage + other))
        inside = [end for end in common if 300 <= end <= 600]
        missed += not inside or max(inside) - min(inside) < LEAST_REMOVED
    assert missed <= 5


def test_repeated_passages_go_and_other_text_stays(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklm", k=6)) for _ in range(2000)]
    passage = " ".join(rng.choices(words, k=60))
    rows = [(i, " ".join([*rng.choices(words, k=80), *([passage] if i % 2 else []), *rng.choices(words, k=80)]), "", 0)
            for i in range(20)]
    found = {r.doc_id: r for r in remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i in found if found[i].n_removed] == [i for i in found if i % 2 and i > 1]
    assert all(found[i].text == rows[i][1] for i in found if not found[i].n_removed)


@pytest.mark.parametrize("bits", [1 << 15, 1 << 20])
def test_exact_copies_match_brute_force(spark, bits):
    rows = [*made_up_texts(), (900, "a  b", "", 1), (901, "\ta\nb\r", "", 1), (902, "a b", "", 1), (None, "ab", "", 1)]
    groups: dict[str, list] = {}
    for doc, text, *_ in rows:
        groups.setdefault("".join(c for c in text or "" if c not in " \t\n\x0b\f\r"), []).append((doc, text or ""))
    expected = {}
    for key, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        for doc, _ in members:
            expected[doc] = (keep, len(members), doc == keep, hashlib.sha256(key.encode()).hexdigest())
    docs = spark.createDataFrame(rows, SCHEMA)
    found = exact_duplicates(docs, bits).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected and len(found) == len(rows)
    kept = drop_exact_duplicates(docs, bits)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, e in expected.items() if e[2]}


def test_exact_copies_with_missing_and_repeated_ids(spark):
    rows = [(None, "ab", "", 1), (1, "ab", "", 1), (None, "cd ", "", 1), (2, "cd", "", 1),
            (5, "one", "", 1), (5, "one", "", 1), (5, "two", "", 1), (6, "two ", "", 1), (5, "th ree", "", 1), (5, "three", "", 1)]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [
        ("ab", 1), ("cd ", None), ("one", 5), ("th ree", 5), ("two ", 6)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (remove_repeated_strings, remove_repeated_chunks, exact_duplicates, drop_exact_duplicates):
        assert operator(empty).count() == 0


def test_merged_ranges():
    import numpy as np

    starts, ends = merged(np.array([5, 0, 9, 30]), np.array([9, 3, 12, 31]), least=2)
    assert (starts.tolist(), ends.tolist()) == ([0, 5], [3, 12])


def test_one_very_long_text_is_sorted_in_several_runs(spark, monkeypatch):
    from bundlelake.llm import suffix_dedup

    monkeypatch.setattr(suffix_dedup, "_RUN_BYTES", 100_000)
    monkeypatch.setattr(suffix_dedup, "_BLOCK", 1 << 14)
    rng = random.Random(9)
    passages = ["".join(rng.choices("abcdefgh é", k=rng.randint(90, 900))) for _ in range(400)]
    rows = [(1, "".join(rng.choices(passages, k=1200)), "", 0), (2, "".join(passages[:9]), "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: tuple(r)[1:5] for r in remove_repeated_strings(docs).collect()}
    assert found == brute_force(rows)


def test_filter_grows_with_its_hashes():
    import numpy as np

    from bundlelake.llm.repeat_filter import MOST_BITS, filter_bits, in_filter

    for n in (10_000_000, 30_000_000):
        bits = filter_bits(n)
        hashes = np.random.default_rng(n).integers(-(1 << 63), (1 << 63) - 1, n)
        slots = np.concatenate([hashes & (bits - 1), hashes.view(np.uint64) >> np.uint64(32) & np.uint64(bits - 1)]).astype(np.int64)
        words = np.packbits(np.bincount(slots, minlength=bits) >= 2, bitorder="little")
        assert in_filter(words, hashes).mean() < 0.1
    assert filter_bits(10**12) == MOST_BITS and filter_bits(0) == filter_bits(1)
