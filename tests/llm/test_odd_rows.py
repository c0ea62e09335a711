"""Rows without ids, repeated ids and missing labels in the filters of a corpus, and what models learn from; all texts are made up."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from bundlelake.llm import language_id, toxicity
from bundlelake.llm.decontamination import drop_contaminated
from bundlelake.llm.simhash_dedup import drop_near_duplicates, fingerprint

SCHEMA = "doc_id long, text string, n long, h string"


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(3, 8))) for _ in range(words))


def near_copy(text: str) -> str:
    """The text with another last word, chosen so that at most four bits of the fingerprint differ."""
    return next(copy for i in range(10_000)
                if 0 < bin(fingerprint(copy := f"{text.rsplit(' ', 1)[0]} {i}") ^ fingerprint(text)).count("1") <= 4)


def kept(rows: list[tuple]) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    a, b, c, other = prose(1), prose(2), prose(3), prose(4)
    rows = [(None, a, 1, ""), (None, near_copy(a), 1, ""),  # a group without ids
            (5, b, 1, ""), (9, near_copy(b), 1, ""), (9, other, 1, ""),  # another text under the id of a copy
            (7, c, 1, "x"), (7, c, 2, "y"), (None, near_copy(c), 1, "")]  # a repeated row
    found = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "n", "h"]
    found = kept(found.collect())
    assert len(found) == 4
    assert found[:3] == sorted([(5, b), (7, c), (9, other)]) and found[3][0] is None and found[3][1] in (a, near_copy(a))
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_benchmark_items_go_also_without_an_id(spark):
    item = prose(5, 30)
    rows = [(None, f"before {item} after", 1, ""), (None, prose(6), 1, ""), (3, prose(7), 1, ""), (3, item, 1, ""), (4, None, 1, "")]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = drop_contaminated(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert kept(found) == sorted([(None, prose(6)), (3, prose(7)), (4, None)], key=str)


@pytest.mark.parametrize("labelled", [[], [("12 + 3", "en"), ("", "de"), (None, "fr")]])
def test_without_a_labelled_letter_no_language_is_known(spark, labelled):
    rows = [(i, *row) for i, row in enumerate(labelled)] + [(100, "some text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.keep_known_languages(docs).count() == 0
    model = language_id.fit_languages(docs)
    assert docs.select(language_id.predict_language(F.col("text"), model)["lang_pred"]).distinct().collect() == [("und",)]


def test_languages_are_never_learned_from_held_out_rows(spark, monkeypatch, tmp_path):
    rows = [(i, "some text", "en", "web") for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    learned = []
    fit = language_id.fit_languages
    monkeypatch.setattr(language_id, "fit_languages", lambda docs: learned.extend(r.doc_id for r in docs.collect()) or fit(docs))
    found = language_id.language_predictions(spark, str(tmp_path)).collect()
    expected = {i for i in range(200) if zlib.crc32(str(i).encode()) % 4 == 2}
    assert {r.doc_id for r in found if r.held_out} == expected == set(range(200)) - set(learned)


def test_toxicity_is_never_learned_from_held_out_rows(spark, monkeypatch, tmp_path):
    spark.createDataFrame([(i, f"some text {i}") for i in range(200)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 3 % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    learned = []
    fit = toxicity.fit_toxicity
    monkeypatch.setattr(toxicity, "fit_toxicity",
                        lambda docs, labels: learned.extend(r.doc_id for r in labels.collect()) or fit(docs, labels))
    found = toxicity.toxicity_scores(spark, str(tmp_path)).collect()
    expected = {i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert {r.doc_id for r in found if r.held_out} == expected == set(range(200)) - set(learned)
