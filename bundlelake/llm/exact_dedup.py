"""Exact deduplication of documents by two passes over a Bloom filter.

The first pass finds the digests that possibly occur twice. Only their rows
are shuffled into groups; all other rows pass straight through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.repeat_filter import build_repeat_filter, filter_bits, maybe_repeated
from bundlelake.llm.storage import read_table, saved

WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """``text`` without the characters space and U+0009 to U+000D; null becomes empty."""
    return reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), WHITE_SPACE,
                  F.coalesce(text, F.lit("")))


def _length(text: str) -> Column:
    return F.char_length(F.coalesce(text, F.lit("")))


def _digest(text: str) -> Column:
    return F.sha2(without_white_space(F.col(text)), 256)


def exact_duplicates(docs: DataFrame, bits: int | None = None) -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns, per row,
    ``doc_id``, ``keep_id`` (the document that stays: the longest original text,
    then the smallest doc_id), ``group_size``, ``kept`` and ``text_sha256`` of
    the text without white space. Null texts count as empty, so they form one
    group with empty texts. ``bits`` is the size of the Bloom filter; by default
    it follows the number of rows. A null doc_id stays only if its group has no other
    document of that length. Rows repeated under one doc_id all count in
    ``group_size`` and share one decision. An empty table gives an empty result.
    """
    rows, _ = _digests(docs, bits)
    # The groups are written so that the join reads two plain shuffles, whose
    # large partitions (a text with very many copies) Spark splits.
    groups = saved(rows.where("maybe").groupBy("text_sha256")
                   .agg(_first()["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
                   "exact-groups")
    grouped = rows.where("maybe").join(groups, "text_sha256")
    single = rows.where("not maybe").withColumns({"keep_id": F.col("doc_id"),
                                                  "group_size": F.lit(1).cast("long")})
    columns = ["doc_id", "keep_id", "group_size",
               F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    return grouped.select(columns).unionByName(single.select(columns))


def _digests(docs: DataFrame, bits: int | None) -> tuple[DataFrame, Broadcast]:
    """Id, length and digest of each row and whether the digest is ``maybe`` repeated, with the filter that tells."""
    rows = saved(docs.select("doc_id", _length("text").alias("n"), _digest("text").alias("text_sha256"))
                 .withColumn("h", F.xxhash64("text_sha256")), "exact-digests")
    repeats = build_repeat_filter(rows, "h", bits or filter_bits(rows.count()))
    return rows.withColumn("maybe", maybe_repeated("h", repeats)), repeats


def _first(*more: str) -> Column:
    """The row of a group that stays, with the columns ``more``."""
    return F.min(F.struct((-F.col("n")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                          F.col("doc_id").alias("id"), *more))


def drop_exact_duplicates(docs: DataFrame, bits: int | None = None) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    The row is chosen as in ``exact_duplicates``; of rows with the same doc_id,
    text and length, any one stays. Only rows whose digest possibly repeats are
    joined with the decisions.
    """
    rows, repeats = _digests(docs, bits)
    stay = saved(rows.where("maybe").groupBy("text_sha256", "doc_id", "n").agg(F.count(F.lit(1)).alias("rows"))
                 .groupBy("text_sha256").agg(_first("rows").alias("first"))
                 .select(F.col("text_sha256").alias("stay_sha256"), F.col("first.id").alias("stay_id"),
                         (-F.col("first.shorter")).alias("stay_n"), F.col("first.rows").alias("stay_rows")),
                 "exact-stay")
    digest = _digest("text")
    maybe = maybe_repeated(F.xxhash64(digest), repeats)
    unsure = docs.where(maybe)

    def chosen(which: DataFrame, how: str) -> DataFrame:
        return unsure.join(which, (digest == which["stay_sha256"]) & (_length("text") == which["stay_n"])
                           & unsure["doc_id"].eqNullSafe(which["stay_id"]), how)

    kept = docs.where(~maybe).unionByName(chosen(stay.where("stay_rows = 1"), "left_semi"))
    equal = stay.where("stay_rows > 1")
    if equal.isEmpty():
        return kept
    return kept.unionByName(chosen(equal, "inner").dropDuplicates(["stay_sha256"]).select(docs.columns))


def exact_duplicate_groups(spark, folder: str) -> DataFrame:
    """Every document with the equal document that stays in its place."""
    return exact_duplicates(read_table(spark, folder, "documents"))
