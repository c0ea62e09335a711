"""Compare the vocabularies of sources: how far apart they are, and which terms set each apart.

Each source of a language has a smoothed share of every term. The distance of two
sources is the sum of f(p, q) = (p - q)^2 / (p + q) over all terms. Most terms are
missing from most sources, so the sum starts from what two sources without any
term would give. Corrections for terms found in one of the two come from a
histogram of shares.

Corrections for terms found in both come from a frequent-pattern tree: a term is
inserted as the path of its shares in the sources that have it, in order of source,
and terms with a common beginning share its nodes. A node knows how many terms run
through it, so the pair of a node and an ancestor is corrected once for all of them.
The tree is cut into ranges of paths, one for each task, and a branch is dropped as
soon as it is complete.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bundlelake.llm.storage import broadcast_if_small, read_table, saved

LEAST_DOCS = 10
TOP_TERMS = 10
SHARE_UNIT = 1_000_000_000
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_BETWEEN = re.compile(rb"[^a-z\x80-\xff]")
_BLOCK = 4 << 20  # bytes of a text whose terms are listed at once
_SOURCE_BYTES = 256


def terms(text: str) -> Iterator[list[bytes]]:
    """Lists of the terms of a text: runs of ASCII letters, lower-cased, and characters beyond ASCII."""
    data, at = text.encode().lower(), 0  # bytes.lower changes A-Z only
    while at < len(data):
        border = _BETWEEN.search(data, at + _BLOCK)
        end = border.start() if border else len(data)
        yield _TERM.findall(data, at, end)
        at = end


def term_counts(docs: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``term``, ``n``, ``docs``): occurrences, and documents with the term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict = defaultdict(lambda: (Counter(), Counter()))
            for lang, source, text in zip(*map(pa.Array.to_pylist, batch.columns[:2]), batch.column(2), strict=True):
                occurrences, in_docs = groups[lang, source]
                distinct = set()
                for found in terms(text.as_py()):
                    occurrences.update(found)
                    distinct.update(found)
                in_docs.update(distinct)
            for (lang, source), (occurrences, in_docs) in groups.items():
                size = len(occurrences)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                     pa.array(occurrences.keys(), pa.binary()).cast(pa.string()),
                     pa.array(occurrences.values(), pa.int64()), pa.array([in_docs[t] for t in occurrences], pa.int64())],
                    ["lang", "source", "term", "n", "docs"])

    found = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column | str, total: str, n_terms: str) -> Column:
    """The smoothed share of ``n`` among ``total`` occurrences of ``n_terms`` terms, as an integer.

    Decimals hold the product exactly, however often a term occurs.
    """
    count = n if isinstance(n, Column) else F.col(n)
    above = (count + 2).cast("decimal(20,0)") * F.lit(SHARE_UNIT).cast("decimal(10,0)")
    below = (F.col(total) + 2 * F.col(n_terms)).cast("decimal(20,0)")
    return F.call_function("div", above, F.nullif(below, F.lit(0))) + 1


def distance(p: Column, q: Column) -> Column:
    """(p - q)^2 / (p + q), rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def path_corrections(paths: DataFrame) -> DataFrame:
    """Sum over the terms of a language for each pair of sources that have them.

    ``paths`` has rows (``lang``, ``path``, ``terms``): a path lists ``source``,
    its share ``p`` of the term and ``p0``, its share of a missing term, in order
    of source; ``terms`` is the number of terms with that path.
    """

    def f(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        branch: list[tuple[str, int, int]] = []
        through: list[int] = []  # terms that run through each node of the branch
        lang = None

        def close(depth: int) -> None:
            """Leave the nodes below ``depth``; nothing more will run through them."""
            while len(branch) > depth:
                (source, p, p0), n = branch.pop(), through.pop()
                if through:
                    through[-1] += n
                for other, q, q0 in branch:
                    sums[lang, other, source] += n * (f(p, q) - f(p, q0) - f(p0, q) + f(p0, q0))

        for batch in batches:
            for its_lang, path, n in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                path = [(node["source"], node["p"], node["p0"]) for node in path]
                common = 0
                if its_lang == lang:
                    while common < min(len(path), len(branch)) and path[common] == branch[common]:
                        common += 1
                close(common)
                lang = its_lang
                branch += path[common:]
                through += [0] * (len(path) - common)
                through[-1] += n
        close(0)
        for at in range(0, len(sums), 10_000):
            rows = [(*key, value) for key, value in list(sums.items())[at:at + 10_000]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.string()] * 3 + [pa.int64()], strict=True)],
                ["lang", "a", "b", "value"])

    return (paths.select("lang", "path", "terms").repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(run, "lang string, a string, b string, value long"))


def _source_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``item``, ``value``): the distance of each two sources of a language."""
    by_term = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "p0"))).alias("path"))
    paths = saved(by_term.groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms")), "divergence-paths")
    in_both = path_corrections(paths)

    others = groups.select("lang", F.col("source").alias("b"), F.col("p0").alias("q0"))
    others = broadcast_if_small(others, _SOURCE_BYTES)
    p, p0, q0 = F.col("p"), F.col("p0"), F.col("q0")
    in_one = (shares.groupBy("lang", F.col("source").alias("a"), "p", "p0").agg(F.count(F.lit(1)).alias("terms"))
              .join(others, "lang").where("a != b")
              .select("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                      (F.col("terms") * (distance(p, q0) - distance(p0, q0))).alias("value")))
    in_none = (groups.withColumnRenamed("source", "a").join(others, "lang").where("a < b")
               .select("lang", "a", "b", F.coalesce(F.col("n_terms") * distance(p0, q0), F.lit(0)).alias("value")))
    sums = (in_none.unionByName(in_one).unionByName(in_both)
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                  F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return sums.select("lang", both_ways.alias("pair"), "value").select("lang", "pair.*", "value")


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set them apart.

    Takes ``lang``, ``source`` and ``text``; other columns are ignored and nulls
    count as empty. Each language keeps the terms that at least ``least_docs`` of
    its documents have. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``, the largest value first, then by item:

    * part ``pair``: the distance to every other source of the language; 0 if it keeps no terms;
    * part ``term``: the ``top_terms`` terms that are more common in the source than in the language, by their
      part of the distance between the two.

    All arithmetic is exact. A language with one source has no pairs. Repeated
    rows count as documents of their own. An empty table gives an empty result.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = saved(term_counts(texts), "divergence-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    kept = saved(kept.select("lang", "term", "lang_n"), "divergence-terms")
    found = saved(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "divergence-kept")

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "n_terms", "lang_total"]).withColumn("p0", share(F.lit(0), "total", "n_terms")))
    groups = saved(groups, "divergence-sources")
    shares = saved(found.join(broadcast_if_small(groups, _SOURCE_BYTES), ["lang", "source"])
                   .select("lang", "source", "term", "p0", share("n", "total", "n_terms").alias("p"),
                           share("lang_n", "lang_total", "n_terms").alias("q")), "divergence-shares")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = _source_pairs(shares, groups).withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)})
    own = (shares.where("p > q").select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
           .withColumns({"part": F.lit("term"), "rank": F.row_number().over(order)}).where(F.col("rank") <= top_terms))
    return pairs.select(columns).unionByName(own.select(columns))


def document_source_divergence(spark, folder: str) -> DataFrame:
    """The distances between the sources of the documents, and the terms typical of each."""
    return source_divergence(read_table(spark, folder, "documents"))
