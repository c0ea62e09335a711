"""Mix sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
the repetition rate its source needs. The number comes from a hash of the
document, so a rerun gives the same mixture. The copies are then shuffled globally.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.storage import broadcast_if_small, read_table, saved

# The sum of independent Poisson numbers is one too: higher rates are drawn in several parts.
_PART_RATE = 16.0
_RATE_BYTES = 1024


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """(``source``, ``rate``): how often each document of a source is repeated on average.

    ``weights`` gives each source its share of the mixture; sources it doesn't
    name get none. Without it all sources, a null source included, get equal
    shares. The mixture has about ``size`` times as many documents as ``docs``.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.lit(1.0)
    else:
        pairs = chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in weights.items())
        weight = F.coalesce(F.create_map(*pairs)[F.coalesce("source", F.lit(""))], F.lit(0.0))
    counts = saved(counts.withColumn("weight", weight), "mixing-sources")
    total = counts.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    scale = size * (total.n or 0) / total.weight if total.weight else 0.0
    return counts.select("source", (F.col("weight") * scale / F.col("n")).alias("rate"))


def poisson_distribution(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... until it differs from 1 by less than a double can tell."""
    steps = F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int"))
    start = F.exp(-rate)
    return F.aggregate(
        steps, F.struct(start.alias("p"), F.array(start).alias("sums")),
        lambda s, k: F.struct((s["p"] * rate / k).alias("p"),
                              F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * rate / k)).alias("sums")),
        lambda s: s["sums"])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0,
                seed: int = 0) -> DataFrame:
    """``docs`` repeated to the target weights of their sources, in random order.

    Takes ``doc_id`` and ``source``; all columns are returned, with ``copy``
    numbering the copies of a document from 0 (it replaces a column of that
    name). Rows repeated under one doc_id get equal numbers of copies, and so do
    all rows without one. An empty table, or weights that name no source
    present, give an empty result.
    """
    rates = source_rates(docs, weights, size).where("rate > 0")
    parts = F.ceil(F.col("rate") / _PART_RATE).cast("int")
    table = rates.select(F.col("source").alias("_mix_source"), parts.alias("_mix_parts"),
                         poisson_distribution(F.col("rate") / parts).alias("_mix_sums"))
    joined = docs.join(broadcast_if_small(table, _RATE_BYTES),
                       docs["source"].eqNullSafe(F.col("_mix_source")))
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "_mix_part", F.lit(seed)), 11)
    uniform = bits / float(1 << 53)
    columns = [docs[c] for c in docs.columns if c != "copy"]
    repeated = (joined.withColumn("_mix_part", F.explode(F.sequence(F.lit(1), "_mix_parts")))
                .withColumn("_mix_n", F.size(F.filter("_mix_sums", lambda p: p <= uniform)))
                .where("_mix_n > 0")
                .select(*columns, F.col("_mix_part"), F.explode(F.sequence(F.lit(0), F.col("_mix_n") - 1)).alias("copy")))
    # Copies of earlier parts would need a second pass to number on; parts take separate ranges.
    order = F.xxhash64("doc_id", "_mix_part", "copy", F.lit(seed), F.lit("order"))
    return (repeated.withColumn("_mix_order", order).repartition("_mix_order").sortWithinPartitions("_mix_order")
            .withColumn("copy", F.col("copy") + F.shiftleft(F.col("_mix_part").cast("long") - 1, 32))
            .drop("_mix_part", "_mix_order"))


def mixed_documents(spark, folder: str) -> DataFrame:
    """The documents mixed so that every source has the same weight."""
    return mix_sources(read_table(spark, folder, "documents"))
