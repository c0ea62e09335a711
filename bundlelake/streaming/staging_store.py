"""The staging rows of an incremental load: written batch by batch, folded into one base.

Folders below the load's own folder:

* ``staged/batch_id=<n>`` and ``rejects/batch_id=<n>``: what batch ``n`` wrote;
* ``known_keys``: the keys that were staged before the load began, in hash buckets.
  A batch reads only the buckets that its own keys fall into;
* ``base``: the first copy of each resource over the batches folded so far, in the same buckets;
* ``duplicates``: the other copies, with their reason;
* ``catalog``: which runs of these folders count.

Folding and indexing first write into new folders and then add one file to the
catalog. If they stop before that, no reader sees what they wrote, and they can
start anew. Only buckets with new rows are written again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bundlelake.operators.ingest import KEY, REJECT_COLUMNS
from bundlelake.sinks.writers import STAGED_SCHEMA, read_if_present

BATCH_STAGED_SCHEMA = StructType([*STAGED_SCHEMA.fields, StructField("batch_id", LongType())])
REJECTS = "file_path string, pos int, resource_type string, resource_id string, reason string"
CATALOG = "generation long, folded_batch long, n_buckets int, kind string, run string, bucket int"
KEYS_IN_BUCKET = 1_000_000
MOST_BUCKETS = 1 << 14
_PLACE = ["file_path", "pos", "batch_id"]


def _first_and_other_copies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with the smallest (file_path, pos) of their key, and all others."""
    first = rows.groupBy(*KEY).agg(F.min(F.struct(*_PLACE)).alias("first"))
    marked = rows.join(first, KEY)
    is_first = F.struct(*_PLACE) == F.col("first")
    return marked.where(is_first).select(rows.columns), marked.where(~is_first).select(rows.columns)


class StagingStore:
    """Reads and folds the staging rows in one folder; one load at a time may write to it."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out.rstrip("/")

    # --- catalog ---

    def _catalog(self) -> list[Row]:
        """The newest entries: one row for each bucket of the base and for each other run."""
        entries = self._read("catalog", CATALOG)
        newest = entries.agg(F.max("generation")).first()[0]
        return [] if newest is None else entries.where(F.col("generation") == newest).collect()

    def _commit(self, generation: int, folded_batch: int, n_buckets: int, entries: list[tuple]) -> None:
        rows = [(generation, folded_batch, n_buckets, *entry) for entry in entries]
        self.spark.createDataFrame(rows, CATALOG).coalesce(1).write.mode("append").parquet(f"{self.out}/catalog")

    def _read(self, name: str, schema: str | StructType) -> DataFrame:
        empty = self.spark.createDataFrame([], schema)
        found = read_if_present(self.spark, f"{self.out}/{name}", empty.schema)
        return empty if found is None else found

    def _runs(self, catalog: list[Row], kind: str, schema: str, buckets: set[int] | None = None) -> DataFrame:
        """Rows of the runs that ``catalog`` has of a kind; of ``buckets`` only, if given."""
        runs: dict[str, list[int]] = {}
        for entry in catalog:
            if entry.kind == kind and (buckets is None or entry.bucket in buckets):
                runs.setdefault(entry.run, []).append(entry.bucket)
        counts = reduce(Column.__or__, ((F.col("run") == run) & F.col("bucket").isin(its) for run, its in runs.items()),
                        F.lit(False))
        return self._read(kind, f"{schema}, run string, bucket int").where(counts)

    @staticmethod
    def _bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*KEY), F.lit(n_buckets)).cast("int")

    def _buckets_of(self, rows: DataFrame, n_buckets: int) -> set[int]:
        return {r.bucket for r in rows.select(self._bucket(n_buckets).alias("bucket")).distinct().collect()}

    def _write(self, rows: DataFrame, kind: str) -> str:
        run = f"r{uuid.uuid4().hex}"
        (rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", *KEY)
         .write.partitionBy("bucket").parquet(f"{self.out}/{kind}/run={run}"))
        return run

    # --- keys staged before ---

    def begin(self, staged_keys: DataFrame) -> None:
        """Index the keys of the staging table that the load adds to; later calls change nothing."""
        if self._catalog():
            return
        keys = staged_keys.select(*KEY).distinct()
        n_buckets = min(MOST_BUCKETS, max(16, 1 << (staged_keys.count() // KEYS_IN_BUCKET).bit_length()))
        run = self._write(keys.withColumn("bucket", self._bucket(n_buckets)), "known_keys")
        self._commit(0, -1, n_buckets, [("known_keys", run, b) for b in range(n_buckets)])

    def known_keys(self, entries: DataFrame) -> DataFrame:
        """Keys staged before the load, from the buckets that valid ``entries`` fall into."""
        catalog = self._catalog()
        touched = self._buckets_of(entries.where(F.col("reason").isNull()), catalog[0].n_buckets)
        return self._runs(catalog, "known_keys", "resource_type string, resource_id string", touched).select(*KEY)

    # --- rows ---

    def folded_batch(self) -> int:
        """The last batch that is part of the base, -1 before the first."""
        return max((entry.folded_batch for entry in self._catalog()), default=-1)

    def _base(self, catalog: list[Row], buckets: set[int] | None = None) -> DataFrame:
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BATCH_STAGED_SCHEMA.fields)
        return self._runs(catalog, "base", fields, buckets)

    def _unfolded(self, catalog: list[Row], before: int | None = None) -> DataFrame:
        rows = self._read("staged", BATCH_STAGED_SCHEMA)
        rows = rows.where(F.col("batch_id") > max((entry.folded_batch for entry in catalog), default=-1))
        return rows if before is None else rows.where(F.col("batch_id") < before)

    def fold(self, before: int | None = None) -> None:
        """Fold finished batches, those with an id below ``before`` if given, into the base."""
        catalog = self._catalog()
        fresh = self._unfolded(catalog, before)
        last = fresh.agg(F.max("batch_id")).first()[0]
        if last is None:
            return
        n_buckets = catalog[0].n_buckets
        touched = self._buckets_of(fresh, n_buckets)
        rows = fresh.withColumn("bucket", self._bucket(n_buckets)).unionByName(self._base(catalog, touched).drop("run"))
        first, others = _first_and_other_copies(rows)
        base = self._write(first, "base")
        duplicates = self._write(others.withColumn("reason", F.lit("duplicate_id")).select(*REJECT_COLUMNS, "bucket"), "duplicates")
        kept = [(e.kind, e.run, e.bucket) for e in catalog if e.kind != "base" or e.bucket not in touched]
        self._commit(catalog[0].generation + 1, last, n_buckets,
                     kept + [(kind, run, b) for kind, run in (("base", base), ("duplicates", duplicates)) for b in touched])

    def _resolved(self, catalog: list[Row]) -> tuple[DataFrame, DataFrame]:
        """First copies over base and unfolded batches, and the unfolded duplicates."""
        fresh, base = self._unfolded(catalog), self._base(catalog).select(BATCH_STAGED_SCHEMA.names)
        if fresh.isEmpty():
            return base, fresh
        if not any(entry.kind == "base" for entry in catalog):
            return _first_and_other_copies(fresh)
        touched = self._buckets_of(fresh, catalog[0].n_buckets)
        first, others = _first_and_other_copies(self._base(catalog, touched).select(fresh.columns).unionByName(fresh))
        rest = {entry.bucket for entry in catalog} - touched
        return first.unionByName(self._base(catalog, rest).select(fresh.columns)), others

    def rows(self) -> DataFrame:
        """The first copy of every resource loaded so far, whatever batch it came in."""
        return self._resolved(self._catalog())[0]

    def rejects(self) -> DataFrame:
        """Every file and entry set aside so far, also copies that lost to one of another batch."""
        catalog = self._catalog()
        others = self._resolved(catalog)[1].withColumn("reason", F.lit("duplicate_id"))
        return (self._read("rejects", REJECTS).select(*REJECT_COLUMNS)
                .unionByName(self._runs(catalog, "duplicates", REJECTS).select(*REJECT_COLUMNS))
                .unionByName(others.select(*REJECT_COLUMNS)))
