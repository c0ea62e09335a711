"""Every state that a resource has had, from a stream of repeated exports.

Each micro-batch of deliveries writes the resources it holds into its own
``batch_id=<n>`` folder with overwrite, and the stream's checkpoint records it
only afterwards; a batch replayed after a crash replaces its own output.
``resource_history`` orders the states by the time of their export, not by
arrival, so batch borders and restarts don't change the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bundlelake.functions.fhir import json_text, parse
from bundlelake.operators import ingest as I
from bundlelake.operators.sequence import numbered, previous_in_order
from bundlelake.session import saved
from bundlelake.sinks.writers import read_if_present

DELIVERIES = "delivery_id long, file_path string, body string, modified_at timestamp"
STATES = ("resource_type string, resource_id string, delivery_id long, pos int, valid_from timestamp, "
          "resource string")
STATE = ["resource_type", "resource_id", "delivery_id", "pos"]


def start_history_stream(spark: SparkSession, deliveries: str, out: str, routes: DataFrame,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Drain the Parquet files of ``deliveries`` that have arrived since the last run into ``out``.

    Writes ``states`` and, for malformed files and invalid entries, ``rejects``
    with the reason; progress is kept in ``out/progress``.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(F.col("delivery_id").cast("string").alias("file_path"), "body")
        entries = saved(I.entry_reasons(files, routes), "delivered-entries")
        times = batch.select("delivery_id", F.col("modified_at").alias("valid_from"))
        (entries.where(F.col("reason").isNull()).withColumn("delivery_id", F.col("file_path").cast("long"))
         .join(times, "delivery_id").select(*STATE, "valid_from", "resource")
         .write.mode("overwrite").parquet(f"{out}/states/batch_id={batch_id}"))
        (entries.where(F.col("reason").isNotNull())
         .select(F.col("file_path").cast("long").alias("delivery_id"), "pos", *I.KEY, "reason")
         .write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}"))

    reader = spark.readStream.schema(DELIVERIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(deliveries).writeStream.foreachBatch(load)
            .option("checkpointLocation", f"{out}/progress").trigger(availableNow=True).start())


def delivered_states(spark: SparkSession, out: str) -> DataFrame:
    """All states that the stream has written to ``out`` so far."""
    found = read_if_present(spark, f"{out}/states", spark.createDataFrame([], STATES).schema)
    return spark.createDataFrame([], STATES) if found is None else found.select(*STATE, "valid_from", "resource")


def resource_history(states: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per state of each resource, numbered from 1, with the time it held.

    The staged copy comes first. Of several states at one time the last entry
    of the last delivery counts, and a state equal to the one before it (as
    JSON, whatever the order of keys) is left out. Each text is parsed once, for
    its digest. Only digests are ordered, day by day, so a resource with very many
    states is split across tasks; the texts are joined to the states that remain.
    """
    first = staged.select(*I.KEY, F.lit(0).cast("long").alias("delivery_id"), F.lit(-1).alias("pos"),
                          F.lit(None).cast("timestamp").alias("valid_from"), "resource")
    texts = states.unionByName(first).withColumn("text_hash", F.xxhash64("resource"))
    digest = F.sha2(F.coalesce(json_text(parse("resource")), F.col("resource")), 256)
    # A delivery that arrives twice brings the same states again.
    digests = (texts.select(*STATE, F.struct("valid_from", digest.alias("digest"), "text_hash").alias("s"))
               .groupBy(*STATE).agg(F.min("s").alias("s")).select(*STATE, "s.*"))
    at_time = saved(digests.groupBy(*I.KEY, "valid_from")
                    .agg(F.max(F.struct("delivery_id", "pos", "digest", "text_hash")).alias("s")), "state-digests")
    # The staged copy has no time and sorts before all others.
    ordered = at_time.select(*I.KEY, "valid_from", "s.*", F.struct(*I.KEY).alias("key"),
                             F.coalesce("valid_from", F.lit("0001-01-01").cast("timestamp")).alias("at"),
                             F.concat_ws(":", "s.delivery_id", "s.pos").alias("state"))
    changed = saved(previous_in_order(ordered, "key", "at", "state", "digest")
                    .where(~F.col("prev_value").eqNullSafe(F.col("digest"))).drop("digest", "prev_value"),
                    "changed-states")
    kept = saved(numbered(changed, "key", "at", "resource_type", "state", "version")
                 .select(*STATE, "text_hash", F.col("version").cast("int").alias("version"), "valid_from"), "kept-states")
    following = kept.select(*I.KEY, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    kept = kept.join(following, [*I.KEY, "version"], "left")
    return (kept.join(texts.select(*STATE, "text_hash", "resource"), [*STATE, "text_hash"])
            .dropDuplicates([*STATE, "text_hash"])
            .select(*I.KEY, "version", "valid_from", "valid_to",
                    F.when(F.col("pos") >= 0, F.col("delivery_id")).alias("delivery_id"), "resource"))
