"""Incremental, resumable loading of newly landed bundle files.

A Structured Streaming file source watches the landing folder; each
micro-batch of new files goes through the same rules as the batch load
(``bundlelake.operators.ingest``) inside ``foreachBatch``:

* files listed in an earlier run's progress list are skipped (anti-join on
  the path);
* keys already in the staging table are duplicates; a batch looks them up in a
  key index instead of reading the whole table;
* every batch writes its staged rows, rejects and processed-file record into
  ``batch_id=<n>`` folders with overwrite, so a batch replayed after a crash
  replaces its own output instead of appending again;
* the stream checkpoint commits the source offsets only after the batch's
  writes succeeded, so a file whose load failed is picked up again;
* finished batches are folded into one base from time to time (``StagingStore``).

Files whose body does not parse are set aside and not recorded as processed.
Each batch keeps its first copy of a resource by (file_path, pos), and the store
takes the first one over all batches and sets the others aside. So rows and
rejects are the same however the files are spread over batches, and after any restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bundlelake.operators import ingest as I
from bundlelake.sinks.writers import STAGED_SCHEMA
from bundlelake.streaming.staging_store import StagingStore

FOLD_EVERY = 50  # batches


def landed_file_stream(spark: SparkSession, landing_dir: str,
                       max_files_per_trigger: int | None = None,
                       relative_to: str | None = None) -> DataFrame:
    """Stream of (file_path, body) for every ``*.json`` file landing below a folder.

    ``relative_to`` reports paths relative to that root (with a leading '/'),
    e.g. to match paths recorded by another system.
    """
    reader = (spark.readStream.format("text")
              .option("wholetext", True)
              .option("pathGlobFilter", "*.json")
              .option("recursiveFileLookup", True)
              # late files (old modification times) must still be picked up
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(landing_dir)
    # The source reports URI-encoded paths; keep '+' literal while decoding.
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    path = F.regexp_replace(path, r"^file:(//)?", "")
    if relative_to:
        root = relative_to.rstrip("/")
        path = F.concat(F.lit("/"), F.regexp_replace(
            path, "^" + root.replace("\\", "\\\\").replace(".", "\\.") + "/", ""))
    return raw.select(path.alias("file_path"), F.col("value").alias("body"))


class BatchLoader:
    """``foreachBatch`` function applying the load rules to each micro-batch.

    ``staged_keys`` are read once, when ``out_dir`` is first used.
    """

    def __init__(self, out_dir: str, routes: DataFrame, staged_keys: DataFrame,
                 processed_paths: DataFrame | None = None, load_ts=None, fold_every: int = FOLD_EVERY):
        self.out = out_dir.rstrip("/")
        self.store, self.fold_every = StagingStore(routes.sparkSession, self.out), fold_every
        self.store.begin(staged_keys)
        self.routes = routes
        self.processed = (processed_paths.select("file_path").dropDuplicates()
                          if processed_paths is not None else None)
        self.load_ts = load_ts

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        folded = self.store.folded_batch()
        if batch_id <= folded:  # replayed, but its rows are in the base already
            return
        if batch_id - folded > self.fold_every:
            self.store.fold(before=batch_id)
        if self.processed is not None:
            files = files.join(self.processed, "file_path", "left_anti")
        added, set_aside = I.plan_ingest(files, self.routes, self.store.known_keys)
        load = F.current_timestamp() if self.load_ts is None else F.lit(self.load_ts)
        (added.withColumn("load_timestamp", load.cast("timestamp"))
         .select(*[f.name for f in STAGED_SCHEMA.fields])
         .write.mode("overwrite").partitionBy("resource_type")
         .parquet(f"{self.out}/staged/batch_id={batch_id}"))
        set_aside.write.mode("overwrite").parquet(f"{self.out}/rejects/batch_id={batch_id}")
        malformed = set_aside.where(F.col("reason") == "malformed_json").select("file_path")
        (files.select("file_path").join(malformed, "file_path", "left_anti")
         .withColumn("processed_at", F.current_timestamp())
         .write.mode("overwrite").parquet(f"{self.out}/processed/batch_id={batch_id}"))


def start_ingest_stream(files: DataFrame, out_dir: str, checkpoint_dir: str, routes: DataFrame,
                        staged_keys: DataFrame, processed_paths: DataFrame | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Load a stream of (file_path, body) rows; ``available_now`` drains what has landed and stops."""
    writer = (files.writeStream
              .foreachBatch(BatchLoader(out_dir, routes, staged_keys, processed_paths))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="30 seconds")
    return writer.start()
