"""Continuous ingestion of monthly CSV files as they land in a folder.

A file stream with a declared schema picks up new files; its checkpoint records the files
already committed, so a restart skips them.  Every micro-batch applies the range-load rule
to the files it holds: rows of accepted files whose hash the master lacks and that no
earlier-named file of the batch holds.  A batch writes only its own partition of the master
(``load_batch`` = batch id) by partition overwrite and compares against the other batches'
partitions, so a replayed batch rewrites the same rows instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.expressions import base_file_name
from faregrid.operators.writes import insert_only
from faregrid.plans.csv_loads import backfill_rows, file_summaries, on_days
from faregrid.schemas import MASTER_DESCRIPTIONS
from faregrid.session import cut_lineage
from faregrid.sources.csv import file_validation, master_columns, parse_lines, spread_lines
from faregrid.sources.store import TableStore, with_comments

MASTER_PARTITIONS = ["load_batch", "pickup_date"]


def _write_batch(store: TableStore, name: str, rows: DataFrame, batch_id: int) -> None:
    rows = rows.withColumn("load_batch", F.lit(batch_id).cast("bigint"))
    if not store.exists(name):
        store.replace(rows, name, partition_by=MASTER_PARTITIONS)
    else:
        store.overwrite_partitions(rows, name)


def process_batch(store: TableStore, master: str, rejected: str, lines: DataFrame,
                  batch_id: int, service: str) -> None:
    """Merges one micro-batch of landed lines into the master."""
    parsed = cut_lineage(parse_lines(spread_lines(lines), service))
    days = {day for file in file_summaries(parsed, service).collect() for day in file["match_days"]}
    verdicts = file_validation(parsed).where(~F.col("accepted")).select(
        "source_file", F.concat(F.col("bad_lines").cast("string"),
                                F.lit(" line(s) hold a value that does not convert"))
        .alias("reason"), F.lit(batch_id).cast("bigint").alias("load_batch"))
    candidates = backfill_rows(parsed, service)
    if store.exists(master):
        others = on_days(days)(store.read(master)).where(F.col("load_batch") != batch_id)
        candidates = insert_only(others, candidates, ["unique_row_id"])
    _write_batch(store, master, with_comments(candidates, MASTER_DESCRIPTIONS), batch_id)
    if verdicts.limit(1).count():
        if not store.exists(rejected):
            store.replace(verdicts, rejected, partition_by=["load_batch"])
        else:
            store.overwrite_partitions(verdicts, rejected)


def ingest_new_files(spark: SparkSession, landing_dir: str, store: TableStore,
                     checkpoint_dir: str, service: str = "yellow",
                     master: str = "master", rejected: str = "rejected_files",
                     files_per_batch: int | None = None,
                     file_name: Column | None = None) -> None:
    """Processes every file that landed since the last run, then stops (available-now
    trigger); calling it again later picks up only newer files.

    ``file_name`` tells which monthly file a line belongs to, by default the one it is read from.
    """
    if file_name is None:
        file_name = base_file_name(F.col("_metadata.file_name"))
    reader = spark.readStream.format("text").schema("value string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.load(landing_dir).select(
        file_name.alias("source_file"),
        F.lit(None).cast("bigint").alias("line_number"), F.col("value").alias("line"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(store, master, rejected, batch, batch_id, service)

    query = (lines.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stored_master(store: TableStore, master: str, service: str) -> DataFrame:
    return store.read(master).select(*master_columns(service))
