"""Shared pieces of the Structured Streaming jobs.

Sources are Parquet folders read with a declared schema.  Sinks are either
Spark's file sink, which commits each micro-batch atomically through its
metadata log, or a ``foreachBatch`` writer that puts each micro-batch in its
own committed directory.  Jobs run with ``trigger(availableNow=True)`` by
default: they process what has landed and stop, and a later run resumes from
the checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwright.sources import storage

def read_stream(spark: SparkSession, path: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def distinct_lines(landed: DataFrame) -> DataFrame:
    """What a stream wrote for landed lines, each line once.

    A file can land again at any time, and its lines are then verbatim copies.
    The streams write them again, and they are dropped here, where the lines
    are read.  So no state has to remember every line that ever landed.
    """
    return landed.dropDuplicates(["upload_file", "line_number"])


def run_to_file_sink(df: DataFrame, out_dir: str, checkpoint: str, name: str | None = None,
                     available_now: bool = True):
    """Append a stream to a Parquet file sink and, with availableNow, wait for it."""
    writer = df.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.outputMode("append").start()
    if available_now:
        query.awaitTermination()
    return query


def run_to_directories(df: DataFrame, out_dir: str, checkpoint: str, mode: str = "append", outputs: dict | None = None,
                       available_now: bool = True):
    """Write each micro-batch of a stream to a committed folder and, with availableNow, wait for it."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(batch_directory_writer(out_dir, outputs))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def batch_directory_writer(out_dir: str, outputs: dict | None = None):
    """A ``foreachBatch`` function writing each micro-batch to its own committed folder.

    ``outputs`` maps an output name to a function of the micro-batch; by
    default the micro-batch itself is written as ``data``.  The micro-batch is
    cached while its outputs are written, so it is computed once.  A
    micro-batch re-run after a failure writes a second folder for the same
    batch id; :func:`read_batch_directories` keeps one per batch id.
    """
    outputs = outputs or {"data": lambda batch: batch}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{out_dir}/batch={batch_id:010d}-{uuid.uuid4().hex[:8]}"
        batch.persist()
        try:
            for name, make in outputs.items():
                storage.write_parquet(make(batch), f"{target}/{name}")
        finally:
            batch.unpersist()
        storage.commit(spark, target)

    return write


def read_batch_directories(spark: SparkSession, out_dir: str, schema: str, output: str = "data") -> DataFrame:
    """The committed output ``output`` of every micro-batch, one copy per batch id."""
    first: dict[str, str] = {}
    for d in storage.committed_children(spark, out_dir):
        batch_key = d.rsplit("/", 1)[-1].split("-", 1)[0]
        first.setdefault(batch_key, d)
    if not first:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[f"{d}/{output}" for d in first.values()])


def landing_day(col: str = "landed_at"):
    return F.to_date(F.col(col))
