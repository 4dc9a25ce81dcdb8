"""Reading landed claim CSV files into landed-line rows.

A landed file has one header row and one claim per record; fields may be
quoted with '"', quotes inside are doubled, and quoted fields may hold commas
and line breaks.  Every field is read as text, exactly as written, so that
conversion and validation (``operators.uploads``) decide what is NULL or
invalid; files with the 46 input columns or the full 60-column layout are
accepted (columns beyond the 46 inputs are ignored).

Each file is parsed whole by one task (records may span lines), which also
keeps record order, so the record number within the file is well defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.schema import ADJUSTER_COLUMNS, AI_COLUMNS, CLAIM_INPUT_COLUMNS
from claimwright.sources.storage import stored


def read_claims_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed-line rows (file, record number, landing time, 46 text fields).

    ``path`` is a landing folder, read with its subfolders; ``upload_file`` is a
    file's path below it.  Columns are taken by each file's own header, so files
    may carry the 46 input columns or all 60, each in any order; a file that
    lacks an input column fails the read.  An empty unquoted field reads as
    NULL, which conversion treats like the other NULL tokens.  ``line_number``
    is the record's position in its file counting the header as line 1;
    ``landed_at`` is the file's modification time.
    """
    positions = [f"_{i}" for i in range(len(CLAIM_INPUT_COLUMNS + AI_COLUMNS + ADJUSTER_COLUMNS))]
    raw = (
        spark.read.schema(", ".join(f"{c} string" for c in positions))
        .option("header", "false")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )
    records = raw.select(
        F.array(*positions).alias("_fields"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.monotonically_increasing_id().alias("_order"),
    )
    # Stored, so that a record's number doesn't depend on how files are dealt to tasks the next time.
    records = stored(records, "landed-csv")
    # One task reads a file from start to end, so its records are numbered without gaps.
    heads = records.groupBy("_path").agg(F.min("_order").alias("_first"), F.min_by("_fields", "_order").alias("_header"))
    numbered = records.join(heads, "_path").withColumn(
        "line_number", (F.col("_order") - F.col("_first") + 1).cast("int")).where("line_number > 1")

    def field(name: str) -> Column:
        place = F.array_position("_header", name)
        absent = F.raise_error(F.concat(F.lit(f"no column {name} in landed file "), "_path")).cast("string")
        return F.when(place > 0, F.get("_fields", place.cast("int") - 1)).otherwise(absent).alias(name)

    # File paths are URL-encoded, but for a plus sign that stands for itself.
    decoded = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    root = spark._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath().rstrip("/") + "/"
    return numbered.select(
        F.substring_index(decoded, root, -1).alias("upload_file"), "line_number",
        F.col("_modified").cast("timestamp_ntz").alias("landed_at"), *[field(c) for c in CLAIM_INPUT_COLUMNS],
    )


def write_claims_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write claims as landed CSV text: one header, '"' quoting, NULL as empty.

    ``submitted_docs`` is written as JSON text.  ``columns`` defaults to the 46
    input columns; pass the 60-column layout to export a scored table.
    """
    columns = columns or CLAIM_INPUT_COLUMNS
    types = dict(df.dtypes)

    def as_text(c: str):
        if c == "submitted_docs":
            return F.to_json(F.col(c))
        if types[c] == "double":
            # Plain decimal notation: a double's own text may use an exponent.
            return F.col(c).cast("decimal(38,10)").cast("string")
        return F.col(c).cast("string")

    text = df.select(*[as_text(c).alias(c) for c in columns])
    # The writer trims field edges by default; landed text must stay as is.
    (
        text.write.option("header", "true").option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .mode("errorifexists").csv(path)
    )
