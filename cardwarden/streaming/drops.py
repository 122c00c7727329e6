"""Landing dropped files with Structured Streaming, each file exactly once.

A landing job watches a folder for new files of one kind (transaction CSVs, terminal or
blacklist workbooks), parses them with the same readers as the batch path and appends
the rows to a landed table. Progress lives in the query's checkpoint: the file source
logs which files each micro-batch took, so a restarted job resumes with the files it
has not seen and never loads one twice. ``cleanSource=archive`` moves every file whose
batch has committed to the archive folder.

Each micro-batch is written by ``foreachBatch`` into its own ``batch_id=<n>`` folder
with an overwrite, so a batch that is replayed after a crash replaces its own output
instead of adding it twice. Readers of the landed table read the folder as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cardwarden.plans import storage
from cardwarden.operators.incremental import quarantined_transactions, valid_transactions
from cardwarden.schemas import FACT_TRANSACTION_SCHEMA, QUARANTINE_SCHEMA
from cardwarden.sources import files as csv_files
from cardwarden.sources import workbook

TRANSACTION_GLOB = "transactions_*.csv"
TERMINAL_GLOB = "terminals_*.xlsx"
BLACKLIST_GLOB = "passport_blacklist_*.xlsx"
# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])


@dataclass(frozen=True)
class LandingPaths:
    """Folders of one landing job. All must be on storage the whole cluster sees."""

    landing: str
    archive: str
    checkpoint: str
    landed: str
    quarantine: str | None = None


def _file_stream(spark: SparkSession, fmt: str, paths: LandingPaths, glob: str,
                 files_per_batch: int, schema: StructType | None = None,
                 options: dict | None = None):
    storage.mkdirs(spark, paths.landing)
    reader = (spark.readStream.format(fmt)
              .option("pathGlobFilter", glob)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("cleanSource", "archive")
              .option("sourceArchiveDir", paths.archive))
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(paths.landing)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _start(stream: DataFrame, paths: LandingPaths, sink, trigger: dict,
           name: str | None) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", paths.checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**trigger).start()


def start_transaction_landing(spark: SparkSession, paths: LandingPaths,
                              trigger: dict | None = None, files_per_batch: int = 1,
                              name: str | None = None) -> StreamingQuery:
    """Land transaction CSV files: valid rows (with ``file_name``) to ``paths.landed``,
    invalid lines with a reason to ``paths.quarantine``."""
    if paths.quarantine is None:
        raise ValueError("transaction landing needs a quarantine folder")
    lines = _file_stream(spark, "csv", paths, TRANSACTION_GLOB, files_per_batch,
                         csv_files.TRANSACTION_FILE_SCHEMA, csv_files.CSV_OPTIONS)
    tagged = csv_files.tag_lines(lines.withColumn("file_name", lines["_metadata.file_name"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write_batch(valid_transactions(batch, keep=("file_name",)), paths.landed, batch_id)
            _write_batch(quarantined_transactions(batch), paths.quarantine, batch_id)
        finally:
            batch.unpersist()

    return _start(tagged, paths, sink, trigger or {"availableNow": True}, name)


def start_workbook_landing(spark: SparkSession, paths: LandingPaths, schema: StructType,
                           glob: str, trigger: dict | None = None, files_per_batch: int = 1,
                           name: str | None = None) -> StreamingQuery:
    """Land workbooks: every data row of the first sheet, bound to ``schema``, plus
    ``file_name``."""
    files = _file_stream(spark, "binaryFile", paths, glob, files_per_batch,
                         BINARY_FILE_SCHEMA)
    rows = workbook.decode_workbooks(files, schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, paths.landed, batch_id)

    return _start(rows, paths, sink, trigger or {"availableNow": True}, name)


def start_terminal_landing(spark: SparkSession, paths: LandingPaths, **kw) -> StreamingQuery:
    return start_workbook_landing(spark, paths, workbook.TERMINAL_WORKBOOK_SCHEMA,
                                  TERMINAL_GLOB, **kw)


def start_blacklist_landing(spark: SparkSession, paths: LandingPaths, **kw) -> StreamingQuery:
    return start_workbook_landing(spark, paths, workbook.BLACKLIST_WORKBOOK_SCHEMA,
                                  BLACKLIST_GLOB, **kw)


def _landed_schema(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("file_name", StringType())])


LANDED_TRANSACTION_SCHEMA = _landed_schema(FACT_TRANSACTION_SCHEMA)
LANDED_TERMINAL_SCHEMA = _landed_schema(workbook.TERMINAL_WORKBOOK_SCHEMA)
LANDED_BLACKLIST_SCHEMA = _landed_schema(workbook.BLACKLIST_WORKBOOK_SCHEMA)


def read_landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The landed table: the union of every committed micro-batch folder."""
    return (spark.read.schema(schema).option("basePath", path)
            .parquet(f"{path}/batch_id=*").select([f.name for f in schema.fields]))


def read_landed_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_landed(spark, path, QUARANTINE_SCHEMA)
