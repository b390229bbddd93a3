"""Incrementally ingest flight CSV files from a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.operators.cleaning import parse_fields
from airledger.plans import bronze
from airledger.schemas import FLIGHTS
from airledger.sources.csv import CsvSource
from airledger.sources.lake import Lake, Table
from airledger.streaming.runner import start

_SOURCE_FILE_COLUMNS = {"file_name": "string", "file_path": "string"}
LANDED_FLIGHTS = Table(
    bronze.LAYER,
    "landed_flights",
    {**_SOURCE_FILE_COLUMNS, **FLIGHTS, "load_no": "bigint"},
    ("load_no",),
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_landing_folder(
    lake: Lake,
    landing_dir: str,
    every: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Append each new file under ``landing_dir`` to ``landed_flights``, exactly once.

    Files must appear atomically, for example by being renamed from a dot-prefixed name. The stream carries
    only file paths, at most ``files_per_batch`` per micro-batch. File contents are read in splits by the batch
    reader, which needs the headers first. A header missing a required column fails the query before its batch
    is written. Each micro-batch overwrites its own partition, so replays are idempotent.
    """

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        def write_partition(raw_df: DataFrame) -> DataFrame:
            parsed_df = parse_fields(raw_df, FLIGHTS).selectExpr(
                "*", "line_order.file_path", f"{batch_id:d} AS load_no"
            )
            lake.replace_partitions(LANDED_FLIGHTS, parsed_df, [(batch_id,)])
            return lake.read_partitions(LANDED_FLIGHTS, [(batch_id,)])

        if paths := [row.path for row in files_df.collect()]:
            source = CsvSource(lake.spark, "flights", paths)
            source.validate(allow_empty=True)
            source.load(write_partition)

    file_stream = (
        lake.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .load(landing_dir)
        .select("path")
    )
    return start(
        file_stream.writeStream.foreachBatch(process_batch), lake, LANDED_FLIGHTS, every
    )
