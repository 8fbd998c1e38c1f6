"""Shared streaming utilities: replaying the feed in micro-batches and applying them idempotently."""

import hashlib
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from aislecast.operators.feed import valid_reports
from aislecast.sources.stored_table import KeyedTable
from aislecast.storage import cached, exists, is_folder, list_names, get_size_bytes

_BYTES_PER_FILE = 128 * 1024 * 1024
_MISSING_WEEK = -1


def replay_feed(
    spark: SparkSession, path: str, landing_path: str, n_batches: int = 3
) -> DataFrame:
    """Read stored Parquet reports as a stream of about ``n_batches`` micro-batches, for a backfill.

    A folder is streamed in place, however few files it currently has. A single file cannot be a
    streaming source, so its new reports are appended to ``landing_path``, split into files in their
    stored order. Either way the source path is stable, so the stream can resume as the feed grows.
    """
    reports = spark.read.parquet(path)
    if exists(spark, landing_path) or not is_folder(spark, path):
        landing_files_per_batch = math.ceil(
            get_size_bytes(spark, path) / (n_batches * _BYTES_PER_FILE)
        )
        _land_new_reports(reports, landing_path, n_batches * landing_files_per_batch)
        path = landing_path
    files_per_batch = max(math.ceil(_count_parquet_files(spark, path) / n_batches), 1)
    reader = spark.readStream.schema(reports.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def compute_fingerprint(settings: object, *inputs: DataFrame) -> str:
    """Return a hash that changes whenever the settings or any input row changes."""
    checksums = [
        df.agg(F.sum(xxhash64("*").cast("decimal(38, 0)"))).first()[0] for df in inputs
    ]
    return hashlib.sha256(repr((settings, checksums)).encode()).hexdigest()[:16]


class ReportStream(ABC):
    """Base class for jobs that update tables under ``folder`` from a stream of store reports.

    Reports may arrive arbitrarily late, so a watermark could never evict rows from a state store.
    State is kept in stored tables instead. Batch ids serve as table versions, so a batch that
    Spark replays after a restart is not applied twice.
    """

    def __init__(self, spark: SparkSession, folder: str, calendar: DataFrame):
        self.spark = spark
        self.folder = folder
        self.calendar = calendar

    def prepare(self, reports: DataFrame) -> DataFrame:
        """Transform the stream before :meth:`apply`. By default, filter to valid reports."""
        return valid_reports(reports, self.calendar)

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last processed batch."""

    def start(self, reports: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the job, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = self.prepare(reports).writeStream.foreachBatch(self._apply_cached)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, reports: DataFrame) -> DataFrame:
        """Process all available reports, stop the query and return the result."""
        self.start(reports, availableNow=True).awaitTermination()
        return self.result()

    def weekly_table(
        self, name: str, columns_ddl: str, keys: Sequence[str]
    ) -> KeyedTable:
        """Return a job table with ``wm_yr_wk`` and ``columns_ddl``, partitioned by retail week."""
        week = coalesce("wm_yr_wk", lit(_MISSING_WEEK))
        schema = f"wm_yr_wk bigint, {columns_ddl}"
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, week, keys)

    def _apply_cached(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.apply(batch, batch_id)


def _land_new_reports(reports: DataFrame, landing_path: str, n_files: int) -> None:
    """Append reports whose ``report_id`` is new; rows that share an id are duplicates."""
    spark = reports.sparkSession
    new_reports = reports.select("*", "_metadata.file_path", "_metadata.row_index")
    if exists(spark, landing_path):
        existing_ids = (
            spark.read.schema(reports.schema)
            .parquet(landing_path)
            .select("report_id")
            .distinct()
        )
        new_reports = new_reports.join(existing_ids, "report_id", "left_anti")
        if new_reports.isEmpty():
            return
    repartitioned = new_reports.repartitionByRange(n_files, "file_path", "row_index")
    repartitioned.select(*reports.columns).write.parquet(landing_path, mode="append")


def _count_parquet_files(spark: SparkSession, path: str) -> int:
    return sum(name.endswith(".parquet") for name in list_names(spark, path))
