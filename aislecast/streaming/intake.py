"""Report validation and timeliness jobs. Duplicates count once, however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    to_date,
)

from aislecast.operators.feed import with_reason
from aislecast.storage import cached, exists
from aislecast.streaming.base import ReportStream

# A report is on time if it is submitted at most this many days after the sale date.
MAX_ON_TIME_DELAY_DAYS = 1

_QUARANTINE_SCHEMA = """
    report_id bigint, reason string, item_id string, store_id string, date date, units bigint,
    note string
"""


class ReportValidation(ReportStream):
    """Writes valid reports to the ``accepted`` folder and invalid reports to ``quarantine``.

    Both are plain Parquet tables partitioned by batch; a replayed batch overwrites its partition.
    """

    def __init__(self, spark: SparkSession, folder: str, calendar: DataFrame):
        super().__init__(spark, folder, calendar)
        self.seen = self.weekly_table(
            "seen", "report_id bigint, first_batch bigint", ["report_id"]
        )

    def prepare(self, reports: DataFrame) -> DataFrame:
        return with_reason(reports, self.calendar)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def keep_first_batch(report_ids: DataFrame) -> DataFrame:
            first_batch = F.min("first_batch").alias("first_batch")
            return report_ids.groupBy("wm_yr_wk", "report_id").agg(first_batch)

        incoming_ids = batch.select(
            "wm_yr_wk", "report_id", lit(batch_id).alias("first_batch")
        )
        self.seen.absorb(incoming_ids, keep_first_batch, batch_id)
        seen_ids = self.seen.read_matching(batch, ["report_id"])
        new_ids = seen_ids.filter(col("first_batch") == batch_id).select("report_id")
        with cached(batch.distinct().join(new_ids, "report_id")) as new_reports:
            outputs = {
                "accepted": new_reports.filter(col("reason").isNull()).drop("reason"),
                "quarantine": new_reports.filter(col("reason").isNotNull()),
            }
            for name, reports in outputs.items():
                reports.write.parquet(
                    f"{self.folder}/{name}/batch={batch_id}", mode="overwrite"
                )

    def result(self) -> DataFrame:
        existing_paths = [
            path for path in [f"{self.folder}/quarantine"] if exists(self.spark, path)
        ]
        return (
            self.spark.read.schema(_QUARANTINE_SCHEMA)
            .parquet(*existing_paths)
            .drop("batch")
        )


class ReportTimeliness(ReportStream):
    """Counts reports, distinct items and late reports per store and sale date."""

    def __init__(self, spark: SparkSession, folder: str, calendar: DataFrame):
        super().__init__(spark, folder, calendar)
        self.reports = self.weekly_table(
            "reports",
            "report_id bigint, store_id string, item_id string, date date, delay int",
            ["report_id"],
        )
        self.counts = self.weekly_table(
            "counts",
            """store_id string, date date, n_reports bigint, n_items bigint, late_reports bigint,
            max_delay_days int""",
            ["store_id", "date"],
        )

    def prepare(self, reports: DataFrame) -> DataFrame:
        return (
            with_reason(reports, self.calendar)
            .filter(col("store_id").isNotNull() & col("d").isNotNull())
            .withColumn("delay", datediff(to_date("reported_at"), "date"))
            .select(*self.reports.schema.names)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.reports.put(batch.distinct(), batch_id)
        counts = (
            self.reports.read_matching(batch, self.counts.keys)
            .groupBy("wm_yr_wk", "store_id", "date")
            .agg(
                count("*").alias("n_reports"),
                count_distinct("item_id").alias("n_items"),
                count_if(col("delay") > MAX_ON_TIME_DELAY_DAYS).alias("late_reports"),
                F.max("delay").alias("max_delay_days"),
            )
        )
        self.counts.put(counts, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().drop("wm_yr_wk")
