"""Access a retail chain's Parquet tables by name from a single folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aislecast.operators.features import build_features
from aislecast.operators.history import History
from aislecast.sources.csv_files import has_line_breaks
from aislecast.sources.dataset import write_dataset
from aislecast.storage import new_work_folder


@dataclass(frozen=True)
class RetailTables:
    """Lazily loads each table from ``<folder>/<table>.parquet``, a file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def export_dataset(self) -> str:
        """Export sales, calendar and prices as a run's CSV files and return their new folder."""
        folder = new_work_folder(self.spark, "dataset")
        write_dataset(self.sales, self.calendar, self.prices, folder)
        return folder

    @cached_property
    def multi_line(self) -> bool:
        """Whether the exported files contain multiline fields."""
        return has_line_breaks(self.sales, self.calendar, self.prices)

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per day, with its label, retail week, event and SNAP benefit flags."""
        return self._read("calendar")

    @cached_property
    def sales(self) -> DataFrame:
        """Accepted sales in wide format: one row per series and one ``d_N`` column per day."""
        return self._read("sales_wide")

    @cached_property
    def history(self) -> History:
        """Accepted sales as a ``History`` with calendar dates."""
        return History.from_wide(self.sales, self.calendar)

    @cached_property
    def prices(self) -> DataFrame:
        """Shelf prices per store, item and week. Keys may be duplicated or missing."""
        return self._read("sell_prices")

    @cached_property
    def features(self) -> DataFrame:
        """Model features built from the sales history, calendar and prices."""
        return build_features(self.history, self.calendar, self.prices)

    @cached_property
    def feed(self) -> DataFrame:
        """Raw daily store reports, including duplicates, corrections and invalid records."""
        return self._read("sales_feed")

    @cached_property
    def forecasts(self) -> DataFrame:
        """Externally supplied forecasts per run, series and day."""
        return self._read("base_forecasts")

    @cached_property
    def plans(self) -> DataFrame:
        """Team plans, with independent values per hierarchy level, member and day."""
        return self._read("level_plans")

    @cached_property
    def delivery_lines(self) -> DataFrame:
        """Unvalidated CSV files from franchise stores, one row per line of text."""
        return self._read("delivery_lines")
