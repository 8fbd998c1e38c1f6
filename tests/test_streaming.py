"""Streams reach the same result whatever the order of arrival, and after a failure."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aislecast.errors import NotTrainedError
from aislecast.models.boosting import BoostedModel, BoostedTrees
from aislecast.queries import streams, streams_sql
from aislecast.sources.stored_table import StoredTable
from aislecast.sources.tables import RetailTables
from aislecast.streaming.base import replay_feed
from aislecast.streaming.daily import CurrentSales, ErrorCosts, LevelTotals
from aislecast.streaming.intake import ReportTimeliness, ReportValidation
from aislecast.streaming.series import BiasAlerts, NextDayFeatures, NextDayForecasts
from tests.support import (
    assert_same_rows,
    copy_tables,
    day,
    make_calendar,
    make_frame,
    run_sql,
    select,
    to_pandas,
)

# Each job with the further tables that it takes, and the SQL of its final result.
JOBS = {
    CurrentSales: ((), streams_sql.CURRENT_SALES),
    LevelTotals: ((), streams_sql.REPORTED_TOTALS),
    ReportTimeliness: ((), streams_sql.REPORT_DELAYS),
    NextDayFeatures: ((), streams_sql.NEXT_DAY_FEATURES),
    ErrorCosts: (("forecasts", "prices"), streams_sql.REPORTED_ERROR_COSTS),
    BiasAlerts: (("forecasts",), streams_sql.BIAS_SIGNALS),
}


@pytest.fixture(scope="module")
def scrambled_feed(awkward, tmp_path_factory) -> str:
    """The awkward feed as three files in random order, so copies and corrections lie apart."""
    folder = tmp_path_factory.mktemp("feed")
    reports = pq.read_table(f"{awkward}/sales_feed.parquet")
    for number, rows in enumerate(np.array_split(np.arange(len(reports)), 3)):
        pq.write_table(reports.take(rows), folder / f"{number}.parquet")
    return str(folder)


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_a_failure_in_the_middle_of_a_batch_loses_and_doubles_nothing(
    spark, awkward, scrambled_feed, tmp_path, monkeypatch, kind
):
    tables, (inputs, sql) = RetailTables(spark, awkward), JOBS[kind]
    write = StoredTable.replace

    def write_then_fail(table, rows, version=None):
        write(table, rows, version)
        if version == 1:
            raise OSError("the application went down")

    def run():
        job = kind(
            spark, str(tmp_path), tables.calendar, *[getattr(tables, n) for n in inputs]
        )
        return job.catch_up(replay_feed(spark, scrambled_feed, f"{tmp_path}/landing"))

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went down"
    ):
        patch.setattr(StoredTable, "replace", write_then_fail)
        run()
    assert_same_rows(run(), run_sql(sql, awkward))


def test_every_report_is_accepted_or_quarantined_once(
    spark, awkward, scrambled_feed, tmp_path
):
    class FailingOnce(ReportValidation):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                raise OSError("the application went down")

    calendar = RetailTables(spark, awkward).calendar
    reports = replay_feed(spark, scrambled_feed, f"{tmp_path}/landing")
    with pytest.raises(StreamingQueryException, match="went down"):
        FailingOnce(spark, str(tmp_path), calendar).catch_up(reports)
    quarantine = ReportValidation(spark, str(tmp_path), calendar).catch_up(reports)
    assert_same_rows(quarantine, run_sql(streams_sql.QUARANTINED_REPORTS, awkward))
    accepted = to_pandas(spark.read.parquet(f"{tmp_path}/accepted"))
    assert sorted(accepted.report_id) == sorted(select("FROM valid", awkward).report_id)


def test_a_single_file_is_replayed_in_several_batches(spark, small, tmp_path):
    streams.stream_sales_upsert(spark, small, str(tmp_path))
    assert len(list(Path(tmp_path, "sales").glob("version=*"))) == 3


def test_streamed_forecasts_are_those_of_the_saved_model(
    spark, small, tmp_path, monkeypatch
):
    streamed = streams.stream_scoring(spark, small, str(tmp_path))
    features = spark.createDataFrame(
        run_sql(streams_sql.NEXT_DAY_FEATURES, small)
    ).dropna()
    expected = BoostedModel.load(spark, f"{tmp_path}/model").transform(features)
    assert_same_rows(streamed, expected.select(*streamed.columns))
    ranks = to_pandas(streamed)[["roll_mean_28", "forecast"]].rank()
    assert ranks.roll_mean_28.corr(ranks.forecast) > 0.8

    monkeypatch.delattr(BoostedTrees, "_fit")
    assert_same_rows(streams.stream_scoring(spark, small, str(tmp_path)), streamed)


def test_scoring_is_refused_without_a_saved_model(spark, tables, tmp_path):
    with pytest.raises(NotTrainedError):
        NextDayForecasts(spark, str(tmp_path), tables.calendar, f"{tmp_path}/model")


@pytest.mark.parametrize(
    "is_folder", [True, False], ids=["more files", "a longer file"]
)
def test_reports_that_arrive_during_a_stop_are_not_lost(
    spark, awkward, tmp_path, is_folder
):
    reports = pq.read_table(f"{awkward}/sales_feed.parquet")
    feed = tmp_path / "feed.parquet"
    if is_folder:
        feed.mkdir()
    for number, rows in enumerate(np.array_split(np.arange(len(reports)), 3)):
        if is_folder:
            pq.write_table(reports.take(rows), feed / f"{number}.parquet")
        else:
            pq.write_table(reports[: rows[-1] + 1], feed)
        job = CurrentSales(
            spark, f"{tmp_path}/job", RetailTables(spark, awkward).calendar
        )
        result = job.catch_up(
            replay_feed(spark, str(feed), f"{tmp_path}/job/landing", 2)
        )
    assert_same_rows(result, run_sql(streams_sql.CURRENT_SALES, awkward))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_error_cost, streams_sql.REPORTED_ERROR_COSTS),
        (streams.stream_bias_alerts, streams_sql.BIAS_SIGNALS),
    ],
    ids=["costs", "alerts"],
)
def test_changed_forecasts_give_the_result_of_a_fresh_start(
    spark, small, tmp_path, job, sql
):
    withdrawn = "SELECT * REPLACE ('old' AS run_name) FROM base_forecasts WHERE run_name = 'legacy'"
    earlier = copy_tables(
        small, tmp_path / "in", base_forecasts=run_sql(withdrawn, small)
    )
    job(spark, earlier, f"{tmp_path}/job")
    assert_same_rows(job(spark, small, f"{tmp_path}/job"), run_sql(sql, small))


def test_reports_of_days_without_forecasts_are_kept_but_not_costed(
    spark, tmp_path, monkeypatch
):
    forecasts = make_frame(
        spark,
        [("run", "A__S", day(2), 0, 3.0)],
        "run_name string, item_store string, date date, wm_yr_wk long, forecast double",
    )
    ids = "store_id string, item_id string"
    prices = make_frame(
        spark, [("S", "A", 0, 2.0)], f"{ids}, wm_yr_wk long, sell_price double"
    )
    reports = make_frame(
        spark,
        [("S", "A", day(n), n, n, "2024-02-01") for n in (1, 2, 3)],
        f"{ids}, date date, units long, report_id long, reported_at string",
    )
    job = ErrorCosts(spark, str(tmp_path), make_calendar(spark, 3), forecasts, prices)
    costed = []
    look_up = job.forecasts.read_matching

    def noting(sold, columns):
        costed.extend(row.date for row in sold.collect())
        return look_up(sold, columns)

    monkeypatch.setattr(job.forecasts, "read_matching", noting)
    job.apply(job.prepare(reports), 0)
    assert costed == [day(2)] and job.winners.read().count() == 3
    assert [(row.date, row.actual_units) for row in job.result().collect()] == [
        (day(2), 2)
    ]


@pytest.mark.parametrize(
    "kind", [CurrentSales, NextDayFeatures], ids=lambda kind: kind.__name__
)
def test_a_small_batch_writes_only_the_rows_that_it_changes(
    spark, medium, tmp_path, kind
):
    reports = pq.read_table(f"{medium}/sales_feed.parquet")
    feed = tmp_path / "feed"
    feed.mkdir()
    job = kind(spark, f"{tmp_path}/job", RetailTables(spark, medium).calendar)
    for number, arrived in enumerate([reports[:-50], reports[-50:]]):
        pq.write_table(arrived, feed / f"{number}.parquet")
        result = job.catch_up(replay_feed(spark, str(feed), f"{tmp_path}/landing"))
    written = tmp_path.glob("**/version=1/*/*.parquet")
    assert 0 < sum(pq.read_metadata(path).num_rows for path in written) <= 2 * 50
    assert_same_rows(result, run_sql(JOBS[kind][1], medium))


def test_a_resumed_job_keeps_its_number_of_buckets(
    spark, awkward, scrambled_feed, tmp_path
):
    arguments = spark, str(tmp_path), RetailTables(spark, awkward).calendar
    job = NextDayFeatures(*arguments, n_buckets=3)
    job.catch_up(replay_feed(spark, scrambled_feed, f"{tmp_path}/landing", 1))
    assert sorted(NextDayFeatures(*arguments).summaries.partitions()) == [0, 1, 2]
