"""Helpers for the tests: the data folder, DuckDB over its tables, and comparing results."""

import contextlib
import datetime
import io
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislecast.operators.history import History
from aislecast.queries.shared_sql import with_shared_ctes
from aislecast.schema import HIERARCHY_IDS
from aislecast.session import build_session
from aislecast.storage import get_shared_folder

TABLES = (
    "calendar",
    "sales_wide",
    "sell_prices",
    "sales_feed",
    "base_forecasts",
    "level_plans",
    "delivery_lines",
)

# The tests run thousands of tiny jobs, which end before the optimising compiler could pay off.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def start_session() -> SparkSession:
    """The local session that all tests share."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_folder(scale: str) -> str:
    """The tables of one scale."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def copy_tables(source: str, folder: Path, **replaced: pa.Table) -> str:
    """Write the tables of ``source`` to ``folder``, with other rows for those that are named."""
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        rows = (
            replaced[table]
            if table in replaced
            else pq.read_table(f"{source}/{table}.parquet")
        )
        pq.write_table(rows, folder / f"{table}.parquet")
    return str(folder)


@contextlib.contextmanager
def started_jobs(
    spark: SparkSession, jobs: Iterable[Callable], folder: str
) -> Iterator[dict[Callable, Future]]:
    """The jobs' rows as futures. Small jobs mostly wait, so several run at once, each in a session
    of its own. Streams take turns."""

    def rows_of(job: Callable) -> pa.Table:
        return job(spark.newSession(), folder).toArrow()

    get_shared_folder(spark)
    with ThreadPoolExecutor(3) as batches, ThreadPoolExecutor(1) as streams:
        yield {
            job: (streams if job.__name__.startswith("stream_") else batches).submit(
                rows_of, job
            )
            for job in jobs
        }


def get_selected_param_values(
    request: pytest.FixtureRequest, test: Callable, name: str
) -> list:
    """The values of a test's parameter for which it is going to run."""
    items = [item for item in request.session.items if item.function is test]
    return list(dict.fromkeys(item.callspec.params[name] for item in items))


def day(number: int) -> datetime.date:
    """The date of ``d_<number>`` in the histories that tests build. Day 1 is a Monday."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=number - 1)


def make_calendar(spark: SparkSession, n_days: int) -> DataFrame:
    """A calendar without events, in which every third day is a benefit day in CA."""
    rows = [
        (day(n), f"d_{n}", (n - 1) // 7, int(n % 3 == 0), 0, 0)
        for n in range(1, n_days + 1)
    ]
    schema = "date date, d string, wm_yr_wk long, snap_ca int, snap_tx int, snap_wi int"
    return make_frame(spark, rows, schema)


def make_history(
    spark: SparkSession, units_by_item: Mapping[str, Sequence[int]]
) -> History:
    """A history of the given items, all in one department of store ``S``."""
    n_days = len(next(iter(units_by_item.values())))
    rows = [
        (item, "D", "C", "S", "CA", *units) for item, units in units_by_item.items()
    ]
    columns = [f"{name} string" for name in HIERARCHY_IDS]
    columns += [f"d_{n} long" for n in range(1, n_days + 1)]
    sales = make_frame(spark, rows, ", ".join(columns))
    return History.from_wide(sales, make_calendar(spark, n_days))


def make_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small DataFrame that needs no Python worker to be read."""
    layout = to_arrow_schema(StructType.fromDDL(schema))
    named = [dict(zip(layout.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(named, layout), schema)


def run_sql(sql: str, folder: str, tables: Sequence[str] = TABLES) -> pa.Table:
    """The result of DuckDB SQL over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def select(query: str, folder: str) -> pd.DataFrame:
    """The result of a query over the tables and the shared table expressions, as a pandas frame."""
    return run_sql(with_shared_ctes(query), folder).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Same names, types and rows in any order; doubles may differ by rounding error."""
    tables = [
        rows if isinstance(rows, pa.Table) else rows.toArrow()
        for rows in (actual, expected)
    ]
    assert _get_column_types(tables[0]) == _get_column_types(tables[1])
    assert tables[0].num_rows == tables[1].num_rows
    exact = [
        f.name
        for f in tables[0].schema
        if f.type != pa.float64() and f.type.num_fields == 0
    ]
    doubles = [field.name for field in tables[0].schema if field.type == pa.float64()]
    order = [(name, "ascending") for name in exact + doubles]
    left, right = (table.sort_by(order) for table in tables)
    for name in left.column_names:
        if name in doubles:
            assert (
                left[name].is_null().equals(right[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left[name].drop_null(),
                right[name].drop_null(),
                rtol=1e-9,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert left[name].to_pylist() == right[name].to_pylist(), f"{name} differs"


def assert_near_quantile(
    estimate: float, values: Sequence[float], share: float
) -> None:
    """The estimate lies within one percent, and one more rank, of the exact quantile."""
    ordered = np.sort(values)
    ranks = np.ceil(np.array([share - 0.01, share + 0.01]) * len(ordered)) + [-2, 0]
    low, high = ordered.take(ranks.astype(int), mode="clip")
    assert low - 1e-9 <= estimate <= high + 1e-9


def predict_from_exported_model(
    trees: Sequence[Row], features: pd.DataFrame
) -> np.ndarray:
    """Forecasts worked out from the rows of an exported model alone."""
    score = np.zeros(len(features))
    for tree in trees:
        reached = {"": np.ones(len(features), bool)}
        for node in tree.nodes:
            here = reached.pop(node.path)
            if node.feature is None:
                score[here] += node.leaf_value
            else:
                values = features[node.feature].to_numpy(float)
                left = np.where(
                    np.isnan(values), node.null_left, values <= node.threshold
                )
                reached |= {node.path + "L": here & left, node.path + "R": here & ~left}
    return trees[0].start_forecast * np.exp(score)


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan, as ``explain`` prints it."""
    with contextlib.redirect_stdout(io.StringIO()) as printed:
        rows.explain()
    return printed.getvalue()


def to_pandas(rows: DataFrame, order: Sequence[str] = ()) -> pd.DataFrame:
    """A small result as a pandas frame, sorted by ``order``."""
    frame = rows.toArrow().to_pandas()
    return frame.sort_values(list(order), ignore_index=True) if order else frame


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list<{field.type.value_type}>"
                if field.type.num_fields
                else str(field.type)
            ),
        )
        for field in table.schema
    ]
