"""End-to-end tests for pipeline runs and their output files."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from aislecast.__main__ import main
from aislecast.models.settings import BoostingSettings
from aislecast.queries import accuracy
from tests.support import copy_tables, run_sql, select, to_pandas

KEY_COLUMNS = ["item_store", "date"]
FAST_SETTINGS = BoostingSettings(n_rounds=4, learning_rate=0.5, max_leaves=4)


@pytest.fixture(scope="module")
def files(tables) -> str:
    return tables.export_dataset()


def _list_part_files(output_dir: Path, dataset: str, run_name: str) -> list[Path]:
    return sorted((output_dir / dataset / f"run={run_name}").glob("part-*"))


def _read_digest(output_dir: Path, run_name: str = "backtest") -> dict:
    (digest_file,) = _list_part_files(output_dir, "digest", run_name)
    return json.loads(digest_file.read_text())


def _read_accuracy(output_dir: Path, run_name: str = "backtest") -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, _list_part_files(output_dir, "accuracy", run_name)),
        ignore_index=True,
    )


def test_cli_rerun_overwrites_only_its_own_partitions(spark, files, tmp_path):
    other_run_dir = tmp_path / "digest" / "run=other"
    other_run_dir.mkdir(parents=True)
    args = ["--data", files, "--output", str(tmp_path), "--learner", "naive"]
    assert main(args) == 0
    n_series = len(_read_accuracy(tmp_path, "naive"))
    assert main([*args, "--horizon", "7", "--sample-fraction", "0.5"]) == 0
    assert len(_read_accuracy(tmp_path, "naive")) == n_series / 2
    assert len(_read_digest(tmp_path, "naive")["total_daily"]) == 7
    assert other_run_dir.exists()


def test_cli_fails_on_missing_input(spark, tmp_path):
    assert main(["--data", str(tmp_path), "--output", str(tmp_path)]) == 1
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("job", [accuracy.accuracy_export])
def test_run_removed_from_input_is_deleted_from_output(spark, awkward, tmp_path, job):
    output_dir = tmp_path / "out"
    job(spark, awkward, str(output_dir))
    remaining = run_sql("FROM base_forecasts WHERE run_name <> 'vendor'", awkward)
    df = job(
        spark,
        copy_tables(awkward, tmp_path / "in", base_forecasts=remaining),
        str(output_dir),
    )
    assert df.where("run_name = 'vendor'").isEmpty() and not list(
        output_dir.glob("*/run=vendor")
    )
    assert len(list(output_dir.glob("*/run=*"))) == len(remaining["run_name"].unique())
