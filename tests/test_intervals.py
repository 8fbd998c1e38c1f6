"""Tests for overlapping Spark config overrides, as the two interval models train concurrently."""

import threading
from aislecast.storage import configured


def test_overlapping_config_overrides_restore_original_value(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_value = spark.conf.get(config_key)
    first_override = configured(spark, config_key, "7")
    first_override.__enter__()
    with configured(spark, config_key, "7"):
        first_override.__exit__(None, None, None)
    assert spark.conf.get(config_key) == original_value
