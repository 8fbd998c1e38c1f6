"""Daily rows flow straight into training, with no window or cache over all of them on the way."""

import re

import pytest

from aislecast.models import boosting
from aislecast.queries import models, streams
from tests.support import get_physical_plan

JOBS = [
    models.quantile_forecast,
    models.resumable_training,
    models.price_scenario_forecast,
    models.launch_forecast,
    models.reconcile_min_trace_learned,
    streams.stream_scoring,
]


class TrainingReached(Exception):
    """Ends a job with the plan of its training rows."""


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_training_rows_are_neither_windowed_nor_cached(spark, small, job, monkeypatch):
    def stop(rows, *_):
        raise TrainingReached(get_physical_plan(rows))

    monkeypatch.setattr(boosting, "boost", stop)
    with pytest.raises(TrainingReached) as reached:
        job(spark, small)
    assert not re.findall("Window|InMemoryRelation", str(reached.value))
