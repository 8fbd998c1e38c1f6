"""CLI entry point for the forecast pipeline: ``python -m aislecast --data DIR --output DIR``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from aislecast.errors import DataValidationError, IncoherentForecastError
from aislecast.functions.measures import Penalties
from aislecast.models.boosting import BoostedTrees
from aislecast.models.learner import SeasonalNaive
from aislecast.models.linear import LinearTweedie
from aislecast.plans.forecast_run import run_forecast
from aislecast.schema import ALL_LEVELS, HORIZON_DAYS, PLAN_LEVELS
from aislecast.session import build_session

logger = logging.getLogger(__package__)

LEARNERS = {"boosted": BoostedTrees, "linear": LinearTweedie, "naive": SeasonalNaive}


def parse_options(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line options, falling back to ``sys.argv`` if ``argv`` is ``None``."""
    parser = argparse.ArgumentParser(
        prog=__package__, description="Backtest a demand forecast and publish its plan."
    )
    parser.add_argument("--data", required=True, help="folder of the three CSV files")
    parser.add_argument(
        "--output", required=True, help="folder for the plan and its reports"
    )
    parser.add_argument(
        "--horizon", type=int, default=HORIZON_DAYS, help="days to hold out"
    )
    parser.add_argument(
        "--sample-fraction", type=float, help="share of the series to keep"
    )
    parser.add_argument("--learner", choices=LEARNERS, default="boosted")
    parser.add_argument("--levels", nargs="+", choices=ALL_LEVELS, default=PLAN_LEVELS)
    parser.add_argument(
        "--understock-penalty", type=float, default=Penalties.understock
    )
    parser.add_argument("--overstock-penalty", type=float, default=Penalties.overstock)
    parser.add_argument(
        "--master", help="where Spark runs; by default on all local cores"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the forecast and return the exit code: 1 if the input or the plan fails validation."""
    options = parse_options(argv)
    spark = build_session(
        options.master, dict(pair.split("=", 1) for pair in options.conf)
    )
    try:
        run = run_forecast(
            spark,
            options.data,
            options.output,
            options.horizon,
            options.sample_fraction,
            learner=LEARNERS[options.learner](),
            levels=["total", *options.levels],
            penalties=Penalties(options.understock_penalty, options.overstock_penalty),
            run_name=options.learner,
        )
    except (DataValidationError, IncoherentForecastError) as exc:
        logger.error("nothing was published: %s", exc)
        return 1
    for row in run.digest.select("mean_rmsse", "summary.*").collect():
        logger.info("published to %s: %s", options.output, row.asDict())
    return 0


if __name__ == "__main__":
    logging.basicConfig()
    logger.setLevel(logging.INFO)
    sys.exit(main())
