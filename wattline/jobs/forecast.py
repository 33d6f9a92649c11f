"""Backtest each region's seasonal model, refit it on all history, and upsert the next week into the forecast table."""

import logging
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.market import SLOTS_PER_DAY
from wattline.operators.backtests import (
    fit_holdout_models,
    get_holdout_models,
    compute_holdout_scores,
)
from wattline.operators.forecasting import forecast_table_rows
from wattline.operators.seasonal_fit import warn_if_unconverged
from wattline.operators.series import compute_extents, to_price_series
from wattline.runtime import reliable_checkpoint, run_concurrently
from wattline.schemas import conform_to_schema, create_empty_df
from wattline.sources.tables import Table

log = logging.getLogger(__name__)

FORECAST_DAYS = 7

_ALL_HISTORY = 0


def forecast_and_store(
    prices: DataFrame,
    forecast_table: Table,
    backtest_table: Table,
    regions: Collection[str] | None = None,
    run_ts: datetime | None = None,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast ``regions`` (default: all) and return this run's backtest rows, with each region's holdout error.

    A region with too little history to backtest is still forecast if it has at least two prices. If there are no
    prices, log a warning and write nothing. A forecast that overflows its column fails the job before either table
    is modified.
    """
    spark, run_ts = prices.sparkSession, run_ts or datetime.now(UTC)
    series = to_price_series(prices, regions)
    extents = reliable_checkpoint(compute_extents(series))
    if extents.isEmpty():
        log.warning("There are no prices to forecast from, so nothing was written")
        return create_empty_df(spark, backtest_table.layout.schema)

    models = reliable_checkpoint(
        fit_holdout_models(series, extents, also=(_ALL_HISTORY,))
    )

    def score_holdouts() -> DataFrame:
        scores = compute_holdout_scores(
            series, extents, get_holdout_models(models, extents)
        )
        return reliable_checkpoint(scores.withColumn("run_ts", F.lit(run_ts)))

    def upsert_forecast() -> None:
        final_models = models.filter(f"fold = {_ALL_HISTORY} AND n > 1")
        forecast_table.upsert(
            forecast_table_rows(final_models, run_ts, steps=days * SLOTS_PER_DAY)
        )

    scores, *_ = run_concurrently(
        spark, score_holdouts, upsert_forecast, lambda: warn_if_unconverged(models)
    )
    backtest_table.upsert(scores)
    log.info(
        "Stored the forecast of %s; each region's holdout error is in %s",
        run_ts,
        backtest_table.root.uri,
    )
    return conform_to_schema(scores, backtest_table.layout.schema)
