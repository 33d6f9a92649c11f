"""Streaming jobs that maintain the latest forecast and evaluate each forecast run as actual prices arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.operators.forecast_review import (
    actual_prices,
    latest_forecasts,
    usable_predictions,
    with_actuals,
)
from wattline.runtime import cached, run_concurrently
from wattline.schemas import FORECAST_KEY
from wattline.sources.tables import Table
from wattline.sources.warehouse import SEEN_FORECASTS, SEEN_PRICES
from wattline.streaming.runner import StreamConfig


def upsert_forecasts(
    runs: DataFrame, forecasts: Table, run: StreamConfig
) -> StreamingQuery:
    """Upsert the latest run's forecast for each interval. A late-arriving older run never overwrites a newer one."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(latest_forecasts(batch_df)) as latest_df:
            stored_df = forecasts.stored_near(latest_df).selectExpr(
                *FORECAST_KEY, "run_ts AS stored_run"
            )
            joined_df = latest_df.join(
                stored_df.hint("merge"), list(FORECAST_KEY), "left"
            )
            forecasts.upsert(
                joined_df.filter("stored_run IS NULL OR stored_run < run_ts")
            )

    return run.start(runs, process_batch)


def track_forecast_error(
    runs: DataFrame, prices: DataFrame, errors: Table, run: StreamConfig
) -> StreamingQuery:
    """Maintain mean absolute error per run and region. Forecasts and prices may arrive in any order, with any delay."""
    spark = runs.sparkSession
    seen_forecasts = Table(spark, run.memory("forecasts"), SEEN_FORECASTS)
    seen_prices = Table(spark, run.memory("prices"), SEEN_PRICES)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with (
            cached(
                batch_df.filter("run_ts IS NOT NULL")
                .select(SEEN_FORECASTS.schema.names)
                .distinct()
            ) as forecasts_df,
            cached(
                batch_df.filter("run_ts IS NULL").select(SEEN_PRICES.schema.names)
            ) as prices_df,
        ):
            new_forecasts_df = seen_forecasts.absent(forecasts_df)
            new_prices_df = seen_prices.absent(prices_df)
            # Errors are written first and tagged with the batch ID, so a replay only finishes updating the state tables.
            all_prices_df = new_prices_df.unionByName(
                seen_prices.stored_near(forecasts_df).select(prices_df.columns)
            )
            stored_forecasts_df = seen_forecasts.stored_near(prices_df).select(
                forecasts_df.columns
            )
            matched_df = with_actuals(new_forecasts_df, all_prices_df).unionByName(
                with_actuals(stored_forecasts_df, new_prices_df)
            )
            _accumulate_errors(matched_df, errors, batch_id)
            run_concurrently(
                spark,
                lambda: seen_forecasts.append(new_forecasts_df),
                lambda: seen_prices.append(new_prices_df),
            )

    return run.start(
        usable_predictions(runs).unionByName(
            actual_prices(prices), allowMissingColumns=True
        ),
        process_batch,
    )


def _accumulate_errors(matched_df: DataFrame, errors: Table, batch_id: str) -> None:
    keys = list(errors.layout.keys)
    row_errors_df = matched_df.selectExpr(
        *keys, "1L AS matched_rows", "abs(yhat - price) AS error_total", "ts AS last_ts"
    )
    with (
        cached(_aggregate_error_totals(row_errors_df, keys)) as batch_totals_df,
        cached(
            errors.stored_near(batch_totals_df).join(batch_totals_df, keys, "left_semi")
        ) as stored_df,
    ):
        if stored_df.filter(F.col("batch") == batch_id).isEmpty():
            totals_df = _aggregate_error_totals(
                batch_totals_df.union(stored_df.select(batch_totals_df.columns)), keys
            )
            errors.upsert(
                totals_df.withColumns(
                    {
                        "mae": F.expr("error_total / matched_rows"),
                        "batch": F.lit(batch_id),
                    }
                )
            )


def _aggregate_error_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("matched_rows").alias("matched_rows"),
        F.sum("error_total").alias("error_total"),
        F.max("last_ts").alias("last_ts"),
    )
