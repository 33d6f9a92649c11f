"""Out-of-sample backtests for the seasonal model and a naive baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.market_time import to_market_micros, to_micros, shift_timestamp
from wattline.market import SLOT, SLOTS_PER_WEEK, WEEK
from wattline.operators.forecasting import PREDICTIONS, outlook, predict
from wattline.operators.joins import LookupTable, prefilter_prices
from wattline.operators.seasonal_fit import fit_models, fold_cutoff
from wattline.operators.series import MIN_BACKTEST_ROWS, compute_extents
from wattline.runtime import reliable_checkpoint
from wattline.schemas import PRICE_KEY

HOLDOUT_FOLD = 1


def fit_holdout_models(
    series_df: DataFrame, extents_df: DataFrame, also: tuple[int, ...] = ()
) -> DataFrame:
    """Fit the holdout fold for each long enough series and, in the same pass, the ``also`` folds for every series."""
    extra_folds = F.lit(list(also)).cast("array<int>")
    folds = F.when(
        F.col("row_count") >= MIN_BACKTEST_ROWS,
        F.array_append(extra_folds, HOLDOUT_FOLD),
    ).otherwise(extra_folds)
    # A model fitted on one row produces no predictions, but still reports its training row count.
    return fit_models(series_df, extents_df, folds, min_rows=1)


def get_holdout_models(models_df: DataFrame, extents_df: DataFrame) -> LookupTable:
    """Return the ``outlook`` of each region's holdout model, with the count of ``holdout_rows`` it was not fitted on."""
    holdout_df = outlook(models_df.filter(F.col("fold") == HOLDOUT_FOLD)).join(
        extents_df.select("region", "row_count"), "region"
    )
    return LookupTable(
        holdout_df.selectExpr(
            "* EXCEPT (row_count, fold)", "row_count - n AS holdout_rows"
        )
    )


def predict_holdout(series_df: DataFrame, models: LookupTable) -> DataFrame:
    """Return the holdout rows with their predictions.

    The forecast horizon is one five-minute step per holdout row, and a row is included only if it falls exactly on a
    step. Gaps in the series therefore leave the end of the holdout unscored.
    """
    step_micros = to_micros(SLOT)
    joined_df = models.attach_to(series_df.withColumn("at", to_market_micros("ts")))
    is_predicted = f"n > 1 AND at - last_at BETWEEN 1 AND holdout_rows * {step_micros} AND (at - last_at) % {step_micros} = 0"
    return predict(joined_df.filter(is_predicted))


def compute_holdout_scores(
    series_df: DataFrame, extents_df: DataFrame, models: LookupTable
) -> DataFrame:
    """Return row counts and mean absolute error per region. Regions that are too short are marked ``skipped``."""
    errors_df = (
        predict_holdout(series_df, models)
        .groupBy("region")
        .agg(F.count("*").alias("matched"), _mean_absolute_error())
    )
    return (
        extents_df.select(
            "region",
            "row_count",
            (F.col("row_count") < MIN_BACKTEST_ROWS).alias("skipped"),
        )
        .join(models.rows.select("region", "n"), "region", "left")
        .join(errors_df, "region", "left")
        .selectExpr(
            "region",
            "skipped",
            "if(skipped, NULL, coalesce(n, 0)) AS train_rows",
            "if(skipped, NULL, row_count - coalesce(n, 0)) AS holdout_rows",
            "if(skipped, NULL, coalesce(matched, 0)) AS matched_rows",
            "mae",
        )
    )


def holdout_backtest(series_df: DataFrame) -> DataFrame:
    """Fit each region without its last week and measure the error on that week."""
    extents_df = reliable_checkpoint(compute_extents(series_df))
    return compute_holdout_scores(
        series_df,
        extents_df,
        get_holdout_models(fit_holdout_models(series_df, extents_df), extents_df),
    )


def holdout_detail(series_df: DataFrame) -> DataFrame:
    """Return the rows scored by ``holdout_backtest``: each price ``y`` with its prediction and prediction interval."""
    extents_df = reliable_checkpoint(compute_extents(series_df))
    predictions_df = predict_holdout(
        series_df,
        get_holdout_models(fit_holdout_models(series_df, extents_df), extents_df),
    )
    return predictions_df.select("region", "ts", "y", *PREDICTIONS)


def compute_forecast_skill(series_df: DataFrame) -> DataFrame:
    """Compare the model's holdout error with a weekly naive baseline, on the rows that both can predict.

    ``skill`` is the relative reduction in error from the baseline. It is negative when the model performs worse.
    """
    predictions_df = reliable_checkpoint(holdout_detail(series_df))
    baseline_df = series_df.select(
        "region", shift_timestamp("ts", WEEK).alias("ts"), F.col("y").alias("naive")
    )
    return (
        predictions_df.join(
            prefilter_prices(baseline_df, predictions_df).hint("merge"), list(PRICE_KEY)
        )
        .groupBy("region")
        .agg(
            F.count("*").alias("matched_rows"),
            _mean_absolute_error().alias("model_mae"),
            F.expr("avg(abs(y - naive)) AS naive_mae"),
        )
        .withColumn("skill", F.expr("1 - try_divide(model_mae, naive_mae)"))
    )


def rolling_origin_backtest(
    series_df: DataFrame, min_train_rows: int = SLOTS_PER_WEEK
) -> DataFrame:
    """Compute error and prediction interval coverage for each week of each series, training on all earlier data.

    Rows are not replicated across training folds. Each is scored once, by the fold whose test week contains it.
    """
    extents = LookupTable(compute_extents(series_df))
    folds = F.sequence(F.lit(1), F.greatest(_weeks_before_end("first_ts"), F.lit(1)))
    models = LookupTable(
        outlook(fit_models(series_df, extents.rows, folds, min_train_rows)),
        ["region", "fold"],
    )
    test_df = extents.attach_to(series_df).select(
        "region",
        (_weeks_before_end("ts") + 1).alias("fold"),
        to_market_micros("ts").alias("at"),
        "y",
    )
    errors_df = (
        predict(models.attach_to(test_df, salt_by="at"))
        .groupBy("region", "fold")
        .agg(
            F.count("*").alias("tested"),
            _mean_absolute_error(),
            F.expr("avg(int(y BETWEEN yhat_lower AND yhat_upper)) AS coverage"),
        )
    )
    return (
        extents.attach_to(models.rows, salt_by="fold")
        .join(errors_df, ["region", "fold"], "left")
        .withColumn("cutoff", fold_cutoff())
        .selectExpr(
            *models.keys,
            "cutoff",
            "n AS train_rows",
            "coalesce(tested, 0) AS test_rows",
            "mae",
            "coverage",
        )
    )


def weekly_naive_backtest(series_df: DataFrame) -> DataFrame:
    """Compute the holdout error of using the price exactly one week earlier as the forecast. Skips short series."""
    series_ends = LookupTable(
        compute_extents(series_df)
        .filter(F.col("row_count") >= MIN_BACKTEST_ROWS)
        .select("region", "last_ts")
    )
    return (
        series_ends.attach_to(series_df)
        .withColumn("age", _weeks_before_end("ts"))
        .filter("age < 2")
        .groupBy("region", F.pmod(F.unix_micros("ts"), to_micros(WEEK)))
        .agg(
            F.expr("max(y) FILTER (WHERE age = 0) AS y"),
            F.expr("max(y) FILTER (WHERE age = 1) AS yhat"),
        )
        .filter("y IS NOT NULL")
        .groupBy("region")
        .agg(
            F.count("*").alias("holdout_rows"),
            F.count("yhat").alias("matched_rows"),
            _mean_absolute_error(),
        )
    )


def _weeks_before_end(ts_col: str) -> Column:
    return F.expr(
        f"int((unix_micros(last_ts) - unix_micros({ts_col})) div {to_micros(WEEK)})"
    )


def _mean_absolute_error() -> Column:
    return F.expr("avg(abs(y - yhat)) AS mae")
