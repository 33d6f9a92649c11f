"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""


def to_wall_time(ts: str) -> str:
    """Build SQL that converts an instant to market wall-clock time."""
    return f"make_timestamp(epoch_us({ts}) + 36000000000)"


def to_instant(wall_time: str) -> str:
    """Build SQL that converts a market wall-clock time to an instant."""
    return f"make_timestamptz(epoch_us({wall_time}) - 36000000000)"


def exact_ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Build SQL that divides a decimal by a positive number in integer arithmetic, rounding half away from zero once."""
    num, den = (
        f"(({operand})::DECIMAL(30,5) * 100000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    unscaled = f"sign({num}) * ((2 * abs({num}) * {10**scale} + {den}) // nullif(2 * {den}, 0))"
    return f"(({unscaled})::DECIMAL(20,0) * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def exact_mean(value: str, precision: int, scale: int, suffix: str = "") -> str:
    """Build SQL for the rounded mean of a decimal. ``suffix`` may be a ``FILTER`` or ``OVER`` clause."""
    return exact_ratio(
        f"sum({value}) {suffix}", f"count({value}) {suffix}", precision, scale
    )


def _parse_number_sql(column: str, sql_type: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast(trim({column}) AS {sql_type}) END"


_FEED_TIMESTAMP_SQL = "try_strptime(interval_datetime, '%Y/%m/%d %H:%M:%S')"

TRAILING_WEEK_WINDOW = "(PARTITION BY region ORDER BY epoch_us(ts) RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW)"

LOCAL_PRICES_CTE = f"""
local_prices AS (
    SELECT *, wall::DATE AS market_day, strftime(wall, '%Y-%m') AS market_month, hour(wall) BETWEEN 7 AND 21 AS is_peak
    FROM (SELECT *, {to_wall_time("ts")} AS wall FROM spot_prices)
)"""

VALIDATED_FEED_CTE = rf"""
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(interval_datetime, '\d{{4}}/\d\d?/\d\d? \d\d?:\d\d?:\d\d?')
                THEN {to_instant(_FEED_TIMESTAMP_SQL)} END AS ts,
           regionid AS region,
           {_parse_number_sql("rrp", "DECIMAL(10,2)")} AS price,
           {_parse_number_sql("totaldemand", "DECIMAL(12,3)")} AS demand,
           {_parse_number_sql("availablegeneration", "DECIMAL(12,3)")} AS available_gen
    FROM price_feed WHERE intervention = '0'
), checked AS (
    SELECT *, CASE WHEN ts IS NULL THEN 'ts'
                   WHEN coalesce(length(region), 99) > 10 THEN 'region'
                   WHEN price IS NULL THEN 'price'
                   WHEN demand IS NULL THEN 'demand'
                   WHEN available_gen IS NULL AND length(availablegeneration) > 0 THEN 'available_gen' END AS violation
    FROM typed
), accepted AS (
    SELECT seq, ts, region, price, demand, available_gen FROM checked WHERE violation IS NULL
), first_rows AS (
    SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY ts, region ORDER BY seq) = 1
), new_rows AS (
    SELECT * FROM first_rows ANTI JOIN spot_prices USING (ts, region)
)"""

SPIKES_CTE = """
scored AS (
    SELECT region, ts, price,
           round((price - avg(price) OVER own) / nullif(stddev_samp(price) OVER own, 0), 2)::DECIMAL(10,2) AS z_score
    FROM spot_prices WINDOW own AS (PARTITION BY region)
), spikes AS (
    SELECT * FROM scored WHERE abs(z_score) > 3
)"""

LATEST_FORECASTS_CTE = f"""
latest_forecasts AS (
    SELECT {to_instant("ds")} AS ds, region,
           if(isfinite(yhat), yhat, NULL)::VARCHAR::DECIMAL(10,4) AS yhat,
           if(isfinite(yhat_lower), yhat_lower, NULL)::VARCHAR::DECIMAL(10,4) AS yhat_lower,
           if(isfinite(yhat_upper), yhat_upper, NULL)::VARCHAR::DECIMAL(10,4) AS yhat_upper,
           run_ts
    FROM forecast_runs QUALIFY row_number() OVER (PARTITION BY forecast_runs.ds, region ORDER BY run_ts DESC) = 1
)"""

MATCHED_RUNS_CTE = f"""
matched_runs AS (
    SELECT runs.region, run_ts, ts, abs(yhat - price::DOUBLE) AS error
    FROM (SELECT DISTINCT region, run_ts, ds, yhat FROM forecast_runs WHERE isfinite(yhat)) AS runs
    JOIN spot_prices ON spot_prices.region = runs.region AND ts = {to_instant("ds")} AND price IS NOT NULL
)"""
