"""Downsample the five-minute price history into half-hourly, daily and monthly bar tables for charting."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.bars import GRAINS, roll_up_bars, prices_to_bars
from wattline.runtime import reliable_checkpoint, run_concurrently
from wattline.schemas import PRICE_BARS
from wattline.sources.warehouse import Warehouse


def build_rollups(prices: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the ``<grain>_bars`` tables, scanning the prices only once."""
    bars, write_tasks = prices_to_bars(prices), []
    for grain in GRAINS:
        bars = reliable_checkpoint(roll_up_bars(bars, grain))
        write_tasks.append(partial(warehouse[f"{grain}_bars"].overwrite, bars))
    run_concurrently(warehouse.spark, *write_tasks)


def read_rollups(warehouse: Warehouse) -> DataFrame:
    """Return the union of all bar tables, with a ``grain`` column."""
    grain_dfs = (
        warehouse[f"{grain}_bars"].read().withColumn("grain", F.lit(grain))
        for grain in GRAINS
    )
    return reduce(DataFrame.union, grain_dfs).select("grain", *PRICE_BARS.names)
