"""Streaming jobs for price monitoring: rolling metrics, spike alerts, negative price spells and anomaly scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.market_time import market_day, shift_timestamp
from wattline.market import SLOT
from wattline.operators import spikes
from wattline.operators.anomalies import learn_model
from wattline.operators.feed import deduplicate_feed
from wattline.operators.joins import LookupTable, broadcast_if_small
from wattline.operators.quality import NEGATIVE_RUN_AGGREGATES, negative_spells
from wattline.operators.rolling import days_in_reach, with_rolling_metrics
from wattline.operators.runs import merge_spans
from wattline.runtime import cached
from wattline.sources.models import load_anomaly_model, save_anomaly_model
from wattline.sources.tables import Table
from wattline.sources.warehouse import SEEN_PRICES
from wattline.streaming.runner import StreamConfig


def maintain_rolling_metrics(
    prices: DataFrame, metrics: Table, run: StreamConfig
) -> StreamingQuery:
    """Maintain each row's rolling mean and volatility, recomputing the week following any late row.

    The output table also stores the prices, so it is the stream's only state. Rows already in the table are ignored,
    and a late row rewrites only the affected days in its region's bucket.
    """
    columns = ["region", "ts", "price"]

    def process_batch(batch_df: DataFrame, _: str) -> None:
        if metrics.is_empty():
            metrics.upsert(with_rolling_metrics(batch_df))
            return
        with cached(batch_df), cached(metrics.absent(batch_df)) as new_df:
            window_days_df = broadcast_if_small(days_in_reach(new_df))
            stored_df = metrics.read(
                metrics.partitions_of(window_days_df, F.col("market_day"))
            )
            window_rows_df = stored_df.withColumn("market_day", market_day("ts")).join(
                window_days_df, ["region", "market_day"]
            )
            combined_df = window_rows_df.select(*columns, "is_affected").unionByName(
                new_df.withColumn("is_affected", F.lit(True))
            )
            metrics.upsert(with_rolling_metrics(combined_df).filter("is_affected"))

    return run.start(prices.select(columns), process_batch)


def raise_spike_alerts(
    feed: DataFrame, history: DataFrame, alerts: Table, run: StreamConfig
) -> StreamingQuery:
    """Emit one alert for each interval whose first valid price is a spike relative to its region's ``history``."""
    baselines = spikes.compute_baselines(history)
    seen_prices = Table(feed.sparkSession, run.memory("judged"), SEEN_PRICES)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(deduplicate_feed(batch_df)) as deduplicated_df, cached(
            seen_prices.absent(deduplicated_df)
        ) as new_df:
            # Write alerts first: after a failure between the writes, rows are re-evaluated and existing alerts skipped.
            alerts.insert_absent(
                spikes.filter_spikes(
                    spikes.with_z_scores(new_df, baselines),
                    kind=spikes.WIDE_Z_SCORE_TYPE,
                )
            )
            seen_prices.append(new_df)

    return run.start(feed, process_batch)


def track_negative_spells(
    prices: DataFrame, spells: Table, run: StreamConfig
) -> StreamingQuery:
    """Maintain spells of consecutive negative prices. A late row may extend or merge spells, replacing the old rows."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if spells.is_empty():
            spells.append(
                negative_spells(batch_df).withColumn("batch", F.lit(batch_id))
            )
            return
        with cached(negative_spells(batch_df)) as new_df, cached(
            _read_overlapping_or_adjacent_spells(new_df, spells.read())
        ) as candidates_df:
            if candidates_df.filter(F.col("batch") == batch_id).isEmpty():
                merged_df = merge_spans(
                    new_df.union(candidates_df.select(new_df.columns)),
                    ["region"],
                    NEGATIVE_RUN_AGGREGATES,
                )
                spells.upsert(
                    merged_df.withColumn("batch", F.lit(batch_id)), remove=candidates_df
                )

    return run.start(
        prices.filter("price < 0").select("region", "ts", "price"), process_batch
    )


def score_anomalies(
    feed: DataFrame, history: DataFrame, scores: Table, run: StreamConfig
) -> StreamingQuery:
    """Score the first valid row of each interval with an isolation forest trained once on ``history``.

    The model is saved with the checkpoint, so a restart reuses it even if the history has changed. If the history has
    no usable training data, the stream fails on its first valid row rather than leaving it unscored.
    """
    spark = feed.sparkSession
    model_dir = run.memory("model")
    if (model := load_anomaly_model(spark, model_dir)) is None:
        model = learn_model(history)
        if model.is_learned:
            save_anomaly_model(spark, model, model_dir)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        deduplicated_df = deduplicate_feed(batch_df)
        if not model.is_learned and not deduplicated_df.isEmpty():
            raise ValueError(
                "The history has no row with both price and demand to learn from"
            )
        scores.insert_absent(model.flag(deduplicated_df))

    return run.start(feed, process_batch)


def _read_overlapping_or_adjacent_spells(
    new_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return stored spells within one slot of the time range of each region's new spells. The scan skips other times."""
    region_bounds = LookupTable(
        new_df.groupBy("region").agg(
            shift_timestamp(F.min("start_ts"), SLOT, -1).alias("earliest"),
            shift_timestamp(F.max("end_ts"), SLOT).alias("latest"),
        )
    )
    global_bounds = region_bounds.rows.selectExpr(
        "unix_micros(min(earliest))", "unix_micros(max(latest))"
    ).first()
    earliest, latest = (
        F.timestamp_micros(F.lit(bound or 0)) for bound in global_bounds
    )
    in_range_df = stored_df.filter(
        (F.col("end_ts") >= earliest) & (F.col("start_ts") <= latest)
    )
    return region_bounds.attach_to(in_range_df, salt_by="start_ts").filter(
        "end_ts >= earliest AND start_ts <= latest"
    )
