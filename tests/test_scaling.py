"""Scalability tests: size-checked broadcasts, skewed key handling and shared scratch storage."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.events import recorded
from tests.support import (
    NO_BROADCAST_CONF,
    assert_tables_equal,
    physical_plan,
    collect_sorted_rows,
)
from wattline import runtime
from wattline.jobs.exports import export_series, read_series
from wattline.jobs.forecast import forecast_and_store
from wattline.operators import quality, spikes
from wattline.operators.joins import BROADCAST_SETTING, LookupTable
from wattline.operators.ordering import (
    exact_quantile,
    number_series,
    exact_global_quantile,
)
from wattline.operators.series import to_price_series
from wattline.plans import archive, forecast_review, forecasting
from wattline.plans import quality as quality_plans
from wattline.sources.storage import Folder, spooled


@pytest.fixture(params=[300, 20], ids=["long", "dense"])
def one_hot_region(request, spark, configure):
    """Skewed prices for a single region, five minutes or twenty seconds apart, with partition coalescing disabled."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    configure(NO_BROADCAST_CONF)
    return spark.range(150_000).selectExpr(
        f"timestamp_seconds(1780000000 + id * {request.param}) AS ts",
        "'HOT' AS region",
        "cast(id % 40 - 1 AS decimal(10,2)) AS price",
    )


@pytest.mark.parametrize(
    "operator", [number_series, spikes.with_z_scores, quality.negative_spells]
)
def test_skewed_region_is_spread_across_partitions(one_hot_region, operator):
    sizes = (
        operator(one_hot_region)
        .rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)])
        .collect()
    )
    assert max(sizes) < 0.15 * sum(sizes)


def test_export_splits_skewed_region_across_files(spark, one_hot_region, tmp_path):
    export_series(one_hot_region, str(tmp_path / "series"))
    sizes = [pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")]
    assert sum(sizes) == 150_000 and max(sizes) < 0.15 * sum(sizes)
    assert read_series(spark, str(tmp_path / "series"), "HOT").toArrow()[
        "row_no"
    ].to_pylist() == [*range(1, 150_001)]


@pytest.fixture
def many_regions(spark):
    columns = (
        "timestamp_seconds(1780000000 + id div 4000 * 300) ts",
        "string(id % 4000) region",
        "id % 40 price",
    )
    return spark.range(80_000).selectExpr(*columns)


def test_export_writes_unskewed_region_to_at_most_two_files(
    configure, many_regions, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    export_series(many_regions, str(tmp_path / "series"), buckets=2)
    regions_by_file = [
        sorted(set(pq.ParquetFile(path).read()["region"].to_pylist()))
        for path in tmp_path.rglob("*=0/*.parquet")
    ]
    regions = {region for names in regions_by_file for region in names}
    file_counts = Counter(
        region
        for names in regions_by_file
        for region in regions
        if names[0] <= region <= names[-1]
    )
    assert len(regions_by_file) > 20 and max(file_counts.values()) <= 2


def test_lookup_table_is_broadcast_only_within_size_threshold(spark, configure):
    facts_df = spark.range(100).selectExpr("string(id % 10) AS region", "id AS ts")
    configure({BROADCAST_SETTING: 10_000})
    for width, expect_broadcast in [(10, True), (10_000, False)]:
        lookup_df = spark.range(5).selectExpr(
            "string(id) AS region", f"repeat('x', {width}) AS note"
        )
        joined_df = LookupTable(lookup_df).attach_to(facts_df, "left")
        assert joined_df.selectExpr("count(*)", "count(note)").first() == (100, 50)
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == expect_broadcast


@pytest.mark.parametrize("share", [0, 0.05, 0.5, 1])
def test_grouped_quantile_is_exact(spark, share):
    rng = np.random.default_rng(2)
    groups = {
        "one": [4],
        "two": [-1, 9],
        "ties": rng.integers(0, 4, 501),
        "spread": rng.normal(size=1000),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("ties", None), ("none", None)]
    actual = exact_quantile(
        spark.createDataFrame(rows, "name string, value double"),
        ["name"],
        "value",
        share,
        0.25,
    )
    expected = {name: np.quantile(values, share) for name, values in groups.items()}
    assert dict(collect_sorted_rows(actual)) == pytest.approx(expected, rel=1e-14)


@pytest.mark.parametrize(
    "sampled",
    ["id % 3 = 0", "id < 100", "id > 2000"],
    ids=["fair", "too low", "too high"],
)
def test_global_quantile_is_exact_regardless_of_sample_bias(spark, sampled):
    df = spark.range(4000).selectExpr("id", "sqrt(id) AS value")
    sample_df = df.filter(sampled)
    actual = exact_global_quantile(
        df, "value", 0.05, 0.25, sample_df, sample_df.count()
    )
    assert actual == pytest.approx(
        np.quantile(np.sqrt(np.arange(4000)), 0.05), rel=1e-14
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (quality_plans.negative_prices, "LessThan(price,0.00)"),
        (quality_plans.null_prices, "PushedFilters: [IsNull(price)]"),
        (
            quality_plans.missing_intervals,
            "ReadSchema: struct<ts:timestamp,region:string>",
        ),
        (
            forecasting.seasonal_model_fit,
            "ReadSchema: struct<ts:timestamp,region:string,price:decimal(10,2)>",
        ),
        (forecast_review.forecast_accuracy, "GreaterThanOrEqual(ts,2026-05-2"),
        (archive.pending_folders, "ReadSchema: struct<path:string>"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, query, expected
):
    with recorded(spark) as execution:
        query(spark, tiny_dir).toArrow()
    assert execution.ran(expected)


def test_checkpoints_and_scratch_paths_use_shared_checkpoint_dir(spark):
    df = runtime.reliable_checkpoint(spark.range(3).select(F.rand()))
    checkpoint_path = df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    assert runtime.get_checkpoint_dir(spark) in checkpoint_path
    assert runtime.new_scratch_path(spark, "x").startswith(
        runtime.get_checkpoint_dir(spark)
    )


def test_spool_files_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    checkpoint_dir = Folder(spark, runtime.get_checkpoint_dir(spark))
    with pytest.raises(ZeroDivisionError), spooled(spark.range(3)) as df:
        assert collect_sorted_rows(df) == [(0,), (1,), (2,)] and checkpoint_dir.names(
            "spool-*"
        )
        raise ZeroDivisionError
    assert not checkpoint_dir.names("spool-*")


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
