import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sample_rows,
    random_sentence,
)
from tests.support import NO_BROADCAST_CONF, assert_tables_equal
from wattline.llm import queries
from wattline.llm.corpus import read_table
from wattline.llm.mixing import WORD_PATTERN, MixConfig, mix_corpus, plan_mix


def reference_source_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets, remaining = {}, budget * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[name] for name in unallocated)
            for source in unallocated
        }
        capped = {
            source: 2 * sizes[source]
            for source in unallocated
            if shares[source] > 2 * sizes[source]
        }
        targets, remaining = targets | (capped or shares), remaining - sum(
            capped.values()
        )
    return targets


def assert_matches_source_mix(plan: list, docs: list[tuple]) -> None:
    sizes = Counter()
    for source, text in docs:
        sizes[source] += len(re.findall(WORD_PATTERN, text or ""))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_source_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
    )
    assert len(plan) == len(docs)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)


def test_sample_data_mix_meets_targets_regardless_of_partitioning(
    spark, sample_dir, configure
):
    plan = queries.source_mix(spark, sample_dir)
    docs = [
        (row["source"], row["text"]) for row in sample_rows(sample_dir, "documents")
    ]
    assert_matches_source_mix(plan.collect(), docs)
    configure(NO_BROADCAST_CONF)
    configure(
        {
            "spark.sql.shuffle.partitions": 5,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert_tables_equal(
        plan_mix(
            read_table(spark, sample_dir, "documents").repartition(7),
            queries.SOURCE_MIX,
        ),
        plan,
        0,
    )


def test_edge_case_rows(spark):
    sources = [None, "", "Z", "a", "é", "\U0001f600", "￿"]
    rows = [
        (doc_id, random_sentence(doc_id, 1 + doc_id % 9), None, sources[doc_id % 7])
        for doc_id in range(140)
    ]
    rows += [
        (1, None, None, "a"),
        (None, " \n", None, "blank"),
        (2, random_sentence("long", 3000), None, "Z"),
    ]
    rows += [(3, "the same row", None, "repeated")] * 300
    plan = plan_mix(documents(spark, rows), queries.SOURCE_MIX).collect()
    assert_matches_source_mix(plan, [(source, text) for _, text, _, source in rows])

    mixed = mix_corpus(
        documents(spark, rows).withColumn("copy", F.lit("old")), queries.SOURCE_MIX
    ).collect()
    expected_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in mixed) == expected_counts
    assert len(set(mixed)) == len(mixed)
    assert all(mixed[0][name] == name for name in CONFLICTING_COLUMN_NAMES)


def test_sampling_rates_match_unequal_inclusion_probabilities(spark):
    rows = [
        (doc_id, f"word{doc_id} and more", ("poor", "good")[doc_id % 2], "a")
        for doc_id in range(6000)
    ]
    config = MixConfig(
        {"a": 1}, budget=0.4, preference=lambda _: (F.col("lang") == "good").cast("int")
    )
    plan = plan_mix(documents(spark, [*rows, (-1, "left out", None, "b")]), config)
    sampling_rates = dict(plan.groupBy(F.round("inclusion", 2)).avg("copies").collect())
    assert sampling_rates == pytest.approx({0: 0, 0.2: 0.2, 0.6: 0.6}, abs=0.02)


def test_budget_exceeding_all_caps_and_empty_input(spark):
    plan = plan_mix(
        documents(spark, [(1, "a b", None, "x"), (2, "c", None, "y")]),
        MixConfig((1,), budget=9),
    )
    assert sorted((row.target, row.taken) for row in plan.collect()) == [(2, 2), (4, 4)]
    assert mix_corpus(documents(spark, []), queries.SOURCE_MIX).isEmpty()
