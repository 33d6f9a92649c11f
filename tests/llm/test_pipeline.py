from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    random_words,
    sample_rows,
    random_sentence,
    table,
)


def test_each_stage_removes_only_its_target_documents(spark, tiny_dir):
    benchmark_text = sample_rows(tiny_dir, "benchmark")[0]["text"]
    passage = random_sentence("passage", 60)
    words = random_words("near", 300)
    texts = {doc_id: random_sentence(doc_id, 80) for doc_id in range(30)} | {
        None: random_sentence("no id")
    }
    texts |= {
        40: None,
        41: "",
        42: "12 34",
        50: f"{random_sentence(50)}\n{passage}",
        51: f"{passage}\n{random_sentence(51)}",
    }
    texts |= {
        52: texts[3],
        60: " ".join(words),
        61: " ".join(words[2:]),
        70: f"{random_sentence(70, 20_000)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "xx", ("a", "b", None)[(doc_id or 0) % 3])
        for doc_id, text in texts.items()
    ]
    docs = documents(spark, [*rows, rows[0]])
    remaining_ids = Counter(row[0] for row in [*rows, rows[0]])
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [(40, 41, 42), (52,), (0, 61), (70,)]
    ):
        result = stage(spark, docs, tiny_dir)
        assert result.dtypes == docs.dtypes
        docs, remaining_ids = spark.createDataFrame(
            result.toArrow()
        ), remaining_ids - Counter(removed_ids)
        assert Counter(row.doc_id for row in docs.collect()) == remaining_ids
    assert docs.filter("doc_id = 51").select("text", "n_chars").first() == (
        random_sentence(51),
        len(random_sentence(51)),
    )

    def count_words(df) -> int:
        return sum(len(row.text.split()) for row in df.collect())

    assert count_words(
        corpus_pipeline.mix_sources(spark, docs, tiny_dir)
    ) == pytest.approx(1.5 * count_words(docs), rel=0.05)


def test_pipeline_deduplicates_and_decontaminates_sample(spark, tiny_dir):
    texts = [
        row.text
        for row in corpus_pipeline.run(spark, tiny_dir).filter("copy = 1").collect()
    ]
    assert len(texts) == len(set(texts)) > 100
    assert not any(
        item["text"] in text
        for item in sample_rows(tiny_dir, "benchmark")
        for text in texts
    )


def test_empty_tables(spark, tmp_path):
    for name in ("documents", "benchmark"):
        table(spark, name, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
