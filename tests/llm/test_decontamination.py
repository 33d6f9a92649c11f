import re

import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_id,
    documents,
    sample_rows,
    random_sentence,
    table,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, assert_tables_equal
from wattline.llm import queries, templates
from wattline.llm.decontamination import (
    MatchConfig,
    decontaminate,
    find_leaks,
    flag_contamination,
)

# Synthetic question written for these tests.
QUESTION_TEMPLATE = "{} walks {} {} to meet {}, and then {} runs {} more {} with {} to get back home again."
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Alice", 3, "miles", "Bob"
)


def embed_in_text(passage: str) -> str:
    return f"{random_sentence('before')} {passage} {random_sentence('after')}"


def test_numbers_units_and_names_become_typed_placeholders():
    texts = ["If Zoë buys 1,200.5kg — “she” pays.", "if Ömer buys two pounds: he pays"]
    canonical = templates.canonicalise(pa.array(texts))
    assert canonical.offsets.tolist() == [0, 7, 14]
    assert canonical.template[:7].tolist() == canonical.template[7:].tolist()
    expected_kinds = [0, templates.NAME, 0, templates.NUMBER, templates.UNIT, 0, 0]
    assert (canonical.slots & templates.KIND_MASK).tolist() == expected_kinds * 2


def test_tokenisation_splits_at_text_boundaries_and_ideographs():
    canonical = templates.canonicalise(pa.array(["1.", "5", None, "你好。世界", "1"]))
    assert canonical.offsets.tolist() == [0, 1, 2, 2, 6, 7]
    assert canonical.literal[0] == canonical.literal[6]


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(filter_bits=0)],
    ids=["roomy filter", "full filter"],
)
def test_detects_copies_and_consistent_variants(spark, matching):
    texts = {
        1: embed_in_text(BENCHMARK_ITEM),
        2: embed_in_text(BENCHMARK_ITEM.upper().replace(",", " -")),
        3: embed_in_text(
            QUESTION_TEMPLATE.format(
                "Chen", 12.5, "km", "Dana", "Chen", 12.5, "km", "Dana"
            )
        ),
        4: embed_in_text(
            QUESTION_TEMPLATE.format(
                "Chen", 7, "km", "Dana", "Erin", 9, "hours", "Femi"
            )
        ),
        5: embed_in_text(
            QUESTION_TEMPLATE.format("Chen", 7, "km", "Chen", "Chen", 7, "km", "Chen")
        ),
        6: embed_in_text(" ".join(BENCHMARK_ITEM.split()[:10])),
        7: embed_in_text(" ".join(BENCHMARK_ITEM.split()[:14])),
        8: embed_in_text(" ".join(map(str, range(100, 140)))),
    }
    benchmark = table(
        spark,
        "benchmark",
        [
            (40, BENCHMARK_ITEM),
            (41, " ".join(map(str, range(20)))),
            (42, random_sentence("x", 500)),
        ],
    )
    leaks = collect_by_id(
        find_leaks(
            documents(spark, texts.items()),
            with_conflicting_columns(benchmark),
            matching,
        )
    )
    assert {
        doc_id: (row.item_id, row.matched_tokens, row.reparameterised)
        for doc_id, row in leaks.items()
    } == {
        1: (40, 21, False),
        2: (40, 21, False),
        3: (40, 21, True),
        7: (40, 14, False),
    }


def test_detects_verbatim_match_despite_inconsistent_adjacent_slot(spark):
    texts = {
        1: embed_in_text(
            QUESTION_TEMPLATE.format(
                "Alice", 3, "miles", "Bob", "Alice", 3, "miles", "Femi"
            )
        ),
        2: embed_in_text(
            QUESTION_TEMPLATE.format(
                "Alice", 8, "miles", "Bob", "Alice", 3, "miles", "Bob"
            )
        ),
    }
    leaks = collect_by_id(
        find_leaks(
            documents(spark, texts.items()),
            table(spark, "benchmark", [(40, BENCHMARK_ITEM)]),
        )
    )
    assert {
        doc_id: (row.matched_tokens, row.reparameterised)
        for doc_id, row in leaks.items()
    } == {
        1: (15, False),
        2: (18, False),
    }


def test_detects_reparameterised_mostly_numeric_questions(spark):
    # Synthetic questions written for this test.
    mean_template = "What is the mean of {}, {}, {}, {}, {} and {}"
    sort_template = "Put in rising order: " + "{} " * 12
    items = [
        (1, mean_template.format(3, 7, 9, 12, 15, 20)),
        (2, sort_template.format(*range(11), 0)),
        (3, random_sentence(3, 13) + " 5" * 9),
    ]
    texts = {
        1: embed_in_text(mean_template.format(4, 8, 10, 13, 16, 21)),
        2: embed_in_text(mean_template.format(4, 8, 10, 13, 16, "more")),
        3: embed_in_text(sort_template.format(*range(50, 61), 50)),
        4: embed_in_text(sort_template.format(*range(50, 62))),
        5: embed_in_text(" ".join(map(str, [*range(50, 61), 50]))),
        6: embed_in_text(f"{random_sentence(3, 13)}{' 6' * 8} 7"),
    }
    leaks = collect_by_id(
        find_leaks(documents(spark, texts.items()), table(spark, "benchmark", items))
    )
    assert {
        doc_id: (row.item_id, row.matched_tokens, row.reparameterised)
        for doc_id, row in leaks.items()
    } == {
        1: (1, 12, True),
        3: (2, 16, True),
        6: (3, 18, True),
    }


def test_edge_case_rows(spark, configure):
    configure(NO_BROADCAST_CONF)
    items = [
        (1, None),
        (2, ""),
        (None, BENCHMARK_ITEM),
        (4, "Is it so?"),
        (4, "Is it so?"),
        (5, random_sentence("nine", 9)),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, BENCHMARK_ITEM),
        (5, "is it so"),
        (6, embed_in_text("Is it so?")),
        (7, random_sentence("a")),
    ]
    rows += [
        (7, embed_in_text(random_sentence("nine", 9))),
        (8, f"{random_sentence('long', 400_000)} {BENCHMARK_ITEM}"),
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
    ]
    docs = documents(spark, rows)
    benchmark = table(spark, "benchmark", items)
    assert_tables_equal(
        decontaminate(docs, benchmark), documents(spark, [*rows[:3], *rows[5:7]])
    )
    flags = flag_contamination(docs, benchmark).collect()
    assert sorted(
        (row.doc_id or 0, row.n_items) for row in flags if row.contaminated
    ) == [(doc_id, 1) for doc_id in (0, 5, 7, 8, 9, 9)]
    assert len(flags) == len(rows)


def test_empty_tables(spark):
    assert flag_contamination(
        documents(spark, []), table(spark, "benchmark", [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert (
        decontaminate(
            documents(spark, [(1, BENCHMARK_ITEM)]), table(spark, "benchmark", [])
        ).count()
        == 1
    )


def test_sample_data_matches_13_gram_overlap_reference(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[i:] for i in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in sample_rows(sample_dir, "benchmark"))
    )
    expected = {
        row["doc_id"]: bool(extract_ngrams(row["text"]) & benchmark_ngrams)
        for row in sample_rows(sample_dir, "documents")
    }
    assert any(expected.values())
    assert (
        collect_by_id(
            queries.benchmark_contamination(spark, sample_dir), "contaminated"
        )
        == expected
    )
