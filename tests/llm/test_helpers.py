import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattline.llm import tokens
from wattline.llm.components import connected_components
from wattline.llm.prefix_sums import with_prefix_sums


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab é\t\n\x0b\x1c\xa0", max_size=12), min_size=2, max_size=6
    )
)
def test_words_and_windows_match_naive_implementation(texts):
    tokenised = tokens.words(pa.array(texts, pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts[1:]]
    assert [
        word.decode() for word in tokenised.vocabulary.take(tokenised.codes).to_pylist()
    ] == sum(expected, [])

    hashes, _, offsets = tokens.windows(
        tokens.hash_strings(tokenised.vocabulary)[tokenised.codes], tokenised.offsets, 3
    )
    ngrams = [
        [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in expected
    ]
    assert (
        offsets.tolist()
        == tokens.lengths_to_offsets(
            [len(text_ngrams) for text_ngrams in ngrams]
        ).tolist()
    )
    assert (
        len(set(zip(hashes, sum(ngrams, []))))
        == len(set(hashes))
        == len(set(sum(ngrams, [])))
    )


def test_slices_cover_all_rows_without_splitting_long_text():
    texts = pa.array(
        ["x" * 3 * tokens.SLICE_BYTES, None, "", "y" * tokens.SLICE_BYTES, "z"]
    )
    assert list(tokens.iter_slice_bounds(texts)) == [(0, 1), (1, 4), (4, 5)]
    assert not list(tokens.iter_slice_bounds(texts[:0]))


def test_prefix_sums_span_range_partitions_and_reset_per_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), i, rng.randrange(9))
        for i in range(600)
    ]
    result = with_prefix_sums(
        spark.createDataFrame(rows, "g string, at int, n int"),
        "g",
        ["at"],
        before=F.col("n"),
    )
    running_totals = Counter()
    for row in sorted(result.collect(), key=lambda row: row.at):
        assert row.before == running_totals[row.g]
        running_totals[row.g] += row.n
    assert running_totals.total() == sum(n for _, _, n in rows)


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 200), 100
    ) | {401: 400}
