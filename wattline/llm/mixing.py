"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), with built-in functions only.

A source's target, in words, is its weighted share of the budget. Every document of the source first gets the whole
copies that the target makes certain. The rest is an unequal-probability sample of fixed size: documents are ranked by
their random odds divided by their inclusion odds, and the lowest ranks are taken. As the target is in words, so is
the sample's size, and a source misses its target by half a document at most.

Neither the documents of a source nor the sources are ever sorted in one task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm import corpus
from wattline.llm.prefix_sums import with_prefix_sums
from wattline.operators.joins import LookupTable
from wattline.runtime import reliable_checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def prefer_full_texts(size: Column) -> Column:
    """A preference that rises from 0 for a stub of a few words, through a half at 100 words, towards 1."""
    return size / (size + 100)


@dataclass(frozen=True)
class MixConfig:
    """What a mix is made of.

    ``weights`` maps sources to weights, and leaves out those it doesn't name; or it is a sequence that repeats over the
    sources in code point order, null last. They share ``budget`` times the corpus's words. No document is taken more
    than ``max_copies`` times, and what a source can't supply is shared among the others by weight. ``preference`` turns
    a document's size, or any of its columns, into a score from 0 to 1 that tilts its chance within its source.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    preference: Callable[[Column], Column] = prefer_full_texts
    seed: int = 0


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, source, copies, inclusion)`` per row of ``(doc_id, text, source)``.

    ``size`` counts words and ``taken`` is ``copies * size``. ``inclusion`` is the intended chance of a copy beyond the
    certain ones. A null source is a source like any other. A null text has no words, and a text without words gets no
    copy. Each of several equal rows counts on its own. Draws are hashes of the row, so reruns agree, and ties go by id.
    Other columns are ignored.
    """
    return _build_sampling_plan(docs, recipe).selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
        "inclusion",
    )


def mix_corpus(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mixed corpus: each document as often as ``plan_mix`` says, numbered from 1 in ``copy``.

    All columns are kept, but one already named ``copy`` is replaced. Rows equal in id, text and source are taken to be
    the same document.
    """
    wanted = (
        _build_sampling_plan(docs, recipe)
        .filter("copies > 0")
        .groupBy("doc", "stratum")
        .agg(F.sum("copies").alias("copies"))
    )
    rows = docs.select(
        corpus.doc_key(), _source_join_key(), F.struct("*").alias("row")
    ).dropDuplicates(["doc", "stratum"])
    copies = rows.join(wanted, ["doc", "stratum"]).selectExpr(
        "row", "explode(sequence(1, copies)) AS copy"
    )
    return copies.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def compute_source_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add ``weight`` and ``target`` to one row per ``source`` with its ``source_size``.

    Sources fill up in the order of their ceiling per weight. Supposing all before it full, each source gives a level of
    words per weight for the rest; the highest of these is the one at which the budget is spent.
    """
    weighted = _with_weights(sources, recipe.weights).withColumn(
        "ceiling", F.col("source_size") * recipe.max_copies
    )
    weighted = reliable_checkpoint(weighted)
    [(words, weight)] = weighted.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).collect()
    filling = with_prefix_sums(
        weighted.filter("weight > 0"),
        None,
        [F.col("ceiling") / F.col("weight"), "source"],
        spent=F.col("ceiling"),
        weight_spent=F.col("weight"),
    )
    levels = F.try_divide(
        float(recipe.budget * words) - F.col("spent"), weight - F.col("weight_spent")
    )
    [(level,)] = filling.agg(F.zeroifnull(F.max(levels))).collect()
    return weighted.withColumn(
        "target", F.least("ceiling", level * F.col("weight"))
    ).drop("ceiling")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        lookup = F.map_from_arrays(
            F.lit(list(named)).cast("array<string>"), F.lit(list(named.values()))
        )
        weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
        return sources.withColumn(
            "weight", F.coalesce(weight, F.try_element_at(lookup, "source"), F.lit(0.0))
        )
    placed = with_prefix_sums(
        sources, None, [F.col("source").asc_nulls_last()], place=F.lit(1)
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("place") % len(weights)).cast("int"),
    )
    return placed.withColumn("weight", weight).drop("place")


def _source_join_key() -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum")


def _build_sampling_plan(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    sized = docs.withColumn(
        "_size",
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long"),
    )
    preference = F.least(
        F.greatest(recipe.preference(F.col("_size")), F.lit(0.0)), F.lit(1.0)
    )
    # Whole thousandths add up to the same sum in any order, which doubles don't.
    score = (1000 * preference).cast("long").alias("score")
    sized = reliable_checkpoint(
        sized.select(
            corpus.doc_key(),
            "source",
            _source_join_key(),
            F.col("_size").alias("size"),
            score,
        )
    )
    sources = sized.groupBy("stratum", "source").agg(
        F.sum("size").alias("source_size"),
        F.expr("try_divide(sum(score * size), sum(size))").alias("mean_score"),
    )
    targets = LookupTable(
        compute_source_targets(reliable_checkpoint(sources), recipe).drop(
            "source", "weight"
        ),
        ["stratum"],
    )
    ranked = _with_pareto_rank(targets.attach_to(sized, salt_by="doc"), recipe.seed)
    ranked = with_prefix_sums(
        ranked, "stratum", ["rank", "doc"], sampled_before=F.col("size")
    )
    sample_size = F.col("target") - F.col("certain") * F.col("source_size")
    is_sampled = F.col("sampled_before") + F.col("size") / 2 < sample_size
    copies = F.when(
        F.col("size") > 0, F.col("certain") + is_sampled.cast("long")
    ).otherwise(0)
    return ranked.withColumn("copies", copies)


def _with_pareto_rank(docs: DataFrame, seed: int) -> DataFrame:
    """Add the ``certain`` copies, the ``inclusion`` probability of one more, and the ``rank`` in the draw for it.

    The tilt averages to nothing over a source's words and can't push a probability out of 0 to 1, so the expected
    words equal the target whatever the preference.
    """
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    share = rate - F.floor(rate)
    tilt = F.zeroifnull(F.col("score") - F.col("mean_score")) / 1000
    docs = docs.withColumns(
        {
            "certain": F.floor(rate),
            "inclusion": share + F.least(share, 1 - share) * tilt,
        }
    )
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc"), 12) + 0.5) / 2.0**52
    rank = F.try_divide(
        uniform * (1 - F.col("inclusion")), (1 - uniform) * F.col("inclusion")
    )
    return docs.withColumn("rank", F.coalesce(rank, F.lit(float("inf"))))
