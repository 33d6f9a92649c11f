"""Identify the language of a text with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample of labelled excerpts. Inference processes each text in full, without a
shuffle, in consecutive chunks of ``CHUNK_BYTES`` that are batched regardless of text length. The network classifies
every byte, and a text's probabilities are the mean over its letter bytes. A-Z are converted to lowercase.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm import corpus, gru, tokens
from wattline.operators.joins import LookupTable

UNDETERMINED = "und"
CHUNK_BYTES = 64
_CHUNKS_PER_BATCH = 512
_MIN_EXAMPLE_BYTES = 16
_LOWERCASE_TABLE = np.array(list(bytes(range(gru.PAD)).lower()))
_IS_LETTER_BYTE = np.array(
    [
        byte != gru.PAD and (byte >= 0x80 or chr(byte).isalpha())
        for byte in range(gru.PAD + 1)
    ]
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    The sample contains one excerpt of ``excerpt_chars`` characters from each of at most ``sample_texts`` distinct
    texts, roughly balanced across languages. ``units`` is the hidden size of each direction of the network.
    """

    sample_texts: int = 8000
    excerpt_chars: int = 400
    units: int = 12
    steps: int = 250
    batch_size: int = 64
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language corresponding to each class label."""

    languages: tuple[str, ...]
    network: gru.GRUNetwork

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean-pooled probabilities indexed by ``[text, language]``; all 0 for a text without letter bytes."""
        data, offsets = tokens.get_utf8_buffers(texts)
        chunk_offsets = tokens.lengths_to_offsets(-(-np.diff(offsets) // CHUNK_BYTES))
        row_indices = tokens.offsets_to_row_indices(chunk_offsets)
        starts = (
            offsets[row_indices]
            + (np.arange(len(row_indices)) - chunk_offsets[row_indices]) * CHUNK_BYTES
        )
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(row_indices), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            chunks = _extract_chunks(
                data, starts[batch], offsets[row_indices[batch] + 1]
            )
            byte_probs = gru.predict_probabilities(self.network, chunks)
            np.add.at(
                sums,
                row_indices[batch],
                (byte_probs * _IS_LETTER_BYTE[chunks]).sum(axis=1).T,
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely language, ``lang_pred``, and its probability, ``score``.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the first language in code point order.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            probs = np.concatenate(
                [
                    self.probabilities(texts[start:end])
                    for start, end in tokens.iter_slice_bounds(texts)
                ]
            )
            scores = probs.max(axis=1)
            predictions = np.where(
                scores > 0,
                np.array(self.languages, object)[probs.argmax(axis=1)],
                UNDETERMINED,
            )
            columns = [pa.array(predictions, pa.string()), pa.array(scores.round(4))]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        text = F.col(text) if isinstance(text, str) else text
        return predict_language(F.when(text.rlike(r"\p{L}"), text))


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the ``(text, lang)`` rows that contain a letter and have a label. Training is deterministic."""
    sample = _stratified_sample(labelled_docs, config).toArrow()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    model = LanguageModel(
        tuple(languages), gru.init_network(len(languages), config.units, rng)
    )
    if len(languages) < 2:
        return model
    data, offsets = tokens.get_utf8_buffers(sample["excerpt"].combine_chunks())
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        rows = rng.choice(len(labels), config.batch_size, p=sampling_probs)
        lengths = np.minimum(
            rng.integers(_MIN_EXAMPLE_BYTES, 2 * CHUNK_BYTES, len(rows)),
            np.diff(offsets)[rows],
        )
        starts = rng.integers(offsets[rows], offsets[rows + 1] - lengths, endpoint=True)
        return _extract_chunks(data, starts, starts + lengths), labels[rows]

    gru.train(model.network, next_batch, config.steps, config.learning_rate)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each ``(doc_id, text)`` row, including duplicates, from its text alone."""
    return docs.select(corpus.doc_id(), model.predict().alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose most likely language has a probability above ``min_score``, preserving all columns."""
    return docs.filter(model.predict()["score"] > min_score)


def _stratified_sample(labelled_docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample excerpts evenly across languages by taking the lowest approximate hash ranks within each language."""
    labelled_docs = labelled_docs.select("text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "text"), 12)
    counts = LookupTable(
        labelled_docs.groupBy("lang").agg(
            F.approx_count_distinct(text_hash).alias("texts")
        ),
        ["lang"],
    )
    start = (
        text_hash % F.greatest(F.length("text") - config.excerpt_chars + 1, F.lit(1))
        + 1
    )
    ranked = counts.attach_to(labelled_docs, salt_by="text").select(
        (text_hash / 2.0**52 * F.col("texts")).alias("place"),
        "lang",
        F.substring("text", start.cast("int"), config.excerpt_chars).alias("excerpt"),
    )
    candidates = ranked.filter(F.col("place") < config.sample_texts).distinct()
    return candidates.orderBy(*ranked.columns).limit(config.sample_texts)


def _extract_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(CHUNK_BYTES)[:, None]
    return np.where(
        positions < ends, _LOWERCASE_TABLE[data.take(positions, mode="clip")], gru.PAD
    )
