"""Score document quality with a factorisation machine.

The features are hashed words, structural text statistics and optional metadata. Their pairwise
interactions let the model learn, for example, that low word diversity is normal only in long texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, log2, pmod, xxhash64

from tillhouse.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
)
from tillhouse.llm.tables import deduplicate_by_id
from tillhouse.llm.tasks import (
    to_binary_array,
    to_padded_matrix,
    from_binary_array,
    counts_to_offsets,
    make_arrow_udf,
)
from tillhouse.llm.words import WordSpans, is_in_byte_set, window_hashes

_WORD_SLOTS = 2**14
_METADATA_SLOTS = 2**10
_STATISTICS, _LEVELS = 12, 12
# Feature layout: words, metadata, a constant, then each statistic's value and its one-hot buckets.
_SLOTS = _WORD_SLOTS + _METADATA_SLOTS + 1 + _STATISTICS * (1 + _LEVELS)

# The fraction of a text's bytes in each of these classes is used as a statistic.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier and its metadata feature expressions."""

    machine: FactorisationMachine
    metadata: Sequence[Column]

    def score(self) -> Column:
        """Return the probability, from 0 to 1, that a row's full ``text`` has label 1.

        Null text is scored as empty, and null metadata as its own category. The result is a column
        expression, so scoring or filtering a corpus requires no shuffle.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self.machine)
        score_udf = make_arrow_udf(
            lambda texts, tags: pa.array(
                broadcast_model.value.probabilities(_extract_features(texts, tags))
            ),
            "double",
        )
        return score_udf("text", _hash_metadata(self.metadata))


def length_bucket(length: Column | str) -> Column:
    """Bucket a recorded length as ``floor(log2(length))`` for use as metadata; null if undefined."""
    return floor(log2(length))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_training_rows: int = 10_000,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a binary classifier on the ``label`` (0 or 1) in ``labels``, joined on ``doc_id``.

    Null and other labels are ignored, and conflicting labels resolve to 0. Each ``metadata``
    expression over the documents is a categorical feature. With no labels, every score is 0.5.

    The model is fitted on the ``max_training_rows`` labelled documents with the lowest seeded hash.
    Features are extracted on the executors, so the texts are never collected to the driver.

    Rows with a null id are dropped, and duplicate ids keep the row with the greatest text. Extra
    columns not used by ``metadata`` are ignored. Empty input is treated as having no labels.
    """
    documents = deduplicate_by_id(documents)
    sample = (
        labels.select("doc_id", "label")
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(config.seed)), "doc_id")
        .limit(max_training_rows)
    )

    def encode_features(texts: pa.Array, tags: pa.Array) -> pa.StructArray:
        rows = _extract_features(texts, tags)
        fields = [
            to_binary_array(array, rows.offsets) for array in (rows.slots, rows.values)
        ]
        return pa.StructArray.from_arrays(fields, ["slots", "values"])

    features = make_arrow_udf(encode_features, "slots binary, values binary")(
        "text", "tags"
    )
    examples = (
        documents.select("doc_id", "text", _hash_metadata(metadata).alias("tags"))
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "label", features.alias("features"))
        .select("doc_id", "label", "features.*")
        .toArrow()
        .sort_by("doc_id")
    )
    slots, offsets = from_binary_array(examples["slots"], np.uint16)
    rows = SparseRows(
        slots, from_binary_array(examples["values"], np.float32)[0], offsets
    )
    model = FactorisationMachine.fit(rows, examples["label"].to_numpy(), _SLOTS, config)
    return QualityModel(model, metadata)


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = (xxhash64(lit(index), value) for index, value in enumerate(metadata))
    return F.array(*(pmod(value, lit(_METADATA_SLOTS)) for value in hashes)).cast(
        "array<int>"
    )


def _extract_features(texts: pa.Array, tags: pa.Array) -> SparseRows:
    """Build rows of L2-normalised word frequencies followed by statistics and metadata features."""
    words = WordSpans.of(texts)
    hashes = words.hashes()[0]
    doc_indices = words.owners()
    word_slots = (hashes % np.uint64(_WORD_SLOTS)).astype(np.int64)
    flat_indices, counts = np.unique(
        doc_indices * _WORD_SLOTS + word_slots, return_counts=True
    )
    row_indices, word_slots = np.divmod(flat_indices, _WORD_SLOTS)
    frequencies = np.sqrt(counts / words.counts[row_indices])

    statistics = _compute_text_statistics(words, hashes, doc_indices)
    buckets = np.minimum(statistics * _LEVELS, _LEVELS - 1).astype(np.int64)
    constant_slot = np.full((len(texts), 1), _WORD_SLOTS + _METADATA_SLOTS)
    value_slots = constant_slot + 1 + np.arange(_STATISTICS) * (1 + _LEVELS)
    metadata_slots = _WORD_SLOTS + to_padded_matrix(tags, np.int64)
    indicator_slots = np.hstack(
        [constant_slot, metadata_slots, value_slots + 1 + buckets]
    )
    slots = np.hstack([value_slots, indicator_slots])
    values = np.hstack([statistics, np.full(indicator_slots.shape, 0.5)])

    word_slot_counts = np.bincount(row_indices, minlength=len(texts))
    insert_positions = np.repeat(np.cumsum(word_slot_counts), slots.shape[1])
    return SparseRows(
        np.insert(word_slots, insert_positions, slots.ravel()).astype(np.uint16),
        np.insert(frequencies, insert_positions, values.ravel()).astype(np.float32),
        counts_to_offsets(word_slot_counts + slots.shape[1]),
    )


def _compute_text_statistics(
    words: WordSpans, hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return one row of statistics per text, each in the range [0, 1]."""
    num_texts = len(words.counts)
    word_counts = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, num_texts) / word_counts

    def sqrt_byte_fraction(byte_class: bytes) -> np.ndarray:
        offsets = np.searchsorted(
            np.flatnonzero(is_in_byte_set(words.data, byte_class)), words.text_offsets
        )
        return np.sqrt(np.diff(offsets) / np.maximum(np.diff(words.text_offsets), 1))

    def duplicate_ngram_fraction(n: int) -> np.ndarray:
        starts = words.window_starts(n)
        ngram_hashes = window_hashes(hashes, n)[starts]
        keys = np.sort(
            doc_indices[starts] << 40 | (ngram_hashes >> np.uint64(24)).astype(np.int64)
        )
        return (
            np.bincount(keys[1:][np.diff(keys) == 0] >> 40, minlength=num_texts)
            / word_counts
        )

    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    return np.column_stack(
        [
            *map(sqrt_byte_fraction, _BYTE_CLASSES),
            duplicate_ngram_fraction(1),
            duplicate_ngram_fraction(4),
            mean_over_words(repeats_previous),
            mean_over_words(word_lengths <= 3),
            mean_over_words(word_lengths == 1),
            np.minimum(mean_over_words(word_lengths) / 16, 1),
            np.minimum(np.log2(1 + words.counts) / 16, 1),
        ]
    )
