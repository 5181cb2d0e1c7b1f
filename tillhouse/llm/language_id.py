"""Language identification with a string kernel.

Uses the blended spectrum presence kernel (Ionescu, Popescu and Cahill 2014): the number of distinct
character n-grams, up to a maximum length, that two texts share, normalised so that self-similarity
is 1. A one-vs-rest ridge regression is fitted for each language in the span of a small set of
landmark texts, using the Nyström approximation (Williams and Seeger 2001).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    regexp_like,
    xxhash64,
)

from tillhouse.llm.tables import deduplicate_by_id
from tillhouse.llm.tasks import (
    to_binary_array,
    to_list_array,
    to_padded_matrix,
    from_binary_array,
    counts_to_offsets,
    make_arrow_udf,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.sources.scratch import Store, workspace

UNDETERMINED = "und"

_NGRAM_HASH_BITS = 17
_SEGMENT_CHARACTERS = 2048
_TEXT_BATCH_SIZE = 32
_AGGREGATION_TASKS = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SpectrumKernel:
    """Presence kernel over lowercase n-grams of 1 to ``longest`` characters, hashed to 17 bits."""

    longest: int = 4

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean feature matrix with one row per text and one column per n-gram hash."""
        features = np.zeros((len(texts), 1 << _NGRAM_HASH_BITS), bool)
        for row, text in zip(features, texts.to_pylist()):
            code_points = np.frombuffer(
                f" {text or ''} ".lower().encode("utf-32-le"), np.uint32
            )
            hashes = np.zeros(len(code_points) + 1, np.uint32)
            for offset in range(min(self.longest, len(code_points))):
                hashes = hashes[:-1]
                hashes = (
                    (hashes ^ hashes >> 15) + code_points[offset:]
                ) * _HASH_MULTIPLIER
                row[(hashes >> (32 - _NGRAM_HASH_BITS)).astype(np.intp)] = True
        return features

    def signatures(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's presence vector as packed bits."""
        bits = np.packbits(self.presence(texts), axis=1)
        return to_binary_array(bits.ravel(), np.arange(len(texts) + 1) * bits.shape[1])

    def products(
        self, texts: pa.Array, get_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Multiply the normalised presence vectors by a matrix with one row per n-gram hash.

        Each batch of texts takes one matrix multiplication, restricted to the n-grams that occur
        in it. ``get_rows`` returns the matrix rows for those n-grams.
        """
        results = []
        for start in range(0, max(len(texts), 1), _TEXT_BATCH_SIZE):
            features = self.presence(texts[start : start + _TEXT_BATCH_SIZE])
            ngram_ids = np.flatnonzero(features.any(axis=0))
            matrix = get_rows(ngram_ids)
            features = features.take(ngram_ids, axis=1).astype(matrix.dtype)
            results.append(
                features @ matrix / np.sqrt(features.sum(axis=1, keepdims=True))
            )
        return np.concatenate(results)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted one-vs-rest language classifier.

    The kernel is an inner product of presence vectors, so the product of the landmark vectors and
    their coefficients is precomputed as ``weights``, with one row per n-gram hash and one column
    per language.
    """

    kernel: SpectrumKernel
    languages: list[str]
    weights: np.ndarray

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the full text's predicted ``language`` and its ``score`` in [0, 1].

        A long text contains nearly every n-gram, so a short quotation would weigh as much as the
        rest. Long texts are therefore split into equal segments whose scores are averaged.

        The score is the highest regression output, with ties broken alphabetically by language.
        Texts that are null or contain no letters get ``und`` with a score of 0, as does every
        text if the model had no training data.
        """
        model = SparkSession.active().sparkContext.broadcast(self)
        classify_udf = make_arrow_udf(
            lambda texts, is_valid: model.value.classify(texts, is_valid),
            "language string, score double",
        )
        return classify_udf(text, _has_letter(text))

    def classify(self, texts: pa.Array, is_valid: pa.BooleanArray) -> pa.StructArray:
        """Predict the language and score for a batch of texts."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            outputs = self._mean_outputs(texts.filter(is_valid).to_pylist())
            valid_mask = is_valid.to_numpy(zero_copy_only=False)
            languages[valid_mask] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[valid_mask] = outputs.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["language", "score"]
        )

    def _mean_outputs(self, texts: list[str]) -> np.ndarray:
        counts = np.array(
            [math.ceil(len(text) / _SEGMENT_CHARACTERS) for text in texts], np.int64
        )
        segments = [
            text[len(text) * index // count : len(text) * (index + 1) // count]
            for text, count in zip(texts, counts.tolist())
            for index in range(count)
        ]
        outputs = self.kernel.products(
            pa.array(segments, pa.string()), self.weights.__getitem__
        )
        return (
            np.add.reduceat(outputs, counts_to_offsets(counts)[:-1]) / counts[:, None]
        )


def fit_language_model(
    documents: DataFrame,
    kernel: SpectrumKernel = SpectrumKernel(),
    landmarks: int = 512,
    max_training_rows: int = 10_000,
    ridge: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Fit a classifier that predicts ``lang`` from ``text``, using rows where both are valid.

    Up to ``max_training_rows`` documents are sampled round-robin across languages in a seeded
    order, so that rare languages are represented. The first ``landmarks`` of them become the
    landmarks. Executors compute the kernel rows and partial sums of the normal equations; only the
    landmark signatures and those sums are collected to the driver.

    Every language needs a landmark, so more languages than ``landmarks`` raises ``ValueError``.
    This also bounds the model size, which is 1 MB per language on each executor.

    Rows with a null id are dropped, and duplicate ids keep the row with the greatest text.
    Other columns are ignored. Empty input produces a model with no languages.
    """
    spark = documents.sparkSession
    labelled = deduplicate_by_id(documents.select("doc_id", "text", "lang"))
    labelled = labelled.filter(col("lang").isNotNull() & _has_letter("text"))
    with workspace(spark) as store:
        sample_ids = _rank_within_language(
            store(labelled.drop("text")), seed, store
        ).limit(max_training_rows)
        sample = store(labelled.join(broadcast(sample_ids.drop("lang")), "doc_id"))
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel(kernel, [], np.zeros((1 << _NGRAM_HASH_BITS, 0)))
        if len(languages) > landmarks:
            raise ValueError(
                f"{len(languages)} languages need more than {landmarks} landmarks."
            )

        landmark_ids = sample.orderBy("turn", "lang").limit(landmarks).select("doc_id")
        signature = make_arrow_udf(kernel.signatures, "binary")("text").alias("bits")
        signatures = (
            sample.join(broadcast(landmark_ids), "doc_id")
            .select("doc_id", signature)
            .toArrow()
        )
        landmark_bits = from_binary_array(
            signatures.sort_by("doc_id")["bits"], np.uint8
        )[0]
        landmark_bits = landmark_bits.reshape(len(signatures), -1)
        gram, rhs = _build_normal_equations(sample, languages, kernel, landmark_bits)

    landmark_kernel = np.array(
        [np.bitwise_count(landmark_bits & bits).sum(axis=1) for bits in landmark_bits],
        np.float64,
    )
    norms = np.sqrt(np.diag(landmark_kernel))
    lhs = (gram + ridge * landmark_kernel) / np.outer(norms, norms)
    coefficients = np.linalg.lstsq(lhs, rhs / norms[:, None], rcond=1e-10)[0]
    weights = np.zeros((1 << _NGRAM_HASH_BITS, len(languages)))
    for bits, row in zip(landmark_bits, coefficients / norms[:, None]):
        weights[np.flatnonzero(np.unpackbits(bits))] += row
    # Fixed-point weights sum exactly in any order, so scores do not depend on batching.
    return LanguageModel(
        kernel, languages, np.ldexp(np.round(np.ldexp(weights, 24)), -24)
    )


def _has_letter(text: Column | str) -> Column:
    return coalesce(regexp_like(text, lit(r"\p{L}")), lit(False))


def _rank_within_language(ids: DataFrame, seed: int, store: Store) -> DataFrame:
    """Order documents by per-language rank (``turn``) without sorting a language in one task."""
    order = ["lang", xxhash64("doc_id", lit(seed)), "doc_id"]
    numbered = with_running_totals(ids, order, store, place=lit(1))
    offsets = store(numbered.groupBy("lang").agg(F.min("place").alias("start")))
    ranked = lookup(numbered, {"lang": offsets}).selectExpr(
        "doc_id", "lang", "place - start AS turn"
    )
    return ranked.orderBy("turn", "lang")


def _build_normal_equations(
    sample: DataFrame,
    languages: list[str],
    kernel: SpectrumKernel,
    landmark_bits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y for one-hot labels Y and kernel rows K not divided by landmark norms."""
    num_landmarks = len(landmark_bits)
    bits_by_ngram = sample.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(
            np.packbits(np.unpackbits(landmark_bits, axis=1), axis=0).T
        )
    )

    def get_landmark_rows(ngram_ids: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            bits_by_ngram.value[ngram_ids], axis=1, count=num_landmarks
        ).astype(np.float32)

    def compute_kernel_rows(texts: pa.Array) -> pa.ListArray:
        kernel_rows = kernel.products(texts, get_landmark_rows)
        return to_list_array(
            kernel_rows.ravel(), np.arange(len(texts) + 1) * num_landmarks
        )

    def compute_partial_sums(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("doc_id")
        kernel_rows = to_padded_matrix(partition["row"], np.float64)
        one_hot = partition["lang"].to_numpy()[:, None] == np.array(languages, object)
        totals = kernel_rows.T @ np.hstack([kernel_rows, one_hot])
        return pa.table({"part": partition["part"][:1], "sums": [totals.tobytes()]})

    partial_sums = (
        sample.select(
            pmod(xxhash64("doc_id"), lit(_AGGREGATION_TASKS)).alias("part"),
            "doc_id",
            "lang",
            make_arrow_udf(compute_kernel_rows, "array<float>")("text").alias("row"),
        )
        .groupBy("part")
        .applyInArrow(compute_partial_sums, "part long, sums binary")
        .toArrow()
        .sort_by("part")
    )
    totals = (
        from_binary_array(partial_sums["sums"], np.float64)[0]
        .reshape(len(partial_sums), num_landmarks, -1)
        .sum(axis=0)
    )
    return totals[:, :num_landmarks], totals[:, num_landmarks:]
