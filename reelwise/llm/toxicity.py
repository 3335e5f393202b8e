"""Toxicity classification with multiple-instance learning: sentence scores are learned from document-level labels.

A sentence's probability is a logistic function of its features (``cues``: words and word prefixes), or 0 if it has
none. Sentences are combined per document with a noisy-OR, whose small leak term accounts for all other causes:

    P(toxic) = 1 - (1 - leak) * prod(1 - p(sentence))
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import lookup_join
from reelwise.cluster.scratch import Scratch
from reelwise.cluster.settings import core_count
from reelwise.functions.arrays import locate, run_starts, to_matrix, to_vectors
from reelwise.llm.rows import (
    Batches,
    slice_batches,
    map_batches,
    total,
    utf8,
    with_text_columns,
)
from reelwise.llm.texts import (
    ALPHANUMERIC,
    NOT_SPACE,
    Texts,
    lengths_to_bounds,
    byte_class,
    mix64,
    uint64_windows,
    sums,
)

_SENTENCE_ENDS = byte_class(b".!?")
_STEM_BYTES = (4, 6)
# Minimum likelihood-ratio statistic by which a feature's toxic document rate must exceed the corpus base rate.
_MIN_EVIDENCE = 10.0
# L1 penalty on the weights, and the mean and precision of the Gaussian priors on the bias and leak log odds.
_SPARSITY = 0.3
_PRIOR_LOG_ODDS = np.array([-7.0, -4.0])
_PRIOR_PRECISION = np.array([2.0, 0.5])
_STEPS = 500
# Training has converged once the log posterior stays within this tolerance for this many steps.
_CALM_RANGE, _CALM_STEPS = 0.1, 10


@dataclass(frozen=True)
class NoisyOrModel:
    """Feature fingerprints and their weights, plus the sentence bias and the leak as log odds."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 1_000_000
) -> NoisyOrModel:
    """Train on the documents that have ``(doc_id, toxic)`` rows in ``labels``, using text features only.

    Texts are deduplicated. Every feature that passes selection gets a weight, fitted on all labelled texts. If texts
    plus feature occurrences total at most ``max_examples``, training runs on the driver; otherwise each step is a
    distributed pass. Both produce the same model.

    Null labels and ids are ignored, and conflicting labels for an id or a text resolve to toxic. Unless both classes
    are present, no features are selected and every text gets the same score.
    """
    with Scratch(docs.sparkSession) as scratch:
        doc_labels = (
            labels.filter("toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.expr("max(int(toxic) > 0) AS toxic"))
        )
        texts = docs.select("doc_id", utf8().alias("text"))
        joined = lookup_join(texts, scratch.store(doc_labels), "doc_id", hot_keys=False)
        labelled = scratch.store(
            joined.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        cues = _select_informative_features(labelled)
        bags = with_text_columns(
            labelled, partial(_build_bags, cues=cues), "sizes binary, cues binary"
        )
        *weights, bias, leak = _fit(
            _make_loss_fn(scratch.store(bags.drop("text")), max_examples), len(cues)
        )
    is_active = np.array(weights) > 0
    return NoisyOrModel(cues[is_active], np.array(weights)[is_active], bias, leak)


def with_toxicity(
    docs: DataFrame, model: NoisyOrModel, threshold: float = 0.3
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1, and the ``offending`` sentences with their byte ranges and scores.

    A sentence is flagged if it reaches ``threshold``, or has the highest score in a document that does. Null and empty
    texts score the leak probability. Rows are scored independently, so null ids and duplicate rows are preserved.
    Existing columns with the output names are replaced.
    """
    schema = "score double, offending array<struct<start long, end long, score double, sentence string>>"
    return with_text_columns(
        docs, partial(_score_texts, model=model, threshold=threshold), schema
    )


def _extract_candidate_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and fingerprint of every word and word prefix."""
    words = texts.lowered().words(ALPHANUMERIC)
    prefixes = uint64_windows(words.data)[words.starts]
    offsets = [words.starts]
    fingerprints = [words.fingerprints()]
    for n_bytes in _STEM_BYTES:
        long_enough = words.ends - words.starts >= n_bytes
        offsets.append(words.starts[long_enough])
        fingerprints.append(mix64(prefixes[long_enough] << (64 - 8 * n_bytes)))
    return np.concatenate(offsets), np.concatenate(fingerprints)


def _select_informative_features(labelled: DataFrame) -> np.ndarray:
    n_docs, n_toxic = labelled.selectExpr("count(*)", "count_if(toxic)").first()
    if n_toxic in (0, n_docs):
        return np.zeros(0, np.int64)

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            texts, is_toxic = Texts.of(batch["text"]), np.array(batch["toxic"])
            offsets, fingerprints = _extract_candidate_features(texts)
            encoded = pa.array(fingerprints).dictionary_encode()
            doc_idx = np.searchsorted(texts.bounds, offsets, "right") - 1
            pairs = np.sort(
                encoded.indices.to_numpy().astype(np.int64) * len(texts) + doc_idx
            )
            feature_idx, doc_idx = np.divmod(pairs[run_starts(pairs)], len(texts))
            counts = [
                np.bincount(idx, minlength=len(encoded.dictionary))
                for idx in (feature_idx, feature_idx[is_toxic[doc_idx]])
            ]
            yield pa.record_batch([encoded.dictionary, *counts], ["cue", "n", "bad"])

    counts = map_batches(
        labelled.select("text", "toxic"),
        count_doc_frequencies,
        "cue long, n long, bad long",
    )
    counts = counts.groupBy("cue").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    n = F.col("n")
    n_pos = F.col("bad")
    base_rate = n_toxic / n_docs
    g_stat = 2 * (
        n_pos * F.log(n_pos / n / base_rate)
        + F.coalesce((n - n_pos) * F.log((1 - n_pos / n) / (1 - base_rate)), F.lit(0))
    )
    selected = counts.filter((n_pos > n * base_rate) & (g_stat >= _MIN_EVIDENCE))
    return np.sort(selected.select("cue").toArrow()["cue"].to_numpy())


def _extract_sentence_features(
    texts: Texts, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sentence boundaries as byte offsets, and distinct (sentence, feature) index pairs sorted by sentence."""
    is_end = texts.data == ord("\n")
    is_end[1:] |= texts.mapped(_SENTENCE_ENDS)[:-1] & ~texts.mapped(NOT_SPACE)[1:]
    sentence_bounds = np.union1d(np.flatnonzero(is_end) + 1, texts.bounds)
    offsets, fingerprints = _extract_candidate_features(texts)
    feature_idx = locate(cues, pa.array(fingerprints))
    sentence_idx = (
        np.searchsorted(sentence_bounds, offsets[feature_idx >= 0], "right") - 1
    )
    return sentence_bounds, *np.divmod(
        np.unique(sentence_idx * len(cues) + feature_idx[feature_idx >= 0]), len(cues)
    )


def _build_bags(texts: Texts, cues: np.ndarray) -> dict:
    """Pack each text's feature indices, grouped by sentence, and the group sizes as int32 bytes for cheap scans."""
    sentence_bounds, sentence_idx, feature_idx = _extract_sentence_features(texts, cues)
    starts = run_starts(sentence_idx)
    bounds = np.searchsorted(sentence_bounds[sentence_idx], texts.bounds)

    def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
        return Texts(values.astype(np.int32).view(np.uint8), 4 * bounds).column()

    sizes = np.diff(starts, append=len(feature_idx))
    return {
        "sizes": to_binary_column(sizes, np.searchsorted(starts, bounds)),
        "cues": to_binary_column(feature_idx, bounds),
    }


def _compute_gradient_and_loss(batches: Batches, values: np.ndarray) -> np.ndarray:
    """Return the gradient of the bags' negative log-likelihood w.r.t. weights, bias and leak, followed by the loss."""
    result = np.zeros(len(values) + 1)
    leak_hazard = np.logaddexp(0, values[-1])
    for batch in slice_batches(batches, "cues"):
        is_toxic = np.array(batch["toxic"], bool)
        packed_sizes = Texts.of(batch["sizes"])
        sizes = packed_sizes.data.view(np.int32)
        bounds = packed_sizes.bounds // 4
        feature_idx = Texts.of(batch["cues"]).data.view(np.int32).astype(np.intp)
        # The hazard is -log(1 - p), which is additive over a document's sentences.
        hazards = np.logaddexp(
            0,
            values[-2]
            + sums(values[feature_idx], lengths_to_bounds(sizes), np.float64),
        )
        doc_hazards = leak_hazard + sums(hazards, bounds, np.float64)
        doc_grads = np.where(
            is_toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1.0
        )
        sentence_grads = np.repeat(doc_grads, np.diff(bounds)) * -np.expm1(-hazards)
        losses = np.where(is_toxic, -np.log(-np.expm1(-doc_hazards)), doc_hazards)
        result[:-3] += np.bincount(
            feature_idx, np.repeat(sentence_grads, sizes), len(values) - 2
        )
        result[-3:] += (
            sentence_grads.sum(),
            doc_grads.sum() * -np.expm1(-leak_hazard),
            losses.sum(),
        )
    return result


def _make_loss_fn(
    bags: DataFrame, max_examples: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Bind :func:`_compute_gradient_and_loss` to ``bags``, collected once if small and otherwise scanned per call."""
    if total(bags, F.expr("length(cues) div 4 + 1")) <= max_examples:
        return partial(
            _compute_gradient_and_loss, bags.toArrow().combine_chunks().to_batches()
        )
    coalesced = bags.coalesce(core_count(bags.sparkSession))

    def evaluate_distributed(values: np.ndarray) -> np.ndarray:
        def evaluate_partition(batches: Batches) -> Batches:
            yield pa.record_batch(
                {"terms": to_vectors(_compute_gradient_and_loss(batches, values)[None])}
            )

        return to_matrix(
            map_batches(coalesced, evaluate_partition, "terms array<double>").toArrow()[
                "terms"
            ]
        ).sum(axis=0)

    return evaluate_distributed


def _fit(loss_fn: Callable[[np.ndarray], np.ndarray], n_features: int) -> np.ndarray:
    """Return the MAP estimate of the weights, bias and leak, using Rprop with non-negative weights."""
    params = np.append(np.ones(n_features), _PRIOR_LOG_ODDS)
    losses = []
    step_sizes = np.full(len(params), 0.1)
    last_signs = np.zeros(len(params))
    for _ in range(_STEPS):
        grad_and_loss = loss_fn(params)
        prior_diff = params[-2:] - _PRIOR_LOG_ODDS
        losses.append(
            grad_and_loss[-1]
            + _SPARSITY * params[:n_features].sum()
            + _PRIOR_PRECISION @ prior_diff**2 / 2
        )
        if len(losses) >= _CALM_STEPS and np.ptp(losses[-_CALM_STEPS:]) < _CALM_RANGE:
            break
        gradient = grad_and_loss[:-1] + np.append(
            np.full(n_features, _SPARSITY), _PRIOR_PRECISION * prior_diff
        )
        sign_agreement = np.sign(gradient) * last_signs
        step_sizes = (
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1)
        ).clip(1e-4, 0.3)
        last_signs = np.sign(gradient) * (sign_agreement >= 0)
        params -= step_sizes * last_signs
        params[:n_features] = params[:n_features].clip(min=0)
    return params


def _score_texts(texts: Texts, model: NoisyOrModel, threshold: float) -> dict:
    sentence_bounds, sentence_idx, feature_idx = _extract_sentence_features(
        texts, model.cues
    )
    sentence_idx, inverse = np.unique(sentence_idx, return_inverse=True)
    hazards = np.logaddexp(
        0,
        model.bias
        + np.bincount(inverse, model.weights[feature_idx], len(sentence_idx)),
    )
    doc_idx = np.searchsorted(texts.bounds, sentence_bounds[sentence_idx], "right") - 1
    doc_scores = -np.expm1(
        -np.logaddexp(0, model.leak) - np.bincount(doc_idx, hazards, len(texts))
    )

    sentence_scores = -np.expm1(-hazards)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_idx, sentence_scores)
    is_flagged = (sentence_scores >= threshold) | (
        sentence_scores == max_scores[doc_idx]
    ) & (doc_scores[doc_idx] >= threshold)
    offending = [[] for _ in doc_scores]
    for sentence, doc, score in zip(
        sentence_idx[is_flagged], doc_idx[is_flagged], sentence_scores[is_flagged]
    ):
        start, end = sentence_bounds[sentence : sentence + 2]
        sentence_text = texts.data[start:end].tobytes().decode(errors="replace").strip()
        offending[doc].append(
            (start - texts.bounds[doc], end - texts.bounds[doc], score, sentence_text)
        )
    return {"score": doc_scores, "offending": offending}
