"""Language identification that combines text evidence with source metadata using Bayes' rule.

    P(language | row)  ∝  P(text | language) · P(declared | language) · P(language | host)

Priors are smoothed hierarchically: host toward domain, domain toward suffix, and suffix toward the corpus. The priors
and the reliability of declared languages are estimated from leave-one-out grouped sums of the text-only posteriors.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup, lookup_join
from reelwise.cluster.scratch import materialize
from reelwise.llm.rows import (
    Batches,
    slice_batches,
    map_batches,
    utf8,
    with_text_columns,
)
from reelwise.llm.texts import Texts, lengths_to_bounds, sums

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Assumed fraction of each language's trigrams that come from names, quotations and the like.
_FOREIGN_SHARE = 0.02
# Prior probability that a declared language is correct.
_DECLARATION_ACCURACY = 0.8
_SPACE = ord(" ")
# Lowercases ASCII letters, preserves non-ASCII bytes and maps everything else to a space.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte).isalpha() else _SPACE
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of hashed byte trigrams, taking 256 kB per language for at most ``MAX_LANGUAGES`` languages.

    The first language is ``und``. Its distribution is uniform, so it scores highest on text that fits no other.
    """

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def evidence(self, texts: Texts) -> dict:
        """Return each text's trigram count and its posterior under a uniform prior, in log and linear scale."""
        trigrams, bounds = _hash_trigrams(texts)
        # Each byte appears in three trigrams, so divide by three to count it once.
        scores = (
            np.stack(
                [
                    sums(log_probs[trigrams], bounds, np.float64)
                    for log_probs in self.log_probabilities
                ],
                axis=1,
            )
            / 3
        )
        scores -= np.logaddexp.reduce(scores, axis=1, keepdims=True)
        return {
            "n_grams": np.diff(bounds),
            "likelihoods": scores.tolist(),
            "own": np.exp(scores).tolist(),
        }


def _hash_trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each letter, and each text's offsets into that array."""
    letters = texts.mapped(_CASE_FOLD_TABLE)
    before = np.insert(letters, 0, _SPACE)
    after = np.append(letters, np.uint8(_SPACE))
    before[texts.bounds] = after[texts.bounds] = _SPACE
    trigrams = (
        before[:-1].astype(np.uint32) << 16 | letters.astype(np.uint32) << 8 | after[1:]
    )
    is_letter = letters != _SPACE
    buckets = trigrams[is_letter] * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), lengths_to_bounds(sums(is_letter, texts.bounds))


def train_trigram_model(docs: DataFrame) -> TrigramModel:
    """Train a model on every ``text`` that has a ``lang`` label. Without labels, the model contains only ``und``."""
    labelled = docs.filter(F.col("lang") != UNDETERMINED)
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def count_trigrams(batches: Batches) -> Batches:
        totals = defaultdict(int)
        for batch in slice_batches(batches):
            for language in pc.unique(batch["lang"]).to_pylist():
                texts = Texts.of(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                totals[language] += np.bincount(
                    _hash_trigrams(texts)[0], minlength=_BUCKETS
                )
        for language, bucket_counts in totals.items():
            buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": (languages.index(language) + 1) * _BUCKETS + buckets,
                    "n": bucket_counts[buckets],
                }
            )

    cell_counts = map_batches(
        labelled.select("lang", utf8().alias("text")),
        count_trigrams,
        "cell long, n long",
    )
    cell_counts = cell_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages) + 1, _BUCKETS))
    counts[0] = 1
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    smoothed = (1 - _FOREIGN_SHARE) * probs + _FOREIGN_SHARE / _BUCKETS
    return TrigramModel([UNDETERMINED, *languages], np.log(smoothed).astype(np.float32))


def declared_language(html: Column) -> Column:
    """Extract the language declared on a page's ``<html>`` element, without its region, or null if there is none."""
    code = F.regexp_extract(
        html, r"""(?i)<html\b[^>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""", 1
    )
    return F.nullif(F.lower(code), F.lit(""))


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    host: Column,
    declared: Column | None = None,
    carry: Sequence[str] | None = None,
    smoothing: float = 8.0,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return the ``carry`` columns (default: all) plus ``language``, its posterior ``confidence``, and ``accepted``.

    ``smoothing`` is the weight of the parent level in each prior, as a pseudocount of rows. A row is accepted if its
    language is determined with at least ``min_confidence``. Text without letters, including null or empty text, is
    ``und`` with confidence 0. A null host or declaration adds no evidence, and ties go to the language that sorts
    first. Texts are not truncated, and all rows are preserved, including duplicates. Output columns overwrite ``carry``
    columns of the same name.
    """
    passthrough_columns = (
        (df if carry is None else df.select(*carry))
        .drop("language", "confidence", "accepted")
        .columns
    )
    inputs = df.select(
        F.struct(*(F.col(f"`{name}`") for name in passthrough_columns)).alias("row"),
        host.cast("string").alias("host"),
        F.lit(declared).cast("string").alias("declared"),
        "text",
    )
    scored = with_text_columns(
        inputs,
        model.evidence,
        "n_grams long, likelihoods array<double>, own array<double>",
    )
    scored = materialize(scored.drop("text"))
    n_languages = len(model.languages)
    posterior_sum = F.array(
        *(F.sum(F.col("own")[index]) for index in range(n_languages))
    )

    soft_counts = materialize(
        scored.filter("n_grams > 0")
        .groupBy("host", "declared")
        .agg(posterior_sum.alias("own"))
    )
    soft_counts = soft_counts.withColumns(
        {"domain": _host_suffix(2), "suffix": _host_suffix(1)}
    )
    hosts = soft_counts.groupBy("host", "domain", "suffix").agg(
        posterior_sum.alias("in_host")
    )
    for level in ("domain", "suffix"):
        hosts = lookup_join(
            hosts,
            soft_counts.groupBy(level).agg(posterior_sum.alias(f"in_{level}")),
            level,
            "left",
        )
    joined = lookup_join(scored, materialize(hosts), "host", "left")
    joined = lookup_join(
        joined,
        soft_counts.groupBy("declared").agg(posterior_sum.alias("so_declared")),
        "declared",
        "left",
    )

    def collect_totals(counts_df: DataFrame) -> Column:
        return F.lit(
            [total or 0.0 for total in counts_df.agg(posterior_sum).first()[0]]
        )

    prior = F.array_repeat(F.lit(1 / n_languages), n_languages)
    for counts in (
        collect_totals(soft_counts),
        F.col("in_suffix"),
        F.col("in_domain"),
        F.col("in_host"),
    ):
        prior = _smooth_counts(_leave_one_out_counts(counts), prior, smoothing)
    languages = F.lit(list(model.languages))
    declared_totals = collect_totals(soft_counts.filter("declared IS NOT NULL"))
    weighted = joined.select(
        "row",
        "n_grams",
        F.zip_with(
            F.zip_with(
                prior,
                _declaration_likelihoods(languages, declared_totals, smoothing),
                lambda p, q: F.log(p * q),
            ),
            "likelihoods",
            lambda metadata_score, text_score: F.exp(metadata_score + text_score),
        ).alias("weights"),
    )
    max_weight = F.array_max("weights")
    has_letters = F.col("n_grams") > 0
    language = F.when(
        has_letters, languages[F.array_position("weights", max_weight) - 1]
    ).otherwise(UNDETERMINED)
    confidence = F.when(
        has_letters, F.round(max_weight / _sum(F.col("weights")), 9)
    ).otherwise(0.0)
    accepted = (F.col("language") != UNDETERMINED) & (
        F.col("confidence") >= min_confidence
    )
    predictions = weighted.select(
        "row.*", language.alias("language"), confidence.alias("confidence")
    )
    return predictions.withColumn("accepted", accepted)


def drop_rejected(
    df: DataFrame, model: TrigramModel, host: Column, **options
) -> DataFrame:
    """Keep the rows that :func:`identify_languages` accepts based on text and host, with their original columns.

    Only a digest of each row is passed through, so the texts are never stored a second time.
    """
    digest = F.md5(F.concat_ws(" ", F.md5(utf8()), host))
    keyed = df.select(
        F.struct("*").alias("row"), "text", host.alias("host"), digest.alias("digest")
    )
    predictions = identify_languages(
        keyed, model, F.col("host"), carry=["digest"], **options
    )
    rejected = Lookup.stored(
        predictions.filter("NOT accepted").select("digest").distinct()
    )
    return rejected.join(keyed, "digest", "left_anti").select("row.*")


def _host_suffix(n_labels: int) -> Column:
    """Return the last ``n_labels`` labels of the hostname, or null if that is the entire hostname."""
    return F.nullif(F.substring_index("host", ".", -n_labels), F.col("host"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _leave_one_out_counts(counts: Column) -> Column:
    return F.zip_with(
        F.coalesce(counts, "own"),
        "own",
        lambda count, row_prob: F.greatest(count - row_prob, F.lit(0.0)),
    )


def _smooth_counts(counts: Column, parent_prior: Column, smoothing: float) -> Column:
    return F.aggregate(
        counts,
        F.lit(smoothing),
        lambda acc, count: acc + count,
        lambda total: F.zip_with(
            counts, parent_prior, lambda count, prob: (count + smoothing * prob) / total
        ),
    )


def _declaration_likelihoods(
    languages: Column, declared_totals: Column, smoothing: float
) -> Column:
    """Estimate P(declared | language) for each language from the rows that have a declaration."""
    error_prob = (1 - _DECLARATION_ACCURACY) / F.size(languages)
    prior = F.transform(
        languages,
        lambda lang: F.when(lang == F.col("declared"), _DECLARATION_ACCURACY).otherwise(
            error_prob
        ),
    )
    match_counts = F.zip_with(
        _leave_one_out_counts(F.col("so_declared")),
        prior,
        lambda count, prob: count + smoothing * prob,
    )
    likelihoods = F.zip_with(
        match_counts,
        _leave_one_out_counts(declared_totals),
        lambda count, total: count / (total + smoothing),
    )
    return F.when(F.col("declared").isNotNull(), likelihoods).otherwise(
        F.transform(languages, lambda _: F.lit(1.0))
    )
