"""Toxic passage detection using maximal-scoring segments of token log-odds, with calibrated document scores.

Labelled documents are used to estimate the toxic-versus-clean log-odds of each informative token, under a Dirichlet
prior. All other tokens share one slightly negative score. A linear scan then finds every maximal segment of a text, so
a short toxic passage isn't averaged away in a long document. An extreme-value distribution, fitted on clean text, tests
segments for significance given the text's length and combines them; isotonic regression maps that to a probability.

The distribution and the calibration curve are fitted on out-of-fold scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksentry.llm.arrays import (
    flatten_lists,
    batch_by_weight,
    to_list_array,
    lengths_to_run_ids,
    run_offsets,
    slice_batches_by_bytes,
)
from ticksentry.llm.corpus import doc_id, sanitized_text
from ticksentry.llm.segments import ChanceSegments, find_maximal_segments
from ticksentry.llm.words import (
    Words,
    to_code_points,
    hash_strings,
    letters_only,
    hash_shingles,
)
from ticksentry.operators.joins import lookup_join
from ticksentry.workspace import Snapshot

DEFAULT_THRESHOLD = 0.3
NUM_FOLDS = 4
STEM_CHARS = 4
_FAMILY_SHINGLE_WORDS = 5
# Token scores are quantised to this unit, so that sums are exact and no score depends on its position in a batch.
_SCORE_UNIT = 2.0**-16
_PREDICTION_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Attributes:
        max_examples: Maximum number of labelled documents to train on. Those with the lowest id hashes are sampled.
        max_tokens: Maximum lexicon size. The most informative tokens are kept.
        prior_share: The Dirichlet prior's weight on the pooled token frequencies, as a fraction of a class's counts.
        prior_count: Additional uniform pseudo-count for every token.
        prior_tokens: Prior expected number of informative tokens. Log-odds are weighted by the resulting posterior
            probability that their token is informative.
        min_log_odds: Minimum absolute log-odds for a token to count as informative.
        significance: Maximum p-value, under the clean-text null model, for a passage to be reported.
    """

    max_examples: int = 500_000
    max_tokens: int = 500_000
    prior_share: float = 0.01
    prior_count: float = 1.0
    prior_tokens: float = 10.0
    min_log_odds: float = 1.0
    significance: float = 0.05


def _hash_tokens(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, two rows of vocabulary hashes (whole word and stem), and each word's vocabulary index.

    The stem, a fixed-length prefix, lets the model generalise to unseen inflections.
    """
    words = Words.of(*to_code_points(texts, letters_only))
    vocab, vocab_indices = words.vocabulary()
    stem_hashes = ~hash_strings(
        [word[: STEM_CHARS * words.codes.itemsize] for word in vocab]
    )
    return (
        words,
        np.stack([hash_strings(vocab), stem_hashes]).view(np.int64),
        vocab_indices,
    )


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the informative tokens, their log-odds, and the background log-odds for all other tokens."""

    tokens: np.ndarray
    log_odds: np.ndarray
    background: float

    def segments(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """Return per-text word counts and segment offsets, and each maximal segment's start, end and log-odds."""
        words, hashes, vocab_indices = _hash_tokens(texts)
        positions = np.searchsorted(self.tokens, hashes)
        in_lexicon = np.append(self.tokens, 0)[positions] == hashes
        scores = np.where(
            in_lexicon, np.append(self.log_odds, 0)[positions], self.background
        ).mean(axis=0)
        text_ids, starts, ends, totals = find_maximal_segments(
            np.floor(scores / _SCORE_UNIT)[vocab_indices], words.offsets
        )
        text_starts = words.text_starts[text_ids]
        spans = {
            "start": words.starts[starts] - text_starts,
            "end": words.ends[ends - 1] - text_starts,
        }
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return (
            np.diff(words.offsets),
            offsets,
            spans | {"log_odds": totals * _SCORE_UNIT},
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores in clean text, and the calibration curve's knots."""

    lexicon: Lexicon
    chance: ChanceSegments
    curve: tuple[np.ndarray, np.ndarray]
    significance: float

    def _judge(self, texts: pa.Array) -> pa.Array:
        lengths, offsets, segments = self.lexicon.segments(texts)
        evidence = _compute_log_evidence(
            self.chance, segments["log_odds"], offsets, lengths
        )
        # Reserve 1% of the score to break ties between texts on the same step of the calibration curve.
        score = 0.99 * np.interp(evidence, *self.curve) - 0.01 * np.expm1(-evidence)
        normalized_scores = self.chance.surprise(
            segments["log_odds"], np.repeat(lengths, np.diff(offsets))
        )
        segments["p_value"] = self.chance.p_value(normalized_scores)
        significant = np.flatnonzero(segments["p_value"] <= self.significance)
        passages = pa.record_batch(segments).to_struct_array().take(significant)
        columns = [
            score,
            to_list_array(passages, np.searchsorted(significant, offsets)),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "passages"])

    def verdict(self) -> Column:
        """Return a struct of the text's ``score`` (0 to 1) and significant ``passages``, with code point offsets."""

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            slices = slice_batches_by_bytes([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [self._judge(chunk["text"]) for chunk in slices] or [self._judge(texts)]
            )

        return predict(sanitized_text())


def _compute_log_evidence(
    null_model: ChanceSegments,
    scores: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    return np.log1p(
        [
            null_model.evidence(scores[start:end], length)
            for start, end, length in zip(offsets, offsets[1:], lengths)
        ]
    )


def _with_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each text's MinHash as ``family``, shared by duplicates and most near-duplicates; null without shingles."""
    for batch in slice_batches_by_bytes(batches):
        words = Words.of(*to_code_points(batch["text"], letters_only))
        hashes = hash_shingles(words.hashes(), _FAMILY_SHINGLE_WORDS).view(np.int64)
        spans = zip(words.offsets, words.offsets[1:] - _FAMILY_SHINGLE_WORDS + 1)
        yield batch.append_column(
            "family",
            pa.array(
                [
                    hashes[start:end].min() if start < end else None
                    for start, end in spans
                ],
                "int64",
            ),
        )


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` labelled ids with the lowest hashes. Only about twice that many are ever sorted."""
    valid_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    hash_fraction = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    num_ids = valid_labels.agg(F.approx_count_distinct("doc_id")).first()[0]
    candidates = (
        valid_labels.filter(hash_fraction * num_ids <= 2 * sample_size + 100)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return candidates.orderBy(hash_fraction, "doc_id").limit(sample_size)


def _build_training_examples(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Deduplicate the labelled texts and assign folds. Duplicates would make a text's rare words look informative."""
    labelled = lookup_join(
        docs.select(doc_id(), sanitized_text()), sample, ["doc_id"], salt_by=["text"]
    )
    hashed = labelled.select("toxic", "text").mapInArrow(
        _with_minhash, "toxic int, text string, family long"
    )
    dedup_key = F.coalesce("family", F.xxhash64("text")).alias("family")
    deduplicated = hashed.groupBy(dedup_key, "toxic").agg(F.min("text").alias("text"))
    return deduplicated.select(
        F.pmod(F.xxhash64("family"), F.lit(NUM_FOLDS)).alias("fold"), "toxic", "text"
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> pa.Table:
    """Count each token's document frequency per combination of fold and class (``cell``)."""
    words, hashes, vocab_indices = _hash_tokens(batch["text"])
    tokens, token_ids = np.unique(hashes, return_inverse=True)
    token_doc_pairs = np.sort(
        (
            token_ids[:, vocab_indices] << 32
            | lengths_to_run_ids(np.diff(words.offsets))
        ).ravel()
    )
    token_doc_pairs = token_doc_pairs[run_offsets(token_doc_pairs)[:-1]]
    cell = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy())[
        token_doc_pairs & 0xFFFFFFFF
    ]
    counts = np.bincount((token_doc_pairs >> 32) * 2 * NUM_FOLDS + cell)
    nonzero = np.flatnonzero(counts)
    return pa.table(
        {
            "token": tokens[nonzero // (2 * NUM_FOLDS)],
            "cell": nonzero % (2 * NUM_FOLDS),
            "texts": counts[nonzero],
        }
    )


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for tables in batch_by_weight(
        map(_count_document_frequencies, slice_batches_by_bytes(batches)), len, 1 << 19
    ):
        sums = (
            pa.concat_tables(tables)
            .group_by(["token", "cell"], use_threads=False)
            .aggregate([("texts", "sum")])
        )
        yield from sums.rename_columns({"texts_sum": "texts"}).to_batches()


def _aggregate_token_counts(examples: DataFrame) -> DataFrame:
    """Return one row per token with its clean and toxic document frequencies in each fold.

    Tokens in only one or two texts are dropped: they carry no signal, and one text full of them would skew class totals.
    """
    counts = examples.mapInArrow(
        _count_partition_tokens, "token long, cell long, texts long"
    )
    cell_sums = [
        F.sum(F.when(F.col("cell") == cell, F.col("texts")).otherwise(0))
        for cell in range(2 * NUM_FOLDS)
    ]
    cell_columns = [
        cell_sum.alias(f"cell_{cell}") for cell, cell_sum in enumerate(cell_sums)
    ]
    return (
        counts.groupBy("token")
        .agg(*cell_columns, F.sum("texts").alias("texts"))
        .filter("texts > 2")
    )


def _build_lexicon(
    counts: DataFrame, totals: list[int], folds: list[int], config: TrainingConfig
) -> Lexicon:
    """Build a lexicon from the given folds. ``totals`` holds the per-cell totals followed by the vocabulary size."""
    class_totals = [sum(totals[2 * fold + label] for fold in folds) for label in (0, 1)]
    if not all(class_totals):
        return Lexicon(np.zeros(0, np.int64), np.zeros(0), -_SCORE_UNIT)
    observed = [
        sum(F.col(f"cell_{2 * fold + label}") for fold in folds) for label in (0, 1)
    ]
    shares = [total / sum(class_totals) for total in class_totals]
    expected = [share * sum(observed) for share in shares]
    priors = [
        config.prior_share * mean + config.prior_count * share
        for mean, share in zip(expected, shares)
    ]
    log_p_clean, log_p_toxic = (
        F.log((count + prior) / total)
        for count, prior, total in zip(observed, priors, class_totals)
    )
    log_likelihood_ratio = sum(
        F.when(count > 0, count * F.log(count / mean)).otherwise(0)
        for count, mean in zip(observed, expected)
    )
    posterior = 1 / (
        1 + totals[-1] / config.prior_tokens * F.exp(-log_likelihood_ratio)
    )
    scored = counts.withColumns(
        {
            "log_odds": log_p_toxic - log_p_clean,
            "support": log_likelihood_ratio,
            "belief": posterior,
        }
    )
    informative = scored.filter(
        (F.col("belief") > 0.01) & (F.abs("log_odds") >= config.min_log_odds)
    )
    top_tokens = informative.orderBy(F.desc("support"), "token").limit(
        config.max_tokens
    )

    columns = (
        top_tokens.select("token", "log_odds", "belief", *observed)
        .toArrow()
        .sort_by("token")
        .columns
    )
    tokens, log_odds, posterior, *lexicon_counts = (
        column.to_numpy() for column in columns
    )
    clean_background, toxic_background = (
        (total - posterior @ count + 1) / (total + 1)
        for total, count in zip(class_totals, lexicon_counts)
    )
    background = min(math.log(toxic_background / clean_background), -_SCORE_UNIT)
    return Lexicon(
        tokens, posterior * log_odds + (1 - posterior) * background, background
    )


def _score_out_of_fold_segments(
    examples: DataFrame, lexicons: list[Lexicon]
) -> DataFrame:
    """Score each example's segments with the lexicon trained without its fold."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            for fold, lexicon in enumerate(lexicons):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                lengths, offsets, segments = lexicon.segments(held_out["text"])
                scores = to_list_array(segments["log_odds"], offsets)
                yield pa.record_batch(
                    {"toxic": held_out["toxic"], "words": lengths, "scores": scores}
                )

    return examples.mapInArrow(
        score_partition, "toxic int, words long, scores array<double>"
    )


def _fit_isotonic_curve(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool-adjacent-violators algorithm and return its knots.

    Four clean pseudo-observations with zero evidence keep a model with very few examples from flagging everything.
    """
    levels, level_ids, counts = np.unique(
        np.append(evidence, [0] * 4), return_inverse=True, return_counts=True
    )
    blocks = []
    for level, count, positives in zip(
        levels, counts, np.bincount(level_ids, np.append(labels, [0] * 4))
    ):
        start = level
        while blocks and blocks[-1][3] * count >= positives * blocks[-1][2]:
            start, _, prev_count, prev_positives = blocks.pop()
            count = count + prev_count
            positives = positives + prev_positives
        blocks.append((start, level, count, positives))
    blocks = np.array(blocks)
    return blocks[:, :2].ravel(), np.repeat(blocks[:, 3] / blocks[:, 2], 2)


def _calibrate(
    segment_scores: DataFrame,
) -> tuple[ChanceSegments, tuple[np.ndarray, np.ndarray]]:
    clean_totals = segment_scores.filter("toxic = 0").selectExpr(
        "sum(words)",
        "sum(size(scores))",
        "sum(aggregate(scores, 0d, (total, score) -> total + score))",
    )
    null_model = ChanceSegments.fit(*(total or 0 for total in clean_totals.first()))

    def compute_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = _compute_log_evidence(
                null_model, *flatten_lists(batch["scores"]), batch["words"].to_numpy()
            )
            yield pa.record_batch({"evidence": evidence, "toxic": batch["toxic"]})

    evidence_table = segment_scores.mapInArrow(
        compute_evidence, "evidence double, toxic int"
    ).toArrow()
    return null_model, _fit_isotonic_curve(
        evidence_table["evidence"].to_numpy(), evidence_table["toxic"].to_numpy()
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model using only the texts in ``docs`` that appear in ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    Label rows containing a null are ignored, and an id with conflicting labels counts as toxic. Without examples of
    both classes no token is informative and all texts get the same score; with no toxic example that score is low.
    """
    with Snapshot(_sample_labels(labels, config.max_examples)) as sample, Snapshot(
        _build_training_examples(docs, sample)
    ) as examples:
        with Snapshot(_aggregate_token_counts(examples)) as counts:
            totals_row = counts.agg(
                *[F.sum(f"cell_{cell}") for cell in range(2 * NUM_FOLDS)], F.count("*")
            ).first()
            totals = [total or 0 for total in totals_row]
            training_folds = [
                [fold for fold in range(NUM_FOLDS) if fold != held_out]
                for held_out in range(NUM_FOLDS + 1)
            ]
            *fold_lexicons, full_lexicon = (
                _build_lexicon(counts, totals, folds, config)
                for folds in training_folds
            )
        with Snapshot(
            _score_out_of_fold_segments(examples, fold_lexicons)
        ) as segment_scores:
            return ToxicityModel(
                full_lexicon, *_calibrate(segment_scores), config.significance
            )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and significant ``passages`` for each row, without truncating texts or shuffling.

    The score depends only on the text. A null or empty text has no passages and gets the zero-evidence score.
    Ids may be null or duplicated, an empty input gives an empty result, and other columns are ignored.
    """
    return docs.select(doc_id(), model.verdict().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.verdict()["score"] < threshold)
