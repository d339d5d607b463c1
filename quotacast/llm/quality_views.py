"""Text and metadata feature views for training the quality classifier.

A view is a sparse list of the indices of a document's active binary features. The text view uses
only the text, and the metadata view uses only the other columns.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quotacast.functions.frames import aggregate
from quotacast.llm.text_blocks import (
    TextBlock,
    group_values_by_row,
    offsets_to_row_indices,
    apply_text_kernel,
)
from quotacast.llm.words import NON_ALPHANUMERIC, Words, mix64
from quotacast.session import materialize

NUM_METADATA_FEATURES = 128

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "".join(char for char in string.punctuation if char not in ".,"),
    "\n",
)
# Every shape metric is a ratio, binarized into one feature per threshold.
_RATIO_THRESHOLDS = np.array([0.005, 0.02, 0.05, 0.08, 0.12, 0.2, 0.35, 0.5, 0.7, 0.9])
_REPETITION_NGRAM_SIZES = (1, 2, 5)
_NUM_SHAPE_FEATURES = len(_RATIO_THRESHOLDS) * (
    len(_BYTE_CLASSES) + len(_REPETITION_NGRAM_SIZES) + 3
)
# Predictive words are bucketed into lexicons by log-odds shift. Each lexicon has one feature per hit threshold.
_LOG_ODDS_THRESHOLDS = (1.5, 3.0)
_LEXICON_HIT_THRESHOLDS = np.array([1, 2, 4, 8])
# False discoveries allowed per clearly significant word.
_FALSE_DISCOVERY_RATE = 0.25
# Number of top-scoring words per target that also get their own single-word lexicon.
_NUM_SINGLE_WORD_LEXICONS = 32

# Hashes of words that predict the same class of one target with similar strength.
Lexicon = np.ndarray


def count_text_features(lexicons: Sequence[Lexicon]) -> int:
    return _NUM_SHAPE_FEATURES + len(lexicons) * len(_LEXICON_HIT_THRESHOLDS)


def build_text_view(lexicons: Sequence[Lexicon]) -> Column:
    """Build features from text shape (character classes, word lengths, repetition) and lexicon hit counts."""

    def extract_features(texts: TextBlock) -> dict:
        words = Words.of(texts, NON_ALPHANUMERIC)
        hashes = words.hashes()
        row_indices = offsets_to_row_indices(words.offsets)
        ratios = [
            *_compute_byte_class_ratios(texts),
            *_compute_word_ratios(words, hashes, row_indices),
        ]
        hit_counts = _count_lexicon_hits(
            lexicons, hashes.view(np.int64), row_indices, texts.size
        )
        masks = [ratio[:, None] > _RATIO_THRESHOLDS for ratio in ratios] + [
            count[:, None] >= _LEXICON_HIT_THRESHOLDS for count in hit_counts
        ]
        return {
            "features": group_values_by_row(*np.nonzero(np.hstack(masks)), texts.size)
        }

    return apply_text_kernel(extract_features, "text", "features array<int>").features


def build_metadata_view(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Build one hashed feature per column. Numbers are bucketed on a log scale, and null is its own category."""
    values = [
        (
            F.floor(F.log2(F.abs(F.col(name).cast("double")) + 1))
            if isinstance(field.dataType, NumericType)
            else name
        )
        for name, field in zip(columns, docs.select(*columns).schema)
    ]
    hashed = (
        F.pmod(F.xxhash64(F.lit(name), value), F.lit(NUM_METADATA_FEATURES))
        for name, value in zip(columns, values)
    )
    return F.array_distinct(F.array(*hashed).cast("array<int>"))


def learn_lexicons(
    labelled_df: DataFrame,
    targets: Sequence[str],
    max_words_per_target: int,
    min_doc_freq: int = 3,
) -> list[Lexicon]:
    """Select the most predictive words for each binary target column and pool them by direction and strength.

    To be pooled, a word must pass a likelihood-ratio test (Dunning 1993) corrected for multiple comparisons.
    The threshold drops as more words pass, as in false discovery rate control.
    """

    def extract_distinct_words(texts: TextBlock) -> dict:
        words = Words.of(texts, NON_ALPHANUMERIC)
        return {
            "words": [
                np.unique(doc_hashes)
                for doc_hashes in np.split(
                    words.hashes().view(np.int64), words.offsets[1:-1]
                )
            ]
        }

    words = apply_text_kernel(extract_distinct_words, "text", "words array<long>").words
    tokenized_df = labelled_df.select(
        F.array(*targets).alias("labels"), words.alias("words")
    )
    # Append a null sentinel word to each text so the same aggregation also computes the totals.
    occurrences_df = tokenized_df.selectExpr(
        "posexplode(labels) AS (target, label)", "explode(words || array(NULL)) AS word"
    )
    counts_df = aggregate(
        occurrences_df,
        ["target", "word"],
        "count(label) AS texts",
        "sum(label) AS positive",
    )
    counts_df = materialize(counts_df.filter(F.col("texts") >= min_doc_freq))
    totals_df = aggregate(
        counts_df, ["target"], "max(texts)", "max(positive)", "count(*)"
    )
    lexicons = []
    for target, num_labelled, num_positive, num_tests in sorted(totals_df.collect()):
        if 0 < num_positive < num_labelled:
            scored_df = _score_words(
                counts_df.filter(f"target = {target} AND word IS NOT NULL"),
                num_labelled,
                num_positive,
            )
            top_words = (
                scored_df.orderBy(F.desc("gain"), "word")
                .limit(max_words_per_target)
                .toArrow()
            )
            lexicons += _pool_into_lexicons(
                *(column.to_numpy() for column in top_words), num_tests
            )
    return lexicons


def _score_words(
    counts_df: DataFrame, num_labelled: int, num_positive: int
) -> DataFrame:
    """Return each ``word`` with its log-likelihood gain (``gain``) and log-odds shift (``lean``)."""

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0.0)
            for count in (positives, total - positives)
        )

    base_rate = num_positive / num_labelled
    positives = F.col("positive")
    total = F.col("texts")
    gain = (
        log_likelihood(positives, total)
        + log_likelihood(num_positive - positives, num_labelled - total)
        - log_likelihood(F.lit(num_positive), F.lit(num_labelled))
    )
    log_odds_shift = F.log(
        (positives + base_rate)
        / (total - positives + 1 - base_rate)
        * (1 - base_rate)
        / base_rate
    )
    return counts_df.select("word", gain.alias("gain"), log_odds_shift.alias("lean"))


def _pool_into_lexicons(
    words: np.ndarray, gains: np.ndarray, log_odds_shifts: np.ndarray, num_tests: int
) -> list[Lexicon]:
    max_false_discoveries = max(
        1.0, _FALSE_DISCOVERY_RATE * (gains > math.log(num_tests)).sum()
    )
    buckets = (
        np.sign(log_odds_shifts)
        * np.searchsorted(_LOG_ODDS_THRESHOLDS, np.abs(log_odds_shifts))
        * (gains > math.log(num_tests / max_false_discoveries))
    )
    return [
        *words[:_NUM_SINGLE_WORD_LEXICONS, None],
        *(words[buckets == bucket] for bucket in np.unique(buckets) if bucket),
    ]


def _count_lexicon_hits(
    lexicons: Sequence[Lexicon],
    hashes: np.ndarray,
    row_indices: np.ndarray,
    num_rows: int,
) -> list[np.ndarray]:
    """Count the distinct words from each lexicon in each text."""
    lexicon_hashes = np.unique(np.concatenate([hashes[:0], *lexicons]))
    # A lookup table on the low 16 hash bits filters out nearly all words before the exact membership test.
    prefilter = np.zeros(1 << 16, bool)
    prefilter[lexicon_hashes.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
    hits = candidates[np.isin(hashes[candidates], lexicon_hashes)]
    row_indices, word_indices = np.divmod(
        np.unique(
            row_indices[hits] * len(lexicon_hashes)
            + np.searchsorted(lexicon_hashes, hashes[hits])
        ),
        len(lexicon_hashes),
    )
    return [
        np.bincount(
            row_indices[np.isin(lexicon_hashes[word_indices], lexicon)],
            minlength=num_rows,
        )
        for lexicon in lexicons
    ]


def _compute_byte_class_ratios(texts: TextBlock) -> list[np.ndarray]:
    class_by_byte = {
        ord(char): class_id
        for class_id, chars in enumerate(_BYTE_CLASSES, 1)
        for char in chars
    }
    class_ids = np.frombuffer(
        texts.data.tobytes().translate(
            bytes(class_by_byte.get(i, 0) for i in range(256))
        ),
        np.uint8,
    )
    return [
        _fraction_per_row(class_ids == class_id, texts.offsets)
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]


def _compute_word_ratios(
    words: Words, hashes: np.ndarray, row_indices: np.ndarray
) -> list[np.ndarray]:
    """Compute per-text ratios of short words, long words, consecutive duplicate words and repeated n-grams."""
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    ratios = [
        _fraction_per_row(mask, words.offsets)
        for mask in (words.lengths <= 3, words.lengths > 20, repeats_previous)
    ]
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for n in range(1, max(_REPETITION_NGRAM_SIZES) + 1):
        num_ngrams = len(hashes[n - 1 :])
        ngram_hashes[:num_ngrams] += hashes[n - 1 :] * (
            row_indices[n - 1 :] == row_indices[:num_ngrams]
        )
        ngram_hashes = mix64(ngram_hashes)
        if n in _REPETITION_NGRAM_SIZES:
            # Pack the row index into the high bits so sorting makes duplicate n-grams adjacent within each text.
            sorted_keys = np.sort(
                row_indices.astype(np.uint64) << 40 | ngram_hashes >> 24
            )
            ratios.append(
                _fraction_per_row(
                    np.append(False, sorted_keys[1:] == sorted_keys[:-1]), words.offsets
                )
            )
    return ratios


def _fraction_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.maximum(
        np.diff(offsets), 1
    )
