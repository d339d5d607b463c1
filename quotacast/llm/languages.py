"""Language identification with a byte-level convolutional network.

The network classifies fixed-size byte windows that cover the entire text. The text's prediction is
the mean of the window probabilities, weighted by each window's letter count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotacast.llm.byte_network import ByteNetwork
from quotacast.llm.frames import text_or_empty
from quotacast.llm.text_blocks import (
    TextBlock,
    counts_to_offsets,
    apply_text_kernel,
    concat_ranges,
)
from quotacast.operators.joins import broadcast_if_small_with_metrics

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Windows per forward pass; small enough to keep the feature maps in the CPU cache.
_WINDOW_BATCH_SIZE = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    Training uses a random excerpt of ``excerpt_bytes`` from each of at most ``max_documents`` labelled
    texts, roughly balanced across languages. The product of the two bounds the data collected to the driver.
    """

    max_documents: int = 8000
    excerpt_bytes: int = 1024
    window_bytes: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    dimensions: int = 8
    steps: int = 500
    batch_size: int = 64
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork | None
    window_bytes: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score`` to ``docs``, replacing any columns with those names.

        Each prediction uses only the row's full ``text``, so identical texts get the same language. Null
        texts and texts without letters get ``und`` with score 0, as do all texts if the model is untrained.
        Ties are broken by language name in ascending order.
        """
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        prediction = (
            apply_text_kernel(self._predict, "text", "lang_pred string, score double")
            if self.languages
            else unknown
        )
        result = F.when(
            text_or_empty().rlike(_LETTER_PATTERN), F.col("lang_pred")
        ).otherwise(unknown)
        return docs.withColumn("lang_pred", prediction).withColumns(
            {"lang_pred": result.lang_pred, "score": result.score}
        )

    def _predict(self, texts: TextBlock) -> dict:
        # Overlap the windows so that no filter misses an n-gram at a window boundary.
        stride = self.window_bytes - self.network.width + 1
        counts = np.maximum(-(-np.diff(texts.offsets) // stride), 1)
        starts = np.repeat(texts.offsets[:-1], counts) + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        windows = _extract_windows(
            _lowercase_bytes(texts),
            starts,
            np.repeat(texts.offsets[1:], counts) - starts,
            self.window_bytes,
        )
        batches = np.split(
            windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
        )
        probabilities = np.concatenate(
            [self.network.probabilities(batch) for batch in batches]
        )
        letter_counts = (
            (windows >= ord("a")) & (windows <= ord("z")) | (windows >= 0x80)
        ).sum(axis=1)
        scores = np.add.reduceat(
            probabilities * (letter_counts[:, None] + 1e-6),
            counts_to_offsets(counts)[:-1],
        )
        predictions = pa.array(self.languages).take(scores.argmax(axis=1))
        return {
            "lang_pred": predictions,
            "score": scores.max(axis=1) / scores.sum(axis=1),
        }


def train_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate texts count once. The model does not depend on row order or on any other column.
    """
    sample = _sample_excerpts(labelled, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    if not len(languages):
        return LanguageModel((), None, config.window_bytes)
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork.random(
        len(languages), config.widths, config.filters_per_width, config.dimensions, rng
    )
    network.train(
        _generate_batches(
            TextBlock.of(sample["excerpt"].combine_chunks()), labels, config, rng
        ),
        config.steps,
    )
    return LanguageModel(tuple(languages), network, config.window_bytes)


def _sample_excerpts(labelled: DataFrame, config: TrainingConfig) -> pa.Table:
    labelled = labelled.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    content = F.col("text").cast("binary")
    text_hash = F.pmod(F.xxhash64("text", F.lit(config.seed)), F.lit(1 << 52))
    offset = F.pmod(
        text_hash, F.greatest(F.length(content) - config.excerpt_bytes + 1, F.lit(1))
    ).cast("int")
    # A uniform hash scaled to the language's text count approximates the text's rank within that language.
    lang_counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    lang_counts, metrics = broadcast_if_small_with_metrics(
        lang_counts, languages="greatest(count(*), 1)"
    )
    ranked = labelled.join(lang_counts, "lang").withColumn(
        "rank", text_hash / (1 << 52) * F.col("texts")
    )
    sampled = ranked.filter(
        (F.col("rank") < config.max_documents / metrics["languages"])
        & F.col("text").rlike(_LETTER_PATTERN)
    )
    excerpts = sampled.select(
        "rank",
        "lang",
        F.substring(content, offset + 1, config.excerpt_bytes).alias("excerpt"),
    )
    return (
        excerpts.distinct()
        .orderBy("rank", "lang")
        .limit(config.max_documents)
        .toArrow()
    )


def _generate_batches(
    excerpts: TextBlock, labels: np.ndarray, config: TrainingConfig, rng
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their labels indefinitely, truncating about half to mimic short texts."""
    data = _lowercase_bytes(excerpts)
    sizes = np.diff(excerpts.offsets)
    width = config.window_bytes
    while True:
        rows = rng.integers(excerpts.size, size=config.batch_size)
        lengths = np.minimum(
            np.minimum(rng.integers(4, 2 * width, size=len(rows)), width), sizes[rows]
        )
        starts = excerpts.offsets[rows] + rng.integers(sizes[rows] - lengths + 1)
        yield _extract_windows(data, starts, lengths, width), labels[rows]


def _lowercase_bytes(texts: TextBlock) -> np.ndarray:
    """Return the block's bytes with A-Z lowercased and one trailing space appended."""
    return np.frombuffer(texts.data.tobytes().lower() + b" ", np.uint8)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Extract windows of ``width`` bytes at ``starts``, padded with spaces beyond ``lengths``."""
    offsets = np.arange(width)
    windows = data.take(starts[:, None] + offsets, mode="clip")
    windows[offsets >= lengths[:, None]] = ord(" ")
    return windows
