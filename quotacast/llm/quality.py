"""A document classifier trained with co-training (Blum and Mitchell 1998).

One classifier uses the text and another uses the page metadata. Both are first fitted on the labelled
documents. In each subsequent round, each one scores the whole corpus and passes its most confident
predictions to the other as pseudo-labels. Both are calibrated on ground-truth labels only, so a weak
view is never confident and contributes no pseudo-labels. The final score combines their log-odds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast.llm.frames import get_shuffle_partitions, stored
from quotacast.llm.logistic import LogisticModel, fit_calibrated, prior_log_odds
from quotacast.llm.quality_views import (
    NUM_METADATA_FEATURES,
    Lexicon,
    learn_lexicons,
    build_metadata_view,
    count_text_features,
    build_text_view,
)
from quotacast.operators.ranking import top_per_group
from quotacast.session import materialize

_OTHER_VIEW = {"text": "metadata", "metadata": "text"}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    The classifiers are fitted on a deterministic sample of at most ``max_labelled`` labelled documents.
    In round n, each view pseudo-labels up to n * ``examples_per_class`` documents per class with a
    probability of at least ``confidence``. These are reselected from the whole corpus every round, so
    early mistakes can be corrected. Beyond these documents, only ``cue_words`` word hashes per target
    are collected to the driver.
    """

    metadata_columns: tuple[str, ...] = ("source", "lang", "n_chars")
    max_labelled: int = 10_000
    exchanges: int = 3
    examples_per_class: int = 300
    confidence: float = 0.98
    cue_words: int = 2048
    penalty: float = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Calibrated classifiers by target and view. ``pseudo_labels`` counts each one's examples from the other view."""

    lexicons: Sequence[Lexicon]
    metadata_columns: Sequence[str]
    priors: dict[str, float]
    classifiers: dict[tuple[str, str], LogisticModel]
    pseudo_labels: dict[tuple[str, str], int]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``scores`` struct column to ``docs``, replacing any existing column with that name.

        The struct holds the ``text``, ``metadata`` and ``combined`` probabilities for each target.
        Each row is scored independently on its full text; a null text is treated as empty.
        """
        with_views = docs.withColumn(
            "scores", _build_feature_views(docs, self.lexicons, self.metadata_columns)
        )
        return with_views.withColumn("scores", self.scores_of(F.col("scores")))

    def scores_of(self, views: Column) -> Column:
        def predict_probabilities(target: str) -> Column:
            log_odds = {
                view: self.classifiers[target, view].of(views[view])
                for view in _OTHER_VIEW
            }
            # Both views' log-odds include the prior, so subtract it once to avoid double counting.
            log_odds["combined"] = (
                log_odds["text"] + log_odds["metadata"] - self.priors[target]
            )
            return F.struct(
                *(
                    (1 / (1 + F.exp(-value))).alias(name)
                    for name, value in log_odds.items()
                )
            )

        return F.struct(
            *(predict_probabilities(target).alias(target) for target in self.priors)
        )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    training: CoTrainingConfig = CoTrainingConfig(),
) -> tuple[QualityModel, DataFrame]:
    """Return the trained model and ``doc_id, scores`` for every row of ``docs``, matching `QualityModel.score`.

    ``docs`` has ``doc_id, text`` and the metadata columns; ``labels`` has ``doc_id`` and a 0/1 column for
    each target. Other columns are ignored. Labels that are null or conflict across duplicate rows are
    treated as missing, and labels with no matching document are ignored. If either class of a target has
    fewer than two examples, every row gets that target's base rate, which is 0.5 when there are no labels.
    """
    label_sample = F.broadcast(
        materialize(_sample_labels(docs, labels, targets, training.max_labelled))
    )
    lexicons = learn_lexicons(
        docs.select("doc_id", "text").join(label_sample, "doc_id"),
        targets,
        training.cue_words,
    )
    corpus = stored(
        docs.select(
            "doc_id",
            _build_feature_views(docs, lexicons, training.metadata_columns).alias(
                "views"
            ),
        ),
        "views",
    )
    labelled = (
        corpus.join(label_sample, "doc_id")
        .groupBy("doc_id", *targets)
        .agg(F.min("views").alias("views"))
    )
    labelled = labelled.toArrow().sort_by("doc_id")
    unlabelled = corpus.join(label_sample, "doc_id", "left_anti")

    model = _fit_quality_model(labelled, None, lexicons, targets, training)
    for round_number in range(1, training.exchanges + 1):
        pseudo_labelled = _select_confident_examples(
            unlabelled,
            model,
            round_number * training.examples_per_class,
            training.confidence,
        )
        model = _fit_quality_model(
            labelled, pseudo_labelled, lexicons, targets, training
        )
    return model, corpus.select(
        "doc_id", model.scores_of(F.col("views")).alias("scores")
    )


def _build_feature_views(
    docs: DataFrame, lexicons: Sequence[Lexicon], metadata_columns: Sequence[str]
) -> Column:
    return F.struct(
        build_text_view(lexicons).alias("text"),
        build_metadata_view(docs, metadata_columns).alias("metadata"),
    )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, targets: Sequence[str], limit: int
) -> DataFrame:
    def get_consistent_label(target: str) -> Column:
        label = F.col(target).cast("boolean").cast("int")
        return F.when(F.min(label) == F.max(label), F.min(label)).alias(target)

    valid_labels = (
        labels.groupBy("doc_id")
        .agg(*map(get_consistent_label, targets))
        .dropna("all", subset=list(targets))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    return matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def _select_confident_examples(
    unlabelled: DataFrame,
    model: QualityModel,
    max_per_class: int,
    min_confidence: float,
) -> pa.Table:
    """Return ``target, view, label, features`` for each view, from the other view's most confident predictions."""
    predictions = [
        F.struct(
            F.lit(target).alias("target"),
            F.lit(_OTHER_VIEW[view]).alias("view"),
            classifier.of(F.col("views")[view]).alias("odds"),
            F.col("views")[_OTHER_VIEW[view]].alias("features"),
        )
        for (target, view), classifier in model.classifiers.items()
    ]
    scored = unlabelled.select(
        F.xxhash64("doc_id", "views").alias("draw"), F.inline(F.array(*predictions))
    )
    confident = scored.filter(
        F.abs("odds") >= float(np.log(min_confidence / (1 - min_confidence)))
    )
    confident = confident.withColumn("label", (F.col("odds") > 0).cast("int"))
    # Each class covers a large share of the corpus, so avoid skew with a two-stage top-k: per bucket, then per class.
    class_keys = ["target", "view", "label"]
    confidence_order = [F.desc(F.abs("odds")), F.col("draw")]
    bucketed = confident.withColumn(
        "lane", F.spark_partition_id() % get_shuffle_partitions(unlabelled.sparkSession)
    )
    top_per_bucket = top_per_group(
        bucketed, [*class_keys, "lane"], confidence_order, max_per_class
    ).drop("lane", "rank_no")
    top_per_class = top_per_group(
        top_per_bucket, class_keys, confidence_order, max_per_class
    )
    return top_per_class.toArrow().sort_by(
        [("label", "ascending"), ("rank_no", "ascending")]
    )


def _fit_quality_model(
    labelled: pa.Table,
    pseudo_labelled: pa.Table | None,
    lexicons: Sequence[Lexicon],
    targets: Sequence[str],
    training: CoTrainingConfig,
) -> QualityModel:
    feature_counts = {
        "text": count_text_features(lexicons),
        "metadata": NUM_METADATA_FEATURES,
    }
    priors = {}
    classifiers = {}
    pseudo_label_counts = {}
    for target in targets:
        ground_truth = labelled.filter(pc.field(target).is_valid())
        priors[target] = prior_log_odds(ground_truth[target].to_numpy())
        for view, num_features in feature_counts.items():
            features = [
                _build_feature_matrix(
                    pc.struct_field(ground_truth["views"], view), num_features
                )
            ]
            labels = [ground_truth[target].to_numpy()]
            if pseudo_labelled is not None:
                view_examples = pseudo_labelled.filter(
                    (pc.field("target") == target) & (pc.field("view") == view)
                )
                features.append(
                    _build_feature_matrix(view_examples["features"], num_features)
                )
                labels.append(view_examples["label"].to_numpy())
            features = np.concatenate(features)
            labels = np.concatenate(labels)
            classifiers[target, view] = fit_calibrated(
                features, labels, len(ground_truth), training.penalty
            )
            pseudo_label_counts[target, view] = len(labels) - len(ground_truth)
    return QualityModel(
        lexicons, training.metadata_columns, priors, classifiers, pseudo_label_counts
    )


def _build_feature_matrix(features: pa.ChunkedArray, num_features: int) -> np.ndarray:
    features = features.combine_chunks()
    matrix = np.zeros((len(features), num_features), bool)
    matrix[
        features.value_parent_indices().to_numpy(), features.flatten().to_numpy()
    ] = True
    return matrix
