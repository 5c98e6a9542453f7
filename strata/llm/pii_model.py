"""Boosted trees that tell personal data from look-alikes, and the scores from which to redact."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import materialize, text_or_empty
from strata.llm.pii_candidates import CANDIDATE_PATTERNS, find_candidates

_SCORE_STEPS = 100
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiModel:
    """Trees as a SQL expression of ``candidate.features``, and a threshold per kind of span.

    Both are plain data, so a model can be kept as JSON and scores candidates within their row.
    """

    score_sql: str
    thresholds: dict[str, float]

    def selected(self, candidates_col: str) -> Column:
        """Return the spans of candidates that meet their kind's threshold, highest score first."""
        thresholds_sql = ", ".join(
            f"'{kind}', {threshold}D" for kind, threshold in self.thresholds.items()
        )
        scored_span_sql = (
            f"named_struct('score', {self.score_sql}, 'span', candidate.span)"
        )
        accepted = F.expr(
            f"filter(transform(`{candidates_col}`, candidate -> {scored_span_sql}),"
            f" scored -> scored.score >= map({thresholds_sql})[scored.span.kind])"
        )
        return F.sort_array(accepted, asc=False)["span"]


def fit_pii_model(
    labelled_df: DataFrame,
    precision: float = 0.98,
    max_candidates: int = 100_000,
    num_trees: int = 12,
    max_depth: int = 5,
) -> PiiModel:
    """Learn from texts whose personal data is known: a ``text`` column and its true ``spans``.

    A candidate is right if it equals a true span. At most ``max_candidates``, chosen by hash, are
    used. Those of three texts in four fit the trees. The others, which the trees have not seen, set
    each kind's threshold so that its redactions are right with the given ``precision``. A kind that
    cannot reach it, or has no example, is never selected.
    """
    candidates_df = labelled_df.select(
        "text", "spans", F.inline(find_candidates(text_or_empty("text")))
    )
    examples = materialize(
        candidates_df.select(
            "span.kind",
            "features",
            F.array_contains("spans", F.col("span")).eqNullSafe(True).alias("is_right"),
            (F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0).alias("held_out"),
            F.xxhash64("text", "span").alias("ticket"),
        )
        .orderBy("ticket")
        .limit(max_candidates)
    )
    train_df = examples.filter("NOT held_out").select(
        array_to_vector("features").alias("features"),
        F.col("is_right").cast("double").alias("label"),
    )
    if train_df.isEmpty():
        return PiiModel("0D", dict.fromkeys(CANDIDATE_PATTERNS, 2.0))

    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        seed=0,
        checkpointInterval=-1,
    )
    score_sql = build_score_expression(classifier.fit(train_df))
    score_bins = (
        examples.filter("held_out")
        .select("kind", "is_right", F.struct("features").alias("candidate"))
        .groupBy("kind", F.floor(F.expr(score_sql) * _SCORE_STEPS).alias("step"))
        .agg(F.count_if("is_right").alias("right"), F.count("*").alias("seen"))
        .collect()
    )
    thresholds = {
        kind: calibrate_threshold(
            [tuple(row[1:]) for row in score_bins if row.kind == kind], precision
        )
        for kind in CANDIDATE_PATTERNS
    }
    return PiiModel(score_sql, thresholds)


def build_score_expression(model: GBTClassificationModel) -> str:
    """Compile the model to a SQL expression for the positive-class probability."""

    def compile_node(lines: Iterator[str]) -> str:
        line = next(lines)
        if leaf := re.search(r"Predict: (\S+)", line):
            return f"{leaf[1]}D"
        feature, threshold = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        left = compile_node(lines)
        _ = next(lines)
        right = compile_node(lines)
        return f"IF(candidate.features[{feature}] <= {threshold}D, {left}, {right})"

    weighted_trees = (
        f"{weight}D * {compile_node(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )
    return f"1 / (1 + exp(-2 * ({' + '.join(weighted_trees)})))"


def calibrate_threshold(
    score_bins: list[tuple[int, int, int]], precision: float
) -> float:
    """Choose a redaction threshold from (score in percent, positive count, total count) bins.

    Among cutoffs that reach ``precision``, pick the one with the fewest errors and return the
    midpoint of the scores on either side. If none qualifies, return a value above any score.
    """
    sorted_bins = sorted(score_bins, reverse=True)
    next_bin_edges = [score + 1 for score, _, _ in sorted_bins[1:]] + [0]
    threshold = 2.0
    best_gain = 0
    true_positives = 0
    num_selected = 0
    for (score, bin_positives, bin_total), next_bin_edge in zip(
        sorted_bins, next_bin_edges
    ):
        true_positives = true_positives + bin_positives
        num_selected = num_selected + bin_total
        gain = true_positives - (num_selected - true_positives)
        if true_positives >= precision * num_selected and gain > best_gain:
            threshold = (score + next_bin_edge) / 2 / _SCORE_STEPS
            best_gain = gain
    return threshold
