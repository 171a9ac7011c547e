"""A quality classifier using kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the model is linear and its normal
equations can be summed across partitions. Labels are mean-centered, so a text unlike any training example gets an
average score. Isotonic regression then maps scores to the fraction of good documents. It is fitted on leave-one-out
scores, which have a closed form for ridge regression, so all labels can be used for both training and calibration
without label leakage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, stddev_pop

from heliofleet.llm.arrays import BatchIterator, sum_over_partitions
from heliofleet.llm.document_statistics import STATISTICS, document_statistics
from heliofleet.llm.words import limit_arrow_batch_size
from heliofleet.toolkit.joins import lookup_join
from heliofleet.workspace import materialize, scratch_scope

# Equal-width bins for calibrating ridge scores. Out-of-range scores fall into the outermost bins.
CALIBRATION_BINS = 400
CALIBRATION_RANGE = (-1, 1)
# Lower bound on the standard deviation used for scaling, so a near-constant statistic cannot dominate the kernel.
MIN_FEATURE_SPREAD = 0.1


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features approximating ``exp(-|x - y|**2 / (2 * bandwidth**2))`` on standardised rows."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, n_features: int, bandwidth: float, seed: int
    ) -> "FourierFeatures":
        """Sample random frequencies.

        Each frequency yields a sine and a cosine feature, which approximates the kernel better than random phases.
        """
        frequencies = np.random.default_rng(seed).normal(
            0, 1 / bandwidth, (len(stddevs), n_features // 2)
        )
        return cls(frequencies / stddevs[:, None])

    @property
    def size(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        angles = (
            statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
            @ self.frequencies
        )
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityClassifier:
    """Ridge regression ``weights`` with a monotonic calibration curve defined by ``knots`` and ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: str = "text") -> Column:
        """Return the probability that the full text in a column is good quality. Null text is scored as empty."""

        def predict_proba(statistics: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(statistics) @ self.weights,
                    self.knots,
                    self.probabilities,
                )
            )

        return arrow_udf(predict_proba, "double")(document_statistics(text))


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 4.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier on every row of ``doc_id, text`` that has a ``quality`` of 0 or 1 in ``labels``.

    Null ids and null labels are skipped, multiple labels for one id are averaged, and duplicate documents each count
    as an example. Other columns are ignored. If all labels are equal, the model always predicts that value; with no
    labels, including for empty input, it predicts 0.5. Texts with identical statistics get the same score, and long
    text is not truncated.
    """
    limit_arrow_batch_size(documents.sparkSession)
    doc_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    with scratch_scope(documents.sparkSession):
        labelled = lookup_join(
            documents.select("doc_id", "text"),
            doc_labels,
            ["doc_id"],
            "inner",
            spread=None,
        )
        examples = materialize(
            labelled.select(document_statistics().alias("statistics"), "label"),
            "examples",
        )
        stddev_aggs = [stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS))]
        mean_label, *stddevs = examples.agg(avg("label"), *stddev_aggs).first()
        examples = examples.withColumn("target", col("label") - (mean_label or 0))
        stddevs = np.array([max(stddev or 0, MIN_FEATURE_SPREAD) for stddev in stddevs])
        features = FourierFeatures.draw(stddevs, n_features, bandwidth, seed)
        gram, moments = _build_normal_equations(examples, features)
        # Avoid LU decomposition: it deadlocks in some OpenBLAS builds after the process forks to start Spark.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
        weights = inverse @ moments
        return QualityClassifier(
            features,
            weights,
            *fit_isotonic_regression(
                *_bin_leave_one_out_scores(examples, features, inverse, weights)
            )
        )


def filter_by_quality_score(
    documents: DataFrame, classifier: QualityClassifier, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``, with their columns unchanged."""
    return documents.filter(classifier.score() >= min_score)


def fit_isotonic_regression(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on bins sorted by score and return each pool's mean score and mean label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, score_sums, label_sums])[counts > 0]:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools or [[1, 0, 0.5]])
    return score_sums / counts, label_sums / counts


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    def sum_cross_products(batches: BatchIterator) -> np.ndarray:
        total = np.zeros((features.size, features.size + 1))
        for batch in batches:
            feature_matrix = features(batch["statistics"])
            total += feature_matrix.T @ np.column_stack(
                [feature_matrix, batch["target"].to_numpy()]
            )
        return total

    equations = sum_over_partitions(
        examples, sum_cross_products, features.size, features.size + 1
    )
    return equations[:, :-1], equations[:, -1]


def _bin_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Bin the leave-one-out scores and return the example count, score sum and label sum for each bin."""
    bin_edges = np.linspace(*CALIBRATION_RANGE, CALIBRATION_BINS + 1)[1:-1]

    def compute_histogram(batches: BatchIterator) -> np.ndarray:
        total = np.zeros((3, CALIBRATION_BINS))
        for batch in batches:
            feature_matrix, labels = (
                features(batch["statistics"]),
                batch["label"].to_numpy(),
            )
            leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
            scores = (
                feature_matrix @ weights - leverage * batch["target"].to_numpy()
            ) / (1 - leverage)
            bin_indices = np.searchsorted(bin_edges, scores)
            total += [
                np.bincount(bin_indices, values, CALIBRATION_BINS)
                for values in (None, scores, labels)
            ]
        return total

    return sum_over_partitions(examples, compute_histogram, 3, CALIBRATION_BINS)
