"""A weakly supervised document quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates each function's accuracy from
their agreement (Dawid and Skene, 1979), which gives every document a posterior probability of being good. Those
posteriors are the soft labels for a linear model over hashed features, which then scores all documents.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flowwarden.llm.arrays import (
    GOLDEN_GAMMA,
    list_array_to_matrix,
    mix64,
    sigmoid,
    to_struct_array,
    to_list_array,
    matrix_to_list_array,
)
from flowwarden.llm.frames import sample_by_id
from flowwarden.llm.heuristics import (
    BAD,
    MIN_WORDS,
    GOOD,
    LABELLING_FUNCTIONS,
    SILENT,
    LabellingFunction,
    TextFeatures,
    compute_votes,
)
from flowwarden.llm.words import apply_text_udf
from flowwarden.tasks import pickle_module_by_value
from flowwarden.workspace import step_store

pickle_module_by_value(__name__)

NUM_FEATURES = 1 << 16


@dataclass(frozen=True, eq=False)
class LabelModel:
    """The good-class prior and the vote likelihoods ``chances[class, labeller, vote]`` (class 0 is bad, 1 is good)."""

    good_share: float
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each document is good, given its row of votes."""
        log_likelihood_ratio = np.log(self.chances[1] / self.chances[0])[
            np.arange(votes.shape[1]), votes
        ].sum(axis=1)
        return sigmoid(
            log_likelihood_ratio + np.log(self.good_share / (1 - self.good_share))
        )

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint_bad = self.chances[0] * (1 - self.good_share)
        joint_good = self.chances[1] * self.good_share
        correct = joint_bad[:, BAD] + joint_good[:, GOOD]
        return correct / (correct + joint_bad[:, GOOD] + joint_good[:, BAD])


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear classifier and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def fit_label_model(
    vote_patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation over the distinct vote patterns and their counts.

    The initial posterior decreases with each bad vote, which breaks the symmetry between the classes. Laplace
    smoothing keeps all likelihoods above 0, and abstentions contribute no evidence.
    """
    posterior = 0.3 ** (vote_patterns == BAD).sum(axis=1)
    one_hot_votes = np.eye(3)[vote_patterns]
    for _ in range(max_iterations):
        class_counts = np.stack([1 - posterior, posterior]) * counts
        vote_counts = np.tensordot(class_counts, one_hot_votes, 1) + 1
        vote_counts[..., SILENT] = vote_counts[..., BAD] + vote_counts[..., GOOD]
        model = LabelModel(
            (class_counts[1].sum() + 1) / (counts.sum() + 2),
            vote_counts / vote_counts[..., [SILENT]],
        )
        previous = posterior
        posterior = model.posterior(vote_patterns)
        if np.allclose(previous, posterior, rtol=0, atol=1e-7):
            break
    return model


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in COO format: text indices, feature indices and values. Duplicate entries are additive.

    Words and word shapes are weighted by relative frequency, dampened for short texts. One additional feature encodes
    how repetitive the text is.
    """
    features = TextFeatures(texts)
    repetition_hashes = mix64(
        (features.repeated_triples() * 10 + 1).astype(np.uint64) * GOLDEN_GAMMA
    )
    hashes = np.concatenate([features.hashes, features.shapes(), repetition_hashes])
    rows = np.concatenate([features.owners, features.owners, np.arange(len(texts))])
    weights = 1 / (features.words.counts + MIN_WORDS)[features.owners]
    return (
        rows,
        (hashes & NUM_FEATURES - 1).view(np.int64),
        np.concatenate([weights, weights, np.ones(len(texts))]),
    )


def _build_training_examples(
    labels: LabelModel,
    labellers: tuple[LabellingFunction, ...],
    vector: pa.StructType,
    texts: pa.Array,
) -> pa.Array:
    rows, columns, values = _extract_features(texts)
    flat_indices, inverse = np.unique(
        rows * NUM_FEATURES + columns, return_inverse=True
    )
    lengths = np.bincount(flat_indices // NUM_FEATURES, minlength=len(texts))
    sparse_vectors = to_struct_array(
        type=np.zeros(len(texts), np.int8),
        size=np.full(len(texts), NUM_FEATURES, np.int32),
        indices=to_list_array((flat_indices % NUM_FEATURES).astype(np.int32), lengths),
        values=to_list_array(np.bincount(inverse, values), lengths),
    )
    return to_struct_array(
        features=sparse_vectors.cast(vector),
        good=labels.posterior(compute_votes(texts, labellers)),
    )


def train(
    docs: DataFrame,
    labellers: tuple[LabellingFunction, ...] = LABELLING_FUNCTIONS,
    sample_size: int = 10_000,
) -> QualityModel:
    """Fit the label model to the votes on all documents, and the classifier to a sample of at most ``sample_size``.

    Only the distinct vote patterns, at most ``3 ** len(labellers)``, are collected to the driver. If no document has
    an id, the classifier has zero weights and bias.
    """
    votes = apply_text_udf(
        lambda texts: matrix_to_list_array(compute_votes(texts, labellers)),
        "array<tinyint>",
    )
    pattern_counts = (
        docs.select(votes.alias("votes"))
        .groupBy("votes")
        .count()
        .orderBy("votes")
        .toArrow()
    )
    vote_patterns = (
        list_array_to_matrix(pattern_counts["votes"])
        if len(pattern_counts)
        else np.empty((0, len(labellers)), np.int8)
    )
    labels = fit_label_model(vote_patterns, pattern_counts["count"].to_numpy())

    sampled_ids = broadcast(sample_by_id(docs.select("doc_id"), sample_size))
    sample = docs.select("doc_id", "text").join(sampled_ids, "doc_id", "semi")
    schema = StructType().add("features", VectorUDT()).add("good", "double")
    example = apply_text_udf(
        partial(
            _build_training_examples, labels, labellers, to_arrow_type(VectorUDT())
        ),
        schema,
    )
    with step_store(docs.sparkSession) as store:
        # Expand each soft label into a positive and a negative example, weighted by the posterior.
        examples = store(
            sample.select(example.alias("example"))
            .selectExpr(
                "example.features",
                "stack(2, 1D, example.good, 0D, 1 - example.good) AS (label, weight)",
            )
            .where("weight > 1e-3")
        )
        if examples.isEmpty():
            return QualityModel(labels, np.zeros(NUM_FEATURES), 0.0)
        classifier = LogisticRegression(
            weightCol="weight", regParam=0.01, elasticNetParam=0.2, maxIter=30
        ).fit(examples)
    return QualityModel(labels, classifier.coefficients.toArray(), classifier.intercept)


def quality(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that the whole text is good. Null texts and texts without words score 0."""
    weights, bias = model.weights, model.bias

    def score(texts: pa.Array) -> pa.Array:
        rows, columns, values = _extract_features(texts)
        has_words = np.bincount(rows) > 1
        return pa.array(
            has_words * sigmoid(bias + np.bincount(rows, values * weights[columns]))
        )

    return apply_text_udf(score, "double", text)
