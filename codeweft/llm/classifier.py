"""A fastText-style text classifier: mean-pooled subword embeddings with a softmax output layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016. It is
trained on a bounded sample of labelled documents and then scores a corpus in one pass.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.llm.columns import text_or_empty
from codeweft.llm.subwords import SubwordHasher
from codeweft.llm.words import iter_batch_slices, get_run_offsets
from codeweft.operators.ordering import total, with_running_aggregates
from codeweft.storage.scratch import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample limits.

    The sample stays within both ``max_examples`` and ``max_bytes``; texts are never truncated.
    """

    max_examples: int = 6000
    max_bytes: int = 20 << 20
    classes: int = 2
    dimensions: int = 16
    epochs: int = 12
    embedding_rate: float = 16.0
    output_rate: float = 0.05
    subwords: SubwordHasher = SubwordHasher()
    seed: int = 0


@dataclass(frozen=True)
class TextClassifier:
    subwords: SubwordHasher
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs_df: DataFrame, label: int = 1) -> DataFrame:
        """Add a ``score`` column with the probability of ``label``, based only on the full text.

        Identical texts get identical scores. A text that is null or has no words is scored by the
        bias alone. Each text must fit in a Python worker's memory.
        """
        # Averaging commutes with the output layer, so tasks need one logit per bucket and class.
        logits = np.ascontiguousarray((self.embeddings @ self.output).T)
        broadcast_logits = docs_df.sparkSession.sparkContext.broadcast(logits)
        subwords, bias = self.subwords, self.bias

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            mean_logits = np.zeros((len(texts), len(bias)))
            for chunk in iter_batch_slices(texts):
                mean_logits[chunk] = _mean_logits(
                    texts[chunk], subwords, broadcast_logits.value
                )
            return pa.array(_softmax(mean_logits + bias)[:, label])

        return docs_df.withColumn("score", predict_proba(F.make_valid_utf8("text")))


def _mean_logits(
    texts: pa.Array, subwords: SubwordHasher, logits: np.ndarray
) -> np.ndarray:
    sums = np.zeros((len(texts), len(logits)))
    feature_counts = np.zeros(len(texts))
    for buckets, counts in subwords.features(texts):
        has_features = counts > 0
        offsets = get_run_offsets(counts)[has_features]
        for label, bucket_logits in enumerate(logits):
            sums[has_features, label] += np.add.reduceat(
                bucket_logits.take(buckets), offsets
            )
        feature_counts += counts
    return sums / np.maximum(feature_counts, 1)[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> TextClassifier:
    """Train a classifier to predict ``label_col``, a zero-based class index, from document text.

    ``labels_df`` is joined to ``docs_df`` on ``doc_id``. Null, out-of-range and conflicting labels
    are ignored, and duplicate texts count once. With no examples, all classes are equally likely.
    Training is deterministic.
    """
    sample = (
        sample_training_data(docs_df, labels_df, label_col, training)
        .toArrow()
        .sort_by("draw")
    )
    texts = sample["text"].combine_chunks()
    bags = [
        bag
        for chunk in iter_batch_slices(texts)
        for bag in _build_feature_bags(texts[chunk], training.subwords)
    ]
    return _fit_sgd(bags, sample["label"].to_numpy(), training)


def sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, training: TrainingConfig
) -> DataFrame:
    """Sample ``text`` and ``label`` rows by hash, within the limits set by ``training``."""
    int_labels_df = labels_df.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    consistent_labels_df = (
        int_labels_df.where(F.col("label").between(0, training.classes - 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
    )
    seed = F.lit(training.seed)
    sampled_labels_df = materialize(
        consistent_labels_df.join(docs_df.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64(seed, "doc_id"))
        .limit(training.max_examples)
    )

    texts_df = docs_df.select(
        "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
    )
    examples_df = materialize(
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .where(F.octet_length("text") <= training.max_bytes)
        .select("text", "label", F.xxhash64(seed, "text", "label").alias("draw"))
        .distinct()
    )
    sizes_df = examples_df.select("draw", F.octet_length("text").alias("size"))
    running_totals_df = with_running_aggregates(
        sizes_df, [], ["draw"], taken=total(F.lit(1)), used=total(F.col("size"))
    )
    within_limits_df = running_totals_df.where(
        (F.col("taken") < training.max_examples)
        & (F.col("used") + F.col("size") <= training.max_bytes)
    )
    return examples_df.join(F.broadcast(within_limits_df), "draw", "left_semi")


def _build_feature_bags(
    texts: pa.Array, subwords: SubwordHasher
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct hash buckets and their relative frequencies."""
    feature_groups = [
        np.split(bucket_ids, np.cumsum(counts))
        for bucket_ids, counts in subwords.features(texts)
    ]
    bags = []
    for text_idx in range(len(texts)):
        features = np.concatenate(
            [np.empty(0, np.uint32), *(group[text_idx] for group in feature_groups)]
        )
        buckets, counts = np.unique(features, return_counts=True)
        bags.append((buckets, (counts / max(len(features), 1)).astype(np.float32)))
    return bags


def _fit_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    training: TrainingConfig,
) -> TextClassifier:
    """Minimise cross-entropy with per-example SGD, decaying the learning rates linearly to zero."""
    rng = np.random.default_rng(training.seed)
    # Initialise embeddings to zero so that features unseen in training favour no class.
    embeddings = np.zeros((training.subwords.buckets, training.dimensions), np.float32)
    output_weights = rng.normal(size=(training.dimensions, training.classes)).astype(
        np.float32
    )
    bias = np.zeros(training.classes, np.float32)

    example_order = [
        idx for _ in range(training.epochs) for idx in rng.permutation(len(bags))
    ]
    for step, idx in enumerate(example_order):
        buckets, frequencies = bags[idx]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ output_weights + bias)
        error[labels[idx]] -= 1
        error *= 1 - step / len(example_order)
        vectors -= np.outer(
            frequencies, training.embedding_rate * (output_weights @ error)
        )
        embeddings[buckets] = vectors
        output_weights -= training.output_rate * np.outer(mean_embedding, error)
        bias -= training.output_rate * error
    return TextClassifier(training.subwords, embeddings, output_weights, bias)
