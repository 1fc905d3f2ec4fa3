"""Toxicity scoring with a recurrent network that is trained on labeled documents and scores each text in full.

Labels apply to whole documents, but the cause may be one word in thousands. Training therefore mirrors inference
and uses each document's highest-scoring window. Embeddings are initialized from how strongly each word and
character n-gram is associated with the label, using counts precomputed in Spark. All weights are then trained
jointly.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickmill.llm import gru
from wickmill.llm.batches import iter_chunks, map_texts, broadcast_object
from wickmill.llm.documents import repartition_if_small, text_bytes
from wickmill.llm.toxicity_model import Embedding, ToxicityModel, TokenizedTexts
from wickmill.operators.joins import union_all
from wickmill.scratch import temporary_table

THRESHOLD = 0.5
_WILSON_Z = 4.0
_MIN_DOCUMENTS = 2


class ToxicityTrainingConfig(NamedTuple):
    """Sampling limits and hyperparameters for training the toxicity model.

    Each class is sampled, without truncating texts, until it reaches ``rows_per_class`` or ``bytes_per_class``.
    Training runs ``steps`` batches of ``batch_rows`` rows, or more if needed to cover every sampled text in full.
    A small class is oversampled to fill its half of each batch, until ``bytes_per_class`` bytes have been read.
    """

    rows_per_class: int = 4000
    bytes_per_class: int = 24 << 20
    vocabulary_size: int = 1 << 15
    steps: int = 120
    batch_rows: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.5
    seed: int = 0


def _sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    """Sample deduplicated ``toxic``, ``text`` rows per class, taking the lowest ``draw`` (a seeded hash of the ID)."""
    labeled_df = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(config.seed)))
    )
    sampled_ids_df = union_all(
        labeled_df.filter(condition).orderBy("draw").limit(config.rows_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    return (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(sampled_ids_df), "doc_id")
        .groupBy("toxic", "draw")
        .agg(F.max("text").alias("text"))
        .groupBy("toxic", "text")
        .agg(F.min("draw").alias("draw"))
        .withColumn(
            "bytes",
            F.sum(F.octet_length("text")).over(
                Window.partitionBy("toxic").orderBy("draw")
            ),
        )
        .filter(F.col("bytes") - F.octet_length("text") < config.bytes_per_class)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        tokenized = TokenizedTexts(chunk["text"].to_pylist())
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        for kind, features in enumerate(
            zip(*map(tokenized.features_of, range(len(chunk))))
        ):
            keys, key_indices, doc_counts = np.unique(
                np.concatenate(features), return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                key_indices,
                np.repeat(is_toxic, [len(doc_keys) for doc_keys in features]),
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "kind": np.full(len(keys), kind),
                    "key": keys,
                    "documents": doc_counts,
                    "toxic": toxic_counts,
                }
            )


def _log_odds_lower_bound(
    toxic_counts: np.ndarray, doc_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Return the Wilson lower bound on each feature's increase in log-odds over the prior, floored at 0."""
    z_squared = _WILSON_Z**2
    margin = _WILSON_Z * np.sqrt(
        toxic_counts * (doc_counts - toxic_counts) / doc_counts + z_squared / 4
    )
    toxic_rate = np.maximum(
        (toxic_counts + z_squared / 2 - margin) / (doc_counts + z_squared), prior
    )
    return np.log(toxic_rate / (1 - toxic_rate) * (1 - prior) / prior)


def _build_embeddings(
    sample_df: DataFrame, prior: float, vocabulary_size: int, rng: np.random.Generator
) -> Iterator[Embedding]:
    """Yield the word embedding, then the character n-gram embedding, for the sample's most frequent features."""
    counts_df = (
        repartition_if_small(sample_df)
        .mapInArrow(_count_features, "kind long, key long, documents long, toxic long")
        .groupBy("kind", "key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
    )
    with temporary_table(
        counts_df.filter(F.col("documents") >= _MIN_DOCUMENTS)
    ) as features_df:
        for kind in range(2):
            ranked_df = features_df.filter(F.col("kind") == kind).orderBy(
                F.desc("toxic"), F.desc("documents"), "key"
            )
            _, keys, toxic_counts, doc_counts = (
                column.to_numpy()
                for column in ranked_df.limit(vocabulary_size).toArrow().columns
            )
            yield Embedding(
                keys, _log_odds_lower_bound(toxic_counts, doc_counts, prior), rng
            )


def _build_minibatches(
    text_sizes: np.ndarray,
    targets: np.ndarray,
    config: ToxicityTrainingConfig,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Return the row indices for each training step, spreading full shuffled epochs of each class across the steps."""
    classes = [np.flatnonzero(targets == label) for label in np.unique(targets)]
    half_batch = config.batch_rows // 2
    class_samples = []
    samples_per_class = max([config.steps * half_batch, *map(len, classes)])
    for class_rows in classes:
        target_epochs, max_epochs = -(
            -samples_per_class // len(class_rows)
        ), config.bytes_per_class // max(1, text_sizes[class_rows].sum())
        class_samples.append(
            np.concatenate(
                [
                    rng.permutation(class_rows)
                    for _ in range(max(1, min(target_epochs, max_epochs)))
                ]
            )
        )
    num_steps = min([samples_per_class // half_batch, *map(len, class_samples)])
    return [
        np.concatenate(splits)
        for splits in zip(*(np.array_split(rows, num_steps) for rows in class_samples))
    ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train the model on a bounded sample of the documents in ``labels`` (``doc_id``, ``toxic``).

    The sample and the model depend on the seed, not on how the input is partitioned. Labels with a null in either
    column are ignored, and a document with conflicting labels is treated as toxic. If several texts share an ID,
    only one is used. With no labels, the model keeps its initial weights and gives every text a low score.
    """
    rng = np.random.default_rng(config.seed)
    with temporary_table(_sample_labeled_docs(docs, labels, config)) as sample_df:
        sample_table = sample_df.toArrow().sort_by("draw")
        texts = sample_table["text"].to_pylist()
        targets = sample_table["toxic"].to_numpy().astype(np.float32)
        prior = (targets.sum() + 1) / (len(targets) + 2)
        model = ToxicityModel(
            *_build_embeddings(sample_df, prior, config.vocabulary_size, rng), rng
        )
    optimizer = gru.Adam(model.weights)
    batches = _build_minibatches(
        np.array([len(text) for text in texts]), targets, config, rng
    )
    for step, batch in enumerate(batches):
        lr_scale = 1 - step / len(batches)
        gradients = model.learn(
            [texts[row] for row in batch],
            targets[batch],
            lr_scale * config.embedding_rate,
            rng,
        )
        optimizer.step(gradients, lr_scale * config.rate)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``worst_window_start`` (a word index) for every row.

    Scores depend only on the text, and no shuffle is needed. Null and empty texts are scored as a single empty
    window. If several windows tie for the highest score, the first is reported. The size of the broadcast model
    is determined by its vocabulary.
    """
    get_model = broadcast_object(docs.sparkSession, model)

    def score_batch(texts: list[bytes]) -> dict[str, np.ndarray]:
        scores, starts = get_model().score(texts)
        return {
            "score": scores,
            "predicted": (scores >= THRESHOLD).astype(np.int32),
            "worst_window_start": starts,
        }

    return map_texts(
        docs, score_batch, "score double, predicted int, worst_window_start long"
    )
