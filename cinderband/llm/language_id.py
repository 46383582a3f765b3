"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from all training documents. The weights are fitted on a bounded sample by
FTRL-Proximal with elastic-net penalties (McMahan et al., "Ad click prediction", 2013): in each
epoch, every shard of the sample trains from the same state in its own task, and Spark averages the
updates. Part of the sample is held out for temperature scaling. Prediction needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count_if,
    exp,
    get,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cinderband.errors import SettingError
from cinderband.llm.arrays import list_array, lists_to_matrix
from cinderband.llm.char_ngrams import BUCKETS, NgramCounter
from cinderband.llm.text import (
    read_text,
    text_slices,
    sanitized_text,
    with_struct_fields,
)
from cinderband.storage.scratch import materialize_with_metric

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_CALIBRATION_FOLDS = 8
_TEMPERATURES = np.geomspace(0.02, 20, 121)


@dataclass(frozen=True)
class FtrlConfig:
    """The learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 penalties for FTRL-Proximal."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from adjusted gradient sums ``z`` and squared gradient sums ``n``.

        A weight is 0 wherever ``|z| <= l1``.
        """
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        state: np.ndarray,
        buckets: np.ndarray,
        features: np.ndarray,
        labels: np.ndarray,
    ):
        """Update ``z`` and ``n`` in place from a mini-batch of features over ``buckets``."""
        z, n = state[:, buckets]
        weights = self.weights(z, n)
        errors = np.exp(_log_softmax(features @ weights))
        errors[np.arange(len(labels)), labels] -= 1
        gradient = features.T @ errors
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        state[:, buckets] = z + gradient - sigma * weights, n + gradient**2


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for language identification.

    ``sample_documents`` bounds the expected sample size and is split equally across languages. Each
    task trains on about ``shard_documents`` documents, in mini-batches of ``batch_documents``.
    """

    longest_ngram: int = 3
    sample_documents: int = 20_000
    shard_documents: int = 2_000
    batch_documents: int = 8
    epochs: int = 3
    ftrl: FtrlConfig = FtrlConfig()


@dataclass(frozen=True)
class LanguageModel:
    """A sparse model. ``weights`` has a row for each of the ``buckets`` not zeroed out by L1."""

    languages: list[str]
    longest_ngram: int
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    The training sample is deduplicated. If there are no valid rows, the model has no languages.
    """
    valid_df = docs.select(sanitized_text().alias("text"), "lang").filter(
        isnotnull("lang")
    )
    valid_df = valid_df.filter(_has_letter())
    lang_counts = dict(
        valid_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise SettingError(f"lang has more than {_MAX_LANGUAGES} values")
    idf = _compute_idf(valid_df, sum(lang_counts.values()), config.longest_ngram)
    model = LanguageModel(
        sorted(lang_counts), config.longest_ngram, idf, np.arange(0), np.zeros((0, 0))
    )
    if not lang_counts:
        return model
    sample_df, train_count = materialize_with_metric(
        _sample_training_data(valid_df, lang_counts, config), count_if("fitted")
    )
    state = np.zeros((2, BUCKETS, len(lang_counts)), np.float32)
    num_shards = max(1, math.ceil(train_count / config.shard_documents))
    for epoch in range(config.epochs):
        _run_epoch(sample_df.filter("fitted"), num_shards, epoch, state, idf, config)
    weights = config.ftrl.weights(*state)
    buckets = np.flatnonzero(weights.any(axis=1))
    model = replace(model, buckets=buckets, weights=weights[buckets])
    return replace(
        model, temperature=_fit_temperature(sample_df.filter("NOT fitted"), model)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its calibrated probability as ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken by language name. Predictions depend only on the text, so
    duplicate rows and rows with a null id are scored like any others.

    Texts are never truncated, and empty input produces empty output. Existing ``lang_pred`` and
    ``score`` columns are overwritten; all other columns pass through.
    """
    unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return with_struct_fields(docs, unknown)
    log_probs = _log_probabilities(docs, model)
    lang = get(
        lit(model.languages), array_position(log_probs, array_max(log_probs)) - 1
    )
    prediction = struct(
        lang.alias("lang_pred"), exp(array_max(log_probs)).alias("score")
    )
    return with_struct_fields(docs, when(_has_letter(), prediction).otherwise(unknown))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _log_probabilities(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def make_predictor():
        local_model = LanguageModel(**broadcast_model.value)
        counter = NgramCounter(local_model.longest_ngram)
        weights = np.pad(local_model.weights, ((1, 0), (0, 0)))
        bucket_to_row = np.zeros(BUCKETS, np.int32)
        bucket_to_row[local_model.buckets] = 1 + np.arange(len(local_model.buckets))

        def predict(texts: pa.StringArray) -> pa.ListArray:
            tfidf = counter(texts).tf_idf(local_model.idf)
            logits = tfidf.sum_rows(
                weights.take(bucket_to_row[tfidf.buckets], 0) * tfidf.values[:, None]
            )
            log_probs = _log_softmax(logits / local_model.temperature)
            return list_array(
                np.full(len(texts), log_probs.shape[1]), log_probs.ravel()
            )

        return predict

    return read_text(make_predictor, "array<double>")


def _compute_idf(docs: DataFrame, num_docs: int, longest_ngram: int) -> np.ndarray:
    """Compute smoothed IDF per bucket. Unseen n-grams get 0 to avoid diluting the known ones."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter(longest_ngram)
        freqs = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for rows in text_slices(batch["text"]):
                np.add.at(freqs, counter(batch["text"][rows]).buckets, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(freqs), "holders": freqs[freqs > 0]}
        )

    partials_df = docs.select("text").mapInArrow(
        count_doc_freqs, "bucket long, holders long"
    )
    buckets, doc_freqs = partials_df.groupBy("bucket").sum("holders").toArrow().columns
    idf = np.zeros(BUCKETS, np.float32)
    idf[buckets.to_numpy()] = 1 + np.log((1 + num_docs) / (1 + doc_freqs.to_numpy()))
    return idf


def _sample_training_data(
    docs: DataFrame, lang_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample ``text`` and ``label`` by language. ``fitted`` is false for the calibration set."""
    languages = sorted(lang_counts)
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    num_docs = get(lit([lang_counts[language] for language in languages]), label)
    is_sampled = pmod(xxhash64("text"), num_docs) < config.sample_documents / len(
        languages
    )
    is_train = (pmod(F.hash("text"), _CALIBRATION_FOLDS) > 0) | (
        num_docs < _CALIBRATION_FOLDS
    )
    sample_df = docs.filter(is_sampled).select(
        "text", label.alias("label"), is_train.alias("fitted")
    )
    return sample_df.distinct()


def _run_epoch(
    train_df: DataFrame,
    num_shards: int,
    epoch: int,
    state: np.ndarray,
    idf: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Train each shard and add the mean update to ``state`` in place.

    Only nonzero entries of the state are broadcast, and only changed entries are collected.
    """
    nonzero = np.flatnonzero(state)
    shape = state.shape
    broadcast_state = train_df.sparkSession.sparkContext.broadcast(
        (nonzero, state.flat[nonzero], idf)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        indices, values, local_idf = broadcast_state.value
        local_state = np.zeros(shape, np.float32)
        counter = NgramCounter(config.longest_ngram)
        local_state.flat[indices] = values
        for batch in (
            shard.sort_by("order").combine_chunks().to_batches(config.batch_documents)
        ):
            tfidf = counter(batch["text"]).tf_idf(local_idf)
            config.ftrl.learn(local_state, *tfidf.dense(), batch["label"].to_numpy())
        local_state.flat[indices] -= values
        changed = np.flatnonzero(local_state)
        return pa.table({"cell": changed, "change": local_state.flat[changed]})

    hashed_df = train_df.withColumn("order", xxhash64(lit(epoch), "text", "label"))
    shards = hashed_df.withColumn("shard", pmod("order", num_shards)).groupBy("shard")
    updates_df = shards.applyInArrow(train_shard, "cell long, change float")
    changed, totals = updates_df.groupBy("cell").sum("change").toArrow().columns
    state.flat[changed.to_numpy()] += totals.to_numpy() / num_shards


def _fit_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss. Labels are smoothed with one pseudocount per
    language, so that an error-free holdout set does not make the model overconfident.
    """
    scored = holdout_df.select(_log_probabilities(holdout_df, model), "label").toArrow()
    count = len(scored)
    num_classes = len(model.languages)
    if not count:
        return 1.0
    logits = lists_to_matrix(scored.column(0), num_classes)
    targets = (count * np.eye(num_classes)[scored["label"].to_numpy()] + 1) / (
        count + num_classes
    )
    return float(
        min(_TEMPERATURES, key=lambda t: -(targets * _log_softmax(logits / t)).sum())
    )
