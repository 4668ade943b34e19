"""A positive-unlabelled (PU) toxicity classifier trained on confirmed toxic documents and an unlabelled corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rand, size

from soundloom.limits import MAX_COLLECTED_VALUES
from soundloom.llm.arrays import mix64, find_run_starts
from soundloom.llm.batches import (
    Columns,
    entries,
    group_into_lists,
    per_text,
    flat_map_texts,
    share,
    slice_batches,
    text_bytes,
)
from soundloom.llm.documents import with_struct_fields
from soundloom.llm.pu_learning import (
    SparseExamples,
    Population,
    WeightedExamples,
    fit_weights,
)
from soundloom.llm.words import NORMALIZE_TABLE, WordBatch
from soundloom.workspace import Materializer, scratch

# Byte prefixes act as language-agnostic stems, so inflected forms of a word share features.
_STEM_BYTES = (4, 5, 6, 8)

# One-sided significance level for feature selection. Under the null hypothesis, twice the
# log-likelihood ratio (LLR) is approximately the square of a standard normal variable.
_SIGNIFICANCE_LEVEL = 0.001
_MIN_LOG_LIKELIHOOD_RATIO = NormalDist().inv_cdf(_SIGNIFICANCE_LEVEL) ** 2 / 2

# The risk is non-convex and flat once its negative part is clipped, so initialisation matters. A feature's
# initial weight is large enough to classify a text on its own only if its LLR far exceeds the maximum
# expected by chance across all candidates. Regularization is in units of the risk of one confirmed text.
_START_WEIGHT = 6.0
_START_BIAS = -4.0
_HALF_SURPRISE = 15.0
_REGULARIZATION = 0.003


@dataclass
class Vocabulary:
    """An indexed set of features, which are hashes of words and word stems."""

    features: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def examples(self, texts: pa.Array) -> SparseExamples:
        """Convert texts to sparse vectors of sublinear term frequencies, ``1 + log(count)``."""
        rows, features = _extract_features(texts)
        columns = self._index.get_indexer(features)
        in_vocabulary = np.flatnonzero(columns >= 0)
        packed_keys = np.sort(rows[in_vocabulary] << 32 | columns[in_vocabulary])
        run_starts = find_run_starts(packed_keys)
        values = 1 + np.log(np.diff(run_starts, append=len(packed_keys)))
        return SparseExamples(
            len(texts),
            packed_keys[run_starts] >> 32,
            packed_keys[run_starts] & 0xFFFFFFFF,
            values,
        )


@dataclass
class ToxicityModel:
    """A linear classifier with one weight per vocabulary feature, followed by a bias term."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def score(
        self, docs: DataFrame, text_col: str = "text", out: str = "score"
    ) -> DataFrame:
        """Add a document-level toxicity score from 0 to 1, where 0.5 or higher means likely toxic.

        Preserves all rows, including duplicates, and does not shuffle. Null and empty texts get the
        lowest score, as do texts with no matching features.
        """
        broadcast_model = share(docs.sparkSession, self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return {
                out: broadcast_model.value.vocabulary.examples(
                    batch["text"]
                ).probabilities(broadcast_model.value.weights)
            }

        return with_struct_fields(
            docs, per_text(score_batch, {out: "double"}, text_bytes(text_col))
        )


def fit_toxicity(
    confirmed: DataFrame,
    corpus: DataFrame,
    prior: float,
    text_col: str = "text",
    max_confirmed: int = 20_000,
) -> ToxicityModel:
    """Fit a model on ``confirmed`` toxic texts and an unlabelled ``corpus`` whose toxic fraction is ``prior``.

    No negative labels are required. Words and stems that occur in at least two confirmed texts are
    counted across the corpus. Those that are clearly over twice as frequent in the confirmed texts,
    with an excess significant at the 0.1% level, are selected, with no cap on the number of features.
    Weights are fitted by minimising the non-negative PU risk over the full corpus and a uniform sample
    of at most ``max_confirmed`` confirmed texts.

    Null texts are treated as empty, and rows are not deduplicated. If either input is empty, the
    model classifies every text as non-toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must be between 0 and 1")
    confirmed, corpus = (
        df.select(text_bytes(text_col).alias("text")) for df in (confirmed, corpus)
    )
    broadcast = partial(share, corpus.sparkSession)
    n_corpus = corpus.count()
    with scratch(corpus.sparkSession) as materialize:
        confirmed = materialize(
            _sample_texts(confirmed, confirmed.count(), max_confirmed)
        )
        n_confirmed = confirmed.count()
        if not (n_confirmed and n_corpus and prior):
            return ToxicityModel(Vocabulary(np.empty(0, np.int64)), np.array([-np.inf]))

        candidates, confirmed_totals = _build_vocabulary(confirmed)
        broadcast_vocabulary = broadcast(candidates)
        llr = _log_likelihood_ratio(
            confirmed_totals / n_confirmed,
            _sum_corpus_features(corpus, broadcast_vocabulary) / n_corpus,
            n_confirmed,
        )
        selected = np.flatnonzero(llr > _MIN_LOG_LIKELIHOOD_RATIO)
        vocabulary = Vocabulary(candidates.features[selected])

        broadcast_vocabulary = broadcast(vocabulary)
        positives = _to_examples(
            _featurize(confirmed, broadcast_vocabulary)
            .orderBy(rand(0))
            .limit(max_confirmed)
            .toArrow()
        )
        unlabelled = _build_population(
            _featurize(corpus, broadcast_vocabulary), n_corpus, materialize
        )
        initial_weights = np.append(
            _START_WEIGHT * llr[selected] / (llr[selected] + _HALF_SURPRISE),
            _START_BIAS,
        )
        weights = fit_weights(
            positives,
            unlabelled,
            prior,
            initial_weights,
            _REGULARIZATION * prior / n_confirmed,
        )
    return ToxicityModel(vocabulary, weights)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem."""
    words = WordBatch(texts.to_pylist(), NORMALIZE_TABLE)
    rows = np.arange(len(texts)).repeat(words.counts)
    feature_groups = [(rows, words.hashes)]
    for stem_length in _STEM_BYTES:
        longer_words = np.flatnonzero(words.stops - words.starts > stem_length)
        feature_groups.append(
            (
                rows[longer_words],
                mix64(words.lanes(words.starts[longer_words], stem_length)),
            )
        )
    rows, hashes = map(np.concatenate, zip(*feature_groups))
    return rows, hashes.view(np.int64)


def _sample_texts(texts: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Return a uniform random sample of approximately ``sample_size`` rows."""
    return texts.sample(min(1.0, sample_size / max(n_rows, 1)), seed=0)


def _build_vocabulary(texts: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """Return the features with a document frequency of at least two, and each feature's total value."""

    def count_features(batch: pa.RecordBatch) -> Columns:
        features = pd.unique(_extract_features(batch["text"])[1])
        _, _, columns, values = Vocabulary(features).examples(batch["text"])
        return {
            "feature": features,
            "texts": np.bincount(columns),
            "total": np.bincount(columns, values),
        }

    feature_totals = (
        flat_map_texts(
            texts,
            count_features,
            {"feature": "bigint", "texts": "bigint", "total": "double"},
        )
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("total").alias("total"))
        .where("texts > 1")
        .select("feature", "total")
        .toArrow()
        .sort_by("feature")
    )
    return (
        Vocabulary(feature_totals["feature"].to_numpy()),
        feature_totals["total"].to_numpy(),
    )


def _sum_corpus_features(texts: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """Sum each feature's values across all texts."""
    n_features = len(vocabulary.value.features)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_features)
        for batch in slice_batches(batches):
            _, _, columns, values = vocabulary.value.examples(batch["text"])
            np.add.at(totals, columns, values)
        yield pa.record_batch(
            {"column": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    aggregated = (
        texts.mapInArrow(sum_partition, "column bigint, total double")
        .groupBy("column")
        .sum("total")
        .toArrow()
    )
    return np.bincount(aggregated[0].to_numpy(), aggregated[1].to_numpy(), n_features)


def _log_likelihood_ratio(
    confirmed_rates: np.ndarray, corpus_rates: np.ndarray, n_confirmed: int
) -> np.ndarray:
    """Return each feature's Poisson LLR, or 0 unless its observed total clearly exceeds twice the expected total."""
    observed = confirmed_rates * n_confirmed
    expected = corpus_rates * n_confirmed + 0.1
    return np.where(
        observed - np.sqrt(observed) > 2 * expected,
        observed * np.log(observed / expected) - observed + expected,
        0,
    )


def _featurize(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Convert each text to a sparse ``features`` array of ``(column, value)`` structs."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        n_rows, rows, columns, values = vocabulary.value.examples(batch["text"])
        return {
            "features": group_into_lists(
                rows, n_rows, {"column": columns, "value": values}
            )
        }

    return flat_map_texts(
        texts,
        featurize_batch,
        {"features": "array<struct<column: bigint, value: double>>"},
    )


def _to_examples(table: pa.Table) -> SparseExamples:
    vectors = table["features"].combine_chunks()
    return SparseExamples(len(vectors), *entries(vectors, "column", "value"))


def _to_weighted_examples(table: pa.Table) -> WeightedExamples:
    return WeightedExamples(_to_examples(table), table["share"].to_numpy())


def _build_population(
    vectors: DataFrame, n_rows: int, materialize: Materializer
) -> Population:
    """Deduplicate feature vectors and weight them by frequency. Collect them to the driver only if they fit."""
    distinct_vectors = materialize(
        vectors.groupBy("features").agg((count("*") / n_rows).alias("share"))
    )
    n_values = distinct_vectors.agg(F.sum(2 * size("features") + 1)).first()[0]
    return (
        _to_weighted_examples(distinct_vectors.toArrow())
        if n_values <= MAX_COLLECTED_VALUES.of(vectors)
        else _DistributedExamples(distinct_vectors)
    )


@dataclass
class _DistributedExamples:
    """A DataFrame of ``features`` weighted by ``share``, with the loss and gradient aggregated on executors."""

    table: DataFrame

    def loss_as_negatives(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(1 + len(weights))
            for batch in batches:
                totals += np.append(
                    *_to_weighted_examples(pa.table(batch)).loss_as_negatives(weights)
                )
            yield pa.record_batch(
                {"column": np.flatnonzero(totals), "total": totals[totals != 0]}
            )

        aggregated = (
            self.table.mapInArrow(sum_partition, "column bigint, total double")
            .groupBy("column")
            .sum("total")
            .toArrow()
        )
        sums = np.bincount(
            aggregated[0].to_numpy(), aggregated[1].to_numpy(), 1 + len(weights)
        )
        return sums[0], sums[1:]
