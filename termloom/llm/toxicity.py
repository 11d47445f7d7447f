"""Toxicity scoring by multiple-instance learning: sentences are scored, but only documents need labels.

A document is toxic if any of its sentences is, so its score is the noisy-or of the sentence scores.
One toxic sentence in a long text is not averaged away, and the sentence scores locate it. The only
features are a sentence's words and their prefixes, which approximate stems.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm import noisy_or
from termloom.llm.words import (
    sizes_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    group_into_lists,
    mix64,
    offsets_to_parent_indices,
    unicode_words,
    word_hashes,
)
from termloom.llm.workers import map_texts, with_struct_fields
from termloom.operators.joins import materialize_sized, skew_join
from termloom.sources.scratch import materialize, materialize_with_metrics

THRESHOLD = 0.7
TOXIC_SENTENCE_THRESHOLD = 0.5

SAMPLE_DOCS_PER_LABEL = 10_000
MAX_SAMPLE_ENTRIES = 2_000_000
MAX_FEATURES = 20_000
# Critical value of the likelihood-ratio statistic for a positive association with the label, at p = 0.001.
MIN_ASSOCIATION = 9.55
# The L1 penalty at MIN_ASSOCIATION. It decreases as the association grows, as in the adaptive lasso (Zou, 2006).
MAX_L1_PENALTY = 0.5

STEM_BYTES = range(3, 11)
SENTENCE_TERMINATORS = b".!?"
IDEOGRAPHIC_FULL_STOP = "。".encode()

SENTENCE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
SCORE_TYPE = pa.struct({"score": pa.float64(), "offending": pa.list_(SENTENCE_TYPE)})
BAG_TYPE = pa.struct(
    {
        "n_sentences": pa.int64(),
        "sentences": pa.list_(pa.int32()),
        "features": pa.list_(pa.int32()),
    }
)


class Sentences:
    """A batch of texts split into sentences.

    A sentence ends after a newline, an ideographic full stop, or a terminator followed by whitespace.
    """

    def __init__(self, texts: pa.StringArray):
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:] = data == ord("\n")
        follows_terminator = np.append(
            False,
            np.logical_or.reduce(
                [data == terminator for terminator in SENTENCE_TERMINATORS]
            ),
        )
        follows_terminator[offsets] = False
        is_boundary[1:] |= follows_terminator[:-1] & (data <= ord(" "))
        is_boundary[3:] |= np.logical_and.reduce(
            [
                data[shift:][: max(0, len(data) - 2)] == byte
                for shift, byte in enumerate(IDEOGRAPHIC_FULL_STOP)
            ]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self.texts = from_byte_buffer(data, boundaries).view(pa.string())
        self.bounds = np.searchsorted(boundaries, offsets)
        self.docs = offsets_to_parent_indices(self.bounds)

        words = unicode_words(self.texts)
        encoded = words.values.dictionary_encode()
        self.has_words = np.diff(words.bounds) > 0
        self._sentence_of_word = words.owners
        self._word_numbers = encoded.indices.to_numpy()
        self._hashes, self._exists = _word_features(encoded.dictionary)

    def distinct_features(self) -> pa.ListArray:
        """Return the feature hashes of each text's distinct words. A stem appears once per word that has it."""
        n_words = len(self._hashes)
        doc_indices, word_ids = np.divmod(
            np.unique(self.docs[self._sentence_of_word] * n_words + self._word_numbers),
            n_words,
        )
        rows, cols = np.nonzero(self._exists[word_ids])
        return group_into_lists(
            self._hashes[word_ids[rows], cols], doc_indices[rows], len(self.bounds) - 1
        )

    def occurrences(self, feature_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature indices of each occurrence of ``feature_hashes``, in text order."""
        feature_indices = (
            pc.index_in(self._hashes.ravel(), pa.array(feature_hashes))
            .fill_null(-1)
            .to_numpy()
        )
        feature_indices = np.where(
            self._exists, feature_indices.reshape(self._hashes.shape), -1
        )
        matched_words = np.flatnonzero(
            (feature_indices >= 0).any(axis=1)[self._word_numbers]
        )
        feature_indices = feature_indices[self._word_numbers[matched_words]]
        return (
            self._sentence_of_word[matched_words[np.nonzero(feature_indices >= 0)[0]]],
            feature_indices[feature_indices >= 0],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-or model with at most ``MAX_FEATURES`` feature hashes and their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.StringArray) -> pa.StructArray:
        sentences = Sentences(texts)
        sentence_indices, feature_indices = sentences.occurrences(self.features)
        weight_sums = np.bincount(
            sentence_indices, self.weights[feature_indices], len(sentences.texts)
        )
        # Subtract the base rate, which models labels that no word explains. Otherwise any long enough text would be toxic.
        hazards = noisy_or.hazards(self.bias + weight_sums) - noisy_or.hazards(
            self.bias
        )
        doc_hazards = np.bincount(sentences.docs, hazards, len(texts)).astype(
            np.float64
        )
        sentence_scores = noisy_or.probabilities(hazards)
        doc_scores = noisy_or.probabilities(doc_hazards)

        max_hazards = np.zeros(len(texts))
        np.maximum.at(max_hazards, sentences.docs, hazards)
        is_top = (weight_sums > 0) & (hazards == max_hazards[sentences.docs])
        offending = np.flatnonzero(
            np.where(is_top, doc_scores[sentences.docs], sentence_scores)
            >= TOXIC_SENTENCE_THRESHOLD
        )
        doc_indices = sentences.docs[offending]
        char_offsets = sizes_to_offsets(pc.utf8_length(sentences.texts).to_numpy())
        doc_starts = char_offsets[sentences.bounds[doc_indices]]
        span_fields = [
            char_offsets[offending] - doc_starts,
            char_offsets[offending + 1] - doc_starts,
            sentence_scores[offending],
        ]
        spans = group_into_lists(
            pa.StructArray.from_arrays(span_fields, type=SENTENCE_TYPE),
            doc_indices,
            len(texts),
        )
        return pa.StructArray.from_arrays([doc_scores, spans], type=SCORE_TYPE)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = SAMPLE_DOCS_PER_LABEL,
    max_entries: int = MAX_SAMPLE_ENTRIES,
) -> ToxicityModel:
    """Train a model from ``(doc_id, text)`` and ``(doc_id, toxic)``, on a bounded sample of full texts.

    At most ``docs_per_label`` ids per label are sampled by hash. Spark selects the features
    associated with toxicity in the sample. The model is then fitted on as many sampled documents
    as possible without exceeding ``max_entries`` feature occurrences in total.

    Null ids, null labels and texts without words are ignored. An id with conflicting labels is
    treated as toxic, and identical texts are deduplicated. Without toxic examples all weights are zero.
    """
    sample, counts = materialize_with_metrics(
        _sample_labelled_docs(docs, labels, docs_per_label),
        "toxicity-sample",
        n_docs=F.count("*"),
        n_toxic=F.count_if("toxic"),
    )
    features, associations = _select_features(sample, **counts)
    weights, bias = noisy_or.fit(
        _collect_bags(sample, features, max_entries),
        MAX_L1_PENALTY * MIN_ASSOCIATION / associations,
    )
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], bias if weights.any() else -np.inf
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and the ``(start, end, score)`` of the ``offending`` sentences in code points.

    A sentence is offending if it scores at least 0.5, or if it is the top-scoring sentence of a text
    that does. Rows are scored independently and in full, so duplicates are preserved and empty input
    gives empty output. A null or empty text scores 0, as does a text of any length with no model features.
    """
    return with_struct_fields(
        docs, map_texts(docs.sparkSession, model.score, SCORE_TYPE), SCORE_TYPE
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs.filter(
        map_texts(docs.sparkSession, model.score, SCORE_TYPE)["score"] < threshold
    )


def _word_features(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of word and stem hashes per word, and a mask of those that the word is long enough to have."""
    stems = [mix64(word_hashes(words, size) + size) for size in STEM_BYTES]
    valid_mask = np.diff(to_byte_buffer(words)[1])[:, None] >= [0, *STEM_BYTES]
    return np.stack([word_hashes(words), *stems], axis=1).view(np.int64), valid_mask


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, docs_per_label: int
) -> DataFrame:
    """Return deduplicated ``(text, toxic)`` rows, taking one text per sampled id."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    labelled_ids = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id"), "labelled-ids"
    )
    toxic_ids, non_toxic_ids = (
        labelled_ids.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(docs_per_label)
        for label in (True, False)
    )
    sampled_docs = skew_join(
        docs.select("doc_id", "text").dropna(), toxic_ids.union(non_toxic_ids), "doc_id"
    )
    texts = sampled_docs.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return texts.groupBy("text").agg(F.bool_or("toxic").alias("toxic"))


def _select_features(
    sample: DataFrame, n_docs: int, n_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic texts and their likelihood-ratio statistics (Dunning, 1993)."""
    doc_features = map_texts(
        sample.sparkSession,
        lambda texts: Sentences(texts).distinct_features(),
        pa.list_(pa.int64()),
    )
    pairs = sample.withColumn("own", doc_features).select(
        "toxic", F.explode(F.array_distinct("own")).alias("feature")
    )
    counts = pairs.groupBy("feature").agg(
        F.count("*").alias("n_docs"), F.count_if("toxic").alias("n_toxic")
    )

    def log_likelihood(n_successes: Column, n_trials: Column) -> Column:
        return sum(
            F.coalesce(n * F.log(F.try_divide(n, n_trials)), F.lit(0))
            for n in (n_successes, n_trials - n_successes)
        )

    doc_freq = F.col("n_docs")
    toxic_freq = F.col("n_toxic")
    alt_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_docs - doc_freq
    )
    association = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_docs))
    )
    candidates = counts.filter(
        (toxic_freq > 1) & (toxic_freq * n_docs > doc_freq * n_toxic)
    )
    candidates = candidates.withColumn("association", association).filter(
        F.col("association") >= MIN_ASSOCIATION
    )
    top_features = (
        candidates.orderBy(F.desc("association"), "feature")
        .limit(MAX_FEATURES)
        .toArrow()
        .sort_by("feature")
    )
    return top_features["feature"].to_numpy(), top_features["association"].to_numpy()


def _collect_bags(
    sample: DataFrame, features: np.ndarray, max_entries: int
) -> noisy_or.Bags:
    """Collect the sample's sentences to the driver as feature indices. The global window sees only bag keys and sizes."""
    bag_col = map_texts(
        sample.sparkSession, partial(_texts_to_bags, features=features), BAG_TYPE
    )
    bags = with_struct_fields(sample, bag_col, BAG_TYPE).select(
        F.md5("text").alias("turn"), "toxic", *BAG_TYPE.names
    )
    bags = materialize(bags.filter("n_sentences > 0"), "toxicity-bags")
    sizes = bags.select("turn", F.size("features").alias("size")).filter(
        F.col("size") <= max_entries
    )
    selected = sizes.select(
        "turn", F.sum("size").over(Window.orderBy("turn")).alias("total")
    )
    selected = materialize_sized(
        selected.filter(F.col("total") <= max_entries), "toxicity-turns"
    )
    table = bags.join(selected.hinted, "turn", "left_semi").toArrow().sort_by("turn")

    n_sentences = table["n_sentences"].to_numpy()
    sentences = table["sentences"].combine_chunks()
    sentence_keys = (
        sentences.value_parent_indices().to_numpy() << 32
        | sentences.flatten().to_numpy()
    )
    distinct_keys, instance_indices = np.unique(sentence_keys, return_inverse=True)
    n_featureless = n_sentences - np.bincount(distinct_keys >> 32, minlength=len(table))
    feature_indices = (
        table["features"].combine_chunks().flatten().to_numpy().astype(np.intp)
    )
    return noisy_or.Bags(
        table["toxic"].to_numpy(),
        n_featureless,
        distinct_keys >> 32,
        instance_indices,
        feature_indices,
    )


def _texts_to_bags(texts: pa.StringArray, features: np.ndarray) -> pa.StructArray:
    sentences = Sentences(texts)
    sentence_indices, feature_indices = sentences.occurrences(features)
    n_sentences = np.bincount(sentences.docs[sentences.has_words], minlength=len(texts))
    lists = (
        group_into_lists(
            values.astype(np.int32), sentences.docs[sentence_indices], len(texts)
        )
        for values in (sentence_indices, feature_indices)
    )
    return pa.StructArray.from_arrays([n_sentences, *lists], type=BAG_TYPE)
