"""Toxic span detection with a word-level linear-chain conditional random field (CRF).

``fit_tagger`` trains on passages annotated with toxic spans. When only document-level labels are available,
``train_on_documents`` first derives weak span labels from the words and stems that distinguish toxic documents, then
learns how much tagged text makes a document toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    least,
    lit,
    log,
    xxhash64,
)

from closebook.functions.columns import ColumnOrName
from closebook.llm.arrays import concat_ranges, run_offsets, sorted_distinct
from closebook.llm.blocks import (
    Columns,
    map_blocks,
    map_text_column,
    release_memory,
    split_text_blocks,
)
from closebook.llm.characters import decode_texts
from closebook.llm.crf import ChainModel
from closebook.llm.documents import deduplicate_by_key, text_or_empty, select_texts
from closebook.llm.optimizers import minimize
from closebook.llm.words import FEATURE_BITS, Words
from closebook.operators.joins import broadcast_if_small
from closebook.workspace import ScratchSpace

THRESHOLD = 0.5
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

REGULARIZATION_STRENGTH = 0.05
MAX_TRAINING_STEPS = 50
PASSAGE_WORDS = 16

# Pooling feature weights (see ``_compute_pooling_features``) that classify a text as toxic if any word is toxic.
MAX_POOLING_WEIGHTS = (-6.0, 12.0, 0.0, 0.0)

# A stem indicates toxicity if at least this fraction of its uses is in toxic documents, and the association is
# significant after correcting for multiple comparisons across the vocabulary.
MIN_PRECISION = 0.75
SIGNIFICANCE = 0.05

# Number of hash buckets for the word preceding a stem.
NEIGHBOUR_CLASSES = 64


@dataclass(frozen=True)
class ToxicityTagger:
    """A word-level CRF ``model`` and the ``pooling`` weights that convert its marginals to text-level log-odds."""

    model: ChainModel
    pooling: tuple[float, ...] = MAX_POOLING_WEIGHTS

    def assess(self, text: ColumnOrName) -> Column:
        """Return a text's ``score`` from 0 to 1, and the ``spans`` of its words with a marginal of 0.5 or more.

        Spans are offsets in code points. A text that is null or has no words scores 0.
        """
        return map_text_column(
            text, self.assess_block, f"struct<score: double, spans: {SPANS_TYPE}>"
        )

    def assess_block(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        marginals = self.marginals(words)
        scores = _sigmoid(
            _compute_pooling_features(words, marginals) @ self.pooling
        ) * (np.diff(words.offsets) > 0)
        return pa.StructArray.from_arrays(
            [pa.array(scores), words.spans(marginals >= THRESHOLD)], ["score", "spans"]
        )

    def marginals(self, words: Words) -> np.ndarray:
        return self.model.posterior(words.features(), words.is_first).marginals()


def _compute_pooling_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, maximum marginal, and log1p of the expected toxic word count and percentage.

    Only marginals inside spans are summed, since the many tiny marginals of a long clean text would otherwise add up.
    """
    word_counts = np.diff(words.offsets)
    is_tagged = marginals >= THRESHOLD
    max_marginals = np.zeros(len(word_counts))
    expected_counts = np.bincount(
        words.rows[is_tagged], marginals[is_tagged], len(word_counts)
    )
    np.maximum.at(max_marginals, words.rows, marginals)
    toxic_percent = 100 * expected_counts / np.maximum(word_counts, 1)
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            max_marginals,
            np.log1p(expected_counts),
            np.log1p(toxic_percent),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def score_toxicity(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Return one row per ``doc_id`` with its ``score``, ``predicted`` (1 if score >= 0.5) and toxic ``spans``.

    Texts are never truncated. Null and empty texts score 0.

    Missing ids, duplicate rows, extra columns, very long texts and empty tables follow the rules in ``closebook.llm``.
    """
    scored = select_texts(docs).select("doc_id", tagger.assess("text").alias("found"))
    predicted = (col("found.score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", "found.score", predicted.alias("predicted"), "found.spans"
    )


def drop_toxic(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Return the documents that score below 0.5, preserving all columns. Documents without text are kept."""
    return deduplicate_by_key(docs).filter(tagger.assess("text")["score"] < THRESHOLD)


def fit_tagger(passages: DataFrame, max_passages: int = 40_000) -> ToxicityTagger:
    """Fit a tagger to short passages, each a ``text`` with its toxic ``spans`` in code points.

    Trains on at most ``max_passages`` passages, sampled by hash. With no passages, the tagger flags nothing as toxic.
    """
    annotated = passages.select(
        text_or_empty().alias("text"), col("spans").cast(SPANS_TYPE)
    )
    sample = annotated.orderBy(xxhash64("text"), "spans").limit(max_passages).toArrow()
    features, is_first, tags = (
        np.concatenate(parts, axis=-1)
        for parts in zip(*_labelled_tokens(sample), strict=True)
    )
    release_memory()
    return ToxicityTagger(
        ChainModel.fit(
            features,
            is_first,
            tags,
            1 << FEATURE_BITS,
            REGULARIZATION_STRENGTH,
            MAX_TRAINING_STEPS,
        )
    )


def _labelled_tokens(
    sample: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    texts = sample["text"].combine_chunks()
    spans = sample["spans"].combine_chunks()
    for block in list(split_text_blocks(texts)) or [slice(0)]:
        words = Words(texts[block])
        yield words.features(), words.is_first, words.tags(spans[block])


def train_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_stems: int = 100_000,
) -> ToxicityTagger:
    """Fit a tagger to the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Stems are counted over all labelled documents, and up to ``max_stems`` of the most discriminative are used to derive
    span labels. The CRF and the pooling weights are fitted to at most ``max_documents`` documents, up to half per
    class. Null labels are ignored, and a document with multiple labels is toxic if any of them is toxic.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) == 1).alias("toxic"))
        .dropna()
    )
    texts = select_texts(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_labels = scratch.materialize(
            doc_labels.join(texts.select("doc_id"), "doc_id")
        )
        toxic_stems = _find_toxic_stems(
            texts.join(broadcast_if_small(doc_labels), "doc_id"), max_stems, scratch
        )
        toxic_sample, clean_sample = (
            doc_labels.filter(col("toxic") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(max_documents // 2)
            for label in (True, False)
        )
        sample = scratch.materialize(
            texts.join(broadcast(toxic_sample.union(clean_sample)), "doc_id")
        )
        tagger = fit_tagger(
            map_blocks(
                sample,
                partial(_label_passages, toxic_stems),
                f"text string, spans {SPANS_TYPE}",
            )
        )
        return replace(
            tagger,
            pooling=_fit_pooling(
                tagger, sample, dict(doc_labels.groupBy("toxic").count().collect())
            ),
        )


def _find_toxic_stems(
    labelled_docs: DataFrame, max_stems: int, scratch: ScratchSpace
) -> np.ndarray:
    """Return the hashes of stems that are significantly overrepresented in toxic documents.

    Duplicates of one toxic document would make all its words look toxic, so a stem's number of trials is capped by both
    its document count and its distinct neighbour count. Significance is estimated with the Chernoff bound.
    """
    partial_counts = map_blocks(
        labelled_docs,
        _count_stems,
        "stem long, documents long, uses long, toxic long, neighbours long",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("documents", "uses", "toxic")]
    stem_counts = scratch.materialize(
        partial_counts.groupBy("stem").agg(
            *sum_exprs, bit_or("neighbours").alias("neighbours")
        )
    )
    totals = stem_counts.agg(*sum_exprs).first()
    if not totals.toxic or totals.toxic == totals.uses:
        return np.empty(0, np.uint64)
    base_rate = totals.toxic / totals.uses
    toxic_rate = col("toxic") / col("uses")
    kl_divergence = toxic_rate * log(toxic_rate / base_rate) + coalesce(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    n_comparisons = totals.documents / col("documents")
    evidence = least("documents", bit_count("neighbours")) * kl_divergence - log(
        n_comparisons / SIGNIFICANCE
    )
    significant_stems = stem_counts.filter(
        (toxic_rate >= max(MIN_PRECISION, base_rate)) & (evidence > 0)
    ).orderBy(evidence.desc(), "stem")
    return (
        significant_stems.limit(max_stems)
        .select("stem")
        .toArrow()["stem"]
        .to_numpy()
        .view(np.uint64)
    )


def _count_stems(block: pa.RecordBatch) -> Columns:
    """Compute per-stem counts for a block.

    A use is a distinct (stem, document, preceding-word bucket) tuple, so repetitions in the same context count once.
    """
    words = Words(block["text"])
    is_toxic = block["toxic"].to_numpy(zero_copy_only=False)
    stems = np.array(words.stems()).view(np.int64)
    encoded = pa.array(stems.reshape(-1)).dictionary_encode()
    stem_codes = encoded.indices.to_numpy().astype(np.int64).reshape(stems.shape)
    n_stems = len(encoded.dictionary)
    previous_buckets = np.where(
        words.is_first, 0, np.roll(words.hashes, 1) % NEIGHBOUR_CLASSES
    ).astype(np.int64)
    use_keys = sorted_distinct(
        (
            (stem_codes * len(block) + words.rows) * NEIGHBOUR_CLASSES
            + previous_buckets
        ).reshape(-1)
    )
    stem_row_keys, buckets = np.divmod(use_keys, NEIGHBOUR_CLASSES)
    (stem_ids, row_ids), neighbour_masks = np.divmod(
        stem_row_keys, len(block)
    ), np.zeros(n_stems, np.int64)
    np.bitwise_or.at(neighbour_masks, stem_ids, 1 << buckets)
    return {
        "stem": encoded.dictionary,
        "documents": np.bincount(
            stem_ids[run_offsets(stem_row_keys)[:-1]], minlength=n_stems
        ),
        "uses": np.bincount(stem_ids, minlength=n_stems),
        "toxic": np.bincount(stem_ids[is_toxic[row_ids]], minlength=n_stems),
        "neighbours": neighbour_masks,
    }


def _label_passages(toxic_stems: np.ndarray, block: pa.RecordBatch) -> Columns:
    words = Words(block["text"])
    texts = decode_texts(block["text"])
    first_indices = np.flatnonzero(
        concat_ranges(0, np.diff(words.offsets)) % PASSAGE_WORDS == 0
    )
    last_indices = np.append(first_indices, len(words.rows))[1:] - 1
    row_ids = words.rows[first_indices]
    base_offsets = words.text_offsets[row_ids]
    bounds = zip(
        row_ids,
        words.starts[first_indices] - base_offsets,
        words.ends[last_indices] - base_offsets,
        strict=True,
    )
    passages = pa.array(
        [texts[index][start:end] for index, start, end in bounds], pa.string()
    )
    passage_words = Words(passages)
    is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[row_ids]
    has_toxic_stem = np.isin(passage_words.stems(), toxic_stems).any(axis=0)
    return {
        "text": passages,
        "spans": passage_words.spans(has_toxic_stem & is_toxic[passage_words.rows]),
    }


def _summarize_block(tagger: ToxicityTagger, block: pa.RecordBatch) -> Columns:
    words = Words(block["text"])
    return {
        "toxic": block["toxic"],
        "summary": _compute_pooling_features(words, tagger.marginals(words)).tolist(),
    }


def _fit_pooling(
    tagger: ToxicityTagger, sample: DataFrame, class_counts: dict[bool, int]
) -> tuple[float, ...]:
    """Fit the pooling weights by logistic regression, reweighting the sample to the proportions in ``class_counts``."""
    if len(class_counts) < 2:
        return MAX_POOLING_WEIGHTS
    rows = map_blocks(
        sample,
        partial(_summarize_block, tagger),
        "toxic boolean, summary array<double>",
    ).collect()
    is_toxic, features = (
        np.array(values) for values in zip(*sorted(rows), strict=True)
    )
    raw_weights = np.where(
        is_toxic,
        class_counts[True] / is_toxic.sum(),
        class_counts[False] / (~is_toxic).sum(),
    )
    sample_weights = raw_weights / raw_weights.mean()

    def loss_and_gradient(pooling: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ pooling
        loss = (
            sample_weights @ (np.logaddexp(0, log_odds) - is_toxic * log_odds)
            + REGULARIZATION_STRENGTH * (pooling @ pooling) / 2
        )
        return (
            loss,
            (sample_weights * (_sigmoid(log_odds) - is_toxic)) @ features
            + REGULARIZATION_STRENGTH * pooling,
        )

    return tuple(
        minimize(
            loss_and_gradient, np.zeros(len(MAX_POOLING_WEIGHTS)), MAX_TRAINING_STEPS
        )
    )
