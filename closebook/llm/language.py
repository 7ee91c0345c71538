"""Language identification using a small convolutional network over UTF-8 bytes.

The network embeds each byte, convolves a fixed-length window with filters of several widths, and applies max pooling
and a softmax classifier. A text's probabilities are the mean over all its windows, weighted by the number of letter
bytes in each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substr, xxhash64

from closebook.functions.columns import ColumnOrName
from closebook.llm.arrays import flatten_bytes, lengths_to_run_ids, concat_ranges
from closebook.llm.blocks import map_text_column
from closebook.llm.documents import deduplicate_by_key, select_texts
from closebook.llm.optimizers import Adam
from closebook.operators.joins import broadcast_if_small

UNDETERMINED = "und"
ANY_LETTER = r"\p{L}"

WINDOW_BYTES = 64
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
PADDING = ord(" ")

# Sized so that a batch's activations fit in a CPU core's cache.
WINDOWS_PER_BATCH = 128

EXCERPT_CHARS = 512
LEARNING_RATE = 0.02

IS_LETTER_BYTE = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. Filters are zero-padded to the maximum width, and the padded taps stay zero.

    Windows are passed as a byte array with one column per window.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def random(
        cls, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> ByteNetwork:
        def sample_normal(num_rows: int, num_cols: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (num_rows, num_cols)).astype(np.float32)

        fan_in = MAX_FILTER_WIDTH * EMBEDDING_SIZE
        num_filters = len(FILTER_WIDTHS) * filters_per_width
        return cls(
            embeddings=sample_normal(256, EMBEDDING_SIZE, 1.0),
            filters=sample_normal(fan_in, num_filters, fan_in**-0.5)
            * _build_tap_mask(num_filters),
            filter_biases=np.zeros(num_filters, np.float32),
            weights=sample_normal(num_filters, num_classes, num_filters**-0.5),
            biases=np.zeros(num_classes, np.float32),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._classify(self._respond(self._patches(windows)).max(axis=0))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return gradients of the mean cross-entropy loss, backpropagating only through each filter's argmax."""
        patches = self._patches(windows)
        window_idx = np.arange(len(labels))
        activations = self._respond(patches)
        max_idx = activations.argmax(axis=0)
        hidden, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[window_idx, labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.weights.T) * (hidden > 0)
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        patch_bytes = windows[
            max_idx[:, :, None] + np.arange(MAX_FILTER_WIDTH), window_idx[:, None, None]
        ].reshape(-1)
        return {
            "embeddings": np.stack(
                [np.bincount(patch_bytes, grad, 256) for grad in grad_patches.T], axis=1
            ),
            "filters": np.einsum(
                "wfi,wf->if", patches[max_idx, window_idx[:, None]], grad_pooled
            )
            * _build_tap_mask(max_idx.shape[1]),
            "filter_biases": grad_pooled.sum(axis=0),
            "weights": hidden.T @ grad_logits,
            "biases": grad_logits.sum(axis=0),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        patches = self.embeddings.take(
            sliding_window_view(windows, MAX_FILTER_WIDTH, axis=0), axis=0
        )
        return patches.reshape(*patches.shape[:2], -1)

    def _respond(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_biases, 0)
        logits = hidden @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_tap_mask(num_filters: int) -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, num_filters // len(FILTER_WIDTHS))
    return (
        np.arange(MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Extract padded byte windows, overlapping slightly so that the filters cover n-grams at window boundaries."""
    positions = starts + np.arange(WINDOW_BYTES + MAX_FILTER_WIDTH - 1)[:, None]
    return np.where(positions < text_ends, data.take(positions, mode="clip"), PADDING)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier: a network and its class labels, ``languages``."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of the predicted language, ``lang_pred``, and its probability, ``score``.

        Ties resolve to the language that sorts first. Null texts and texts without letters get ``und`` with a score
        of 0, as does every text if the model has no languages.
        """
        return map_text_column(
            text, self.identify_block, "struct<lang_pred: string, score: double>"
        )

    def identify_block(self, texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, ANY_LETTER).to_numpy(
                zero_copy_only=False
            )
            scores = self._votes(texts)[has_letter]
            probs[has_letter, 1:] = scores / scores.sum(axis=1, keepdims=True)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(probs.max(axis=1))], ["lang_pred", "score"]
        )

    def _votes(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        rows = lengths_to_run_ids(window_counts)
        scores = np.zeros((len(texts), len(self.languages)))
        starts = offsets[rows] + concat_ranges(0, window_counts) * WINDOW_BYTES
        ends = offsets[rows + 1]
        for batch_start in range(0, len(rows), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            windows = _extract_windows(data, starts[batch], ends[batch])
            letter_counts = IS_LETTER_BYTE.take(windows).sum(axis=0)
            np.add.at(
                scores,
                rows[batch],
                self.network.probabilities(windows) * letter_counts[:, None],
            )
        return scores


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return one row per ``doc_id`` with the ``lang_pred`` and ``score`` of its full text.

    Null texts and texts without letters get ``und``. Ties resolve to the language that sorts first.
    See ``closebook.llm`` for how null ids, duplicate rows, extra columns, very long texts and empty tables are handled.
    """
    return (
        select_texts(docs)
        .select("doc_id", identifier.identify("text").alias("found"))
        .select("doc_id", "found.*")
    )


def fit_identifier(
    docs: DataFrame,
    max_documents: int = 16_000,
    steps: int = 800,
    filters_per_width: int = FILTERS_PER_WIDTH,
) -> LanguageIdentifier:
    """Train a language identifier on the ``lang`` labels, ignoring documents with a null label or no letters.

    Training uses one excerpt from each of up to ``max_documents`` documents, sampled by hash and roughly balanced
    across languages. For a large number of languages, increase ``steps`` and ``filters_per_width``.
    """
    sample = _sample_excerpts(
        deduplicate_by_key(docs.select("doc_id", "text", "lang")), max_documents
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(0)
    network = ByteNetwork.random(len(languages), filters_per_width, rng)
    (data, offsets), optimizer = flatten_bytes(sample["excerpt"]), Adam(
        dict(vars(network))
    )
    for step in range(steps if len(sample) else 0):
        rows = rng.integers(len(sample), size=WINDOWS_PER_BATCH)
        windows = _extract_windows(
            data, rng.integers(offsets[rows], offsets[rows + 1]), offsets[rows + 1]
        )
        optimizer.step(
            network.gradients(windows, labels[rows]), LEARNING_RATE * (1 - step / steps)
        )
    return LanguageIdentifier(tuple(languages), network)


def _sample_excerpts(docs: DataFrame, max_documents: int) -> pa.Table:
    """Collect a sample of excerpts, stratified by language.

    Each document gets an approximate pseudorandom rank within its language. Ranks above ``max_documents`` are
    filtered out before the sort.
    """
    labelled = docs.filter(col("lang").isNotNull())
    start = 1 + pmod(
        xxhash64("doc_id", lit(1)), greatest(length("text") - EXCERPT_CHARS + 1, lit(1))
    )
    rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count")
    return (
        labelled.filter(col("text").rlike(ANY_LETTER))
        .join(broadcast_if_small(labelled.groupBy("lang").count()), "lang")
        .select(
            "doc_id",
            "lang",
            rank.alias("turn"),
            substr("text", start, lit(EXCERPT_CHARS)).alias("excerpt"),
        )
        .filter(col("turn") <= max_documents)
        .orderBy("turn", "doc_id")
        .limit(max_documents)
        .toArrow()
    )
