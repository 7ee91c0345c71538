"""An on-disk tokenized corpus that supports reads, counts and searches, with one compressed file per shard.

    <folder>/shards/<name>.wavelet   consecutive documents, sorted by ascending id
    <folder>/manifest                Parquet: each shard's file, id range and start position in the corpus

A shard is a single Zstandard frame containing an ``.npz`` archive of ``doc_ids``, ``lengths``, the ``alphabet`` of
distinct tokens in descending frequency order, and the ``planes`` of a wavelet matrix over indices into that alphabet.

Each task attempt writes uniquely named files and Spark commits the manifest, so readers never see files orphaned by
a lost executor.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from closebook.llm.arrays import binary_column, lengths_to_offsets
from closebook.llm.blocks import Columns, map_batches, split_text_blocks
from closebook.llm.documents import select_texts
from closebook.llm.files import to_absolute_path, read_file, write_file
from closebook.llm.tokens import ENCODING_BLOCK_BYTES, TOKEN_DTYPE, Vocabulary
from closebook.llm.wavelet import BitPlane, WaveletMatrix
from closebook.operators.sequences import order_within_groups, running_sum
from closebook.session import get_shuffle_parallelism
from closebook.sinks.folders import HadoopFolder
from closebook.workspace import ScratchSpace

# A shard is flushed as soon as a block of documents brings it to at least this many tokens.
SHARD_TOKENS = 2_000_000


@dataclass(frozen=True)
class Shard:
    """The tokens of consecutive documents; ``offsets`` holds each document's start position."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    alphabet: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def build(
        cls, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> Shard:
        """Build a shard. Frequent tokens get small symbols, so the upper bit planes are sparse and compress well."""
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        return cls(
            doc_ids,
            lengths_to_offsets(lengths),
            alphabet.astype(TOKEN_DTYPE),
            WaveletMatrix.build(token_to_symbol[token_ids]),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        with np.load(io.BytesIO(zstandard.decompress(content))) as arrays:
            offsets = lengths_to_offsets(arrays["lengths"])
            planes = tuple(
                BitPlane(blocks, int(offsets[-1])) for blocks in arrays["planes"]
            )
            return cls(
                arrays["doc_ids"], offsets, arrays["alphabet"], WaveletMatrix(planes)
            )

    def to_bytes(self) -> bytes:
        archive = io.BytesIO()
        planes = np.stack([plane.blocks for plane in self.matrix.planes])
        np.savez(
            archive,
            doc_ids=self.doc_ids,
            lengths=np.diff(self.offsets),
            alphabet=self.alphabet,
            planes=planes,
        )
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            archive.getvalue()
        )

    def symbol_of(self, token: int) -> int:
        """Return a token's symbol, or an unused symbol if the token is not in this shard."""
        return int(
            np.flatnonzero(self.alphabet == token).min(initial=len(self.alphabet))
        )


class TokenStore:
    """Reader for the output of ``write_token_store``. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = to_absolute_path(folder)
        self.manifest = spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``ids``, including the end-of-document token."""
        return self._map_shards(
            self.manifest,
            _read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``, reading only the overlapping shards."""
        shards = self.manifest.filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return self._map_shards(
            shards,
            partial(_read_token_range, start, end),
            "position bigint, token bigint",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return each ``token`` with its number of ``occurrences``."""
        shard_counts = self._map_shards(
            self.manifest,
            partial(_count_tokens, sorted(set(tokens))),
            "token bigint, count bigint",
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` in that document."""
        schema = "position bigint, doc_id bigint, offset bigint"
        return self._map_shards(
            self.manifest, partial(_find_occurrences, token), schema
        )

    def _map_shards(
        self, shards: DataFrame, compute: Callable[[Shard, int], Columns], schema: str
    ) -> DataFrame:
        repartitioned = shards.select("file", "start").repartition(
            get_shuffle_parallelism(shards.sparkSession)
        )
        return map_batches(
            repartitioned, partial(_read_and_map_shards, self.folder, compute), schema
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize documents and write them to a new token store.

    A null or empty text is stored as just the end-of-document token. Documents are never split across shards.

    Missing ids, duplicate rows, extra columns, very long texts and empty tables follow the rules in ``closebook.llm``.
    """
    spark = docs.sparkSession
    folder = to_absolute_path(folder)
    if HadoopFolder(spark, folder).has("manifest"):
        raise FileExistsError(f"{folder} already holds a token store")
    sorted_texts = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    write_partition = partial(_write_shards, folder, vocabulary, shard_tokens)
    with ScratchSpace(spark) as scratch:
        shards = scratch.materialize(
            map_batches(
                sorted_texts,
                write_partition,
                "file string, first_doc_id bigint, last_doc_id bigint, n_tokens bigint",
            )
        )
        shards_with_end = (
            order_within_groups(shards, [], ["first_doc_id"])
            .running(end=running_sum("n_tokens"))
            .rows
        )
        shards_with_end.withColumn("start", col("end") - col("n_tokens")).drop(
            "end"
        ).write.parquet(f"{folder}/manifest")
    return TokenStore(spark, folder)


def _build_shards(
    vocabulary: Vocabulary, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Shard]:
    buffer, n_tokens = [], 0
    for batch in batches:
        for block in split_text_blocks(
            batch["text"], min(ENCODING_BLOCK_BYTES, shard_tokens)
        ):
            token_ids, offsets = vocabulary.encode(batch["text"][block])
            buffer.append(
                (np.array(batch["doc_id"][block]), np.diff(offsets), token_ids)
            )
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens:
                yield Shard.build(*map(np.concatenate, zip(*buffer, strict=True)))
                buffer, n_tokens = [], 0
    if buffer:
        yield Shard.build(*map(np.concatenate, zip(*buffer, strict=True)))


def _write_shards(
    folder: str,
    vocabulary: Vocabulary,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for shard in _build_shards(vocabulary, shard_tokens, batches):
        relative_path = f"shards/from{shard.doc_ids[0]}-{uuid.uuid4().hex}.wavelet"
        write_file(f"{folder}/{relative_path}", shard.to_bytes())
        yield {
            "file": [relative_path],
            "first_doc_id": shard.doc_ids[:1],
            "last_doc_id": shard.doc_ids[-1:],
            "n_tokens": shard.offsets[-1:],
        }


def _read_and_map_shards(
    folder: str,
    compute: Callable[[Shard, int], Columns],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        for entry in batch.to_pylist():
            yield compute(
                Shard.from_bytes(read_file(f"{folder}/{entry['file']}")), entry["start"]
            )


def _read_documents(shard: Shard, shard_start: int) -> Columns:
    return {
        "doc_id": shard.doc_ids,
        "start": shard_start + shard.offsets[:-1],
        "n_tokens": np.diff(shard.offsets),
        "ids": binary_column(shard.alphabet[shard.matrix.decode()], shard.offsets),
    }


def _read_token_range(start: int, end: int, shard: Shard, shard_start: int) -> Columns:
    positions = np.arange(
        max(start - shard_start, 0), min(end - shard_start, len(shard.matrix))
    )
    return {
        "position": shard_start + positions,
        "token": shard.alphabet[shard.matrix.access(positions)],
    }


def _count_tokens(tokens: list[int], shard: Shard, _: int) -> Columns:
    return {
        "token": tokens,
        "count": [shard.matrix.count(shard.symbol_of(token)) for token in tokens],
    }


def _find_occurrences(token: int, shard: Shard, shard_start: int) -> Columns:
    positions = shard.matrix.occurrences(shard.symbol_of(token))
    doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
    return {
        "position": shard_start + positions,
        "doc_id": shard.doc_ids[doc_indices],
        "offset": positions - shard.offsets[doc_indices],
    }
