"""The Spark data source ``warc``, with one row per record.

The reader plans partitions of about ``partitionBytes``. Small files are combined into one partition, and a file
with a sidecar list of split offsets, as produced by the writer, is split. Filters on columns derived from the record
header are pushed down: the header is parsed first, and the content block of a non-matching record is skipped. With
``payloads=false`` all content blocks are skipped.

The writer creates one ``.warc.gz`` file per task. Files stay hidden until the job commits, so output from failed or
lost task attempts is never read.
"""

import io
import operator
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from closebook.llm.arrays import slice_by_size
from closebook.llm.files import (
    to_absolute_path,
    resolve_filesystem,
    read_file,
    write_file,
)
from closebook.llm.warc.records import (
    HTTP_CONTENT_TYPE,
    Record,
    encode_record,
    gzip_member,
    scan_records,
)
from closebook.workspace import ship_package

# WARC header fields exposed as top-level columns.
COLUMN_TO_FIELD = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

SCHEMA = pa.schema(
    {
        **dict.fromkeys(COLUMN_TO_FIELD, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)

COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}

SUFFIXES = (".warc", ".warc.gz")
SPLITS_SUFFIX = ".splits"
TEMP_FILE_PREFIX = "."

SPLIT_BYTES = 4 << 20
DEFAULT_PARTITION_BYTES = 32 << 20
READ_BUFFER_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_ROWS = 2048


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session and enable filter pushdown for Python data sources."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: Any
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file, or recursively from a folder.

    A corrupt record fails the read with an error naming its file. Only ``where`` is pushed down: Spark 4.1 shares one
    set of pushed filters across all scans of a loaded Python source, so scans with different filters would return
    each other's rows. The final filter is always true and acts as a barrier to further pushdown.
    """
    register(spark)
    records = (
        spark.read.format(WarcSource.name())
        .options(**options)
        .load(to_absolute_path(path))
    )
    return records.where(where).where(spark_partition_id() >= 0)


def write_warc(records: DataFrame, folder: str, **options: Any) -> None:
    """Append records with any subset of the ``SCHEMA`` columns to a folder. Missing mandatory fields get defaults."""
    register(records.sparkSession)
    projected = records.select(
        *(name for name in records.columns if name in SCHEMA.names)
    )
    projected.write.format(WarcSource.name()).options(**options).mode("append").save(
        to_absolute_path(folder)
    )


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> api.DataSourceReader:
        partition_bytes = int(
            self.options.get("partitionBytes", DEFAULT_PARTITION_BYTES)
        )
        payloads = self.options.get("payloads", "true").lower() == "true"
        return WarcReader(self.options["path"], schema.names, partition_bytes, payloads)

    def writer(self, schema: StructType, overwrite: bool) -> api.DataSourceWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append to the folder or choose a new one"
            )
        return WarcWriter(
            self.options["path"], int(self.options.get("splitBytes", SPLIT_BYTES))
        )


@dataclass(frozen=True)
class Split:
    file: str
    start: int
    end: int


class WarcReader(api.DataSourceReader):
    def __init__(
        self, path: str, columns: list[str], partition_bytes: int, payloads: bool
    ):
        self._path = path
        self._columns = columns
        self._partition_bytes = partition_bytes
        self._reads_blocks = payloads and not {"payload", "http_header"}.isdisjoint(
            columns
        )
        self._conditions: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self._conditions = list(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[api.InputPartition]:
        splits = list(_list_splits(self._path))
        slices = slice_by_size(
            np.array([split.end - split.start for split in splits]),
            self._partition_bytes,
        )
        return [
            api.InputPartition(splits[partition_slice]) for partition_slice in slices
        ] or [api.InputPartition([])]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in partition.value:
            for record in self._wanted_records(split):
                rows.append(_record_to_row(record, split.file))
                buffered_bytes += len(record.block or b"")
                if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA).select(self._columns)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SCHEMA).select(self._columns)

    def _wanted_records(self, split: Split) -> Iterator[Record]:
        filesystem, path = resolve_filesystem(split.file)
        with io.BufferedReader(
            filesystem.open_input_file(path), READ_BUFFER_BYTES
        ) as file:
            records = scan_records(
                file,
                split.start,
                split.end,
                lambda fields: self._reads_blocks and self._wants(fields),
            )
            try:
                yield from (record for record in records if self._wants(record.fields))
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{split.file}: {error}") from error

    def _wants(self, fields: dict[str, str]) -> bool:
        return all(
            _evaluate_filter(condition, fields) for condition in self._conditions
        )


def _list_splits(path: str) -> Iterator[Split]:
    filesystem, root = resolve_filesystem(path)
    entries = filesystem.get_file_info([root, root + SPLITS_SUFFIX])
    if not entries[0].is_file:
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    sizes = {
        entry.path.removeprefix(root): entry.size for entry in entries if entry.is_file
    }
    for name, size in sorted(sizes.items()):
        if not name or (
            name.endswith(SUFFIXES) and "/." not in name and "/_" not in name
        ):
            split_offsets = (
                read_file(path + name + SPLITS_SUFFIX).split()
                if name + SPLITS_SUFFIX in sizes
                else []
            )
            yield from (
                Split(path + name, *bounds)
                for bounds in pairwise([0, *map(int, split_offsets), size])
            )


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (*COMPARISONS, api.IsNull, api.IsNotNull)
    return is_supported and ".".join(condition.attribute) in COLUMN_TO_FIELD


def _evaluate_filter(condition: api.Filter, fields: dict[str, str]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, with None for unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, fields)
        return None if child_result is None else not child_result
    value = _get_column_value(fields, condition.attribute[0])
    if isinstance(condition, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(condition, api.IsNull)
    return (
        None if value is None else COMPARISONS[type(condition)](value, condition.value)
    )


def _get_column_value(fields: dict[str, str], column: str) -> str | int | None:
    text = fields.get(COLUMN_TO_FIELD[column].lower())
    return int(text) if column == "content_length" else text


def _record_to_row(record: Record, file: str) -> dict[str, Any]:
    http_header, payload = record.split_block()
    return {
        **{
            column: _get_column_value(record.fields, column)
            for column in COLUMN_TO_FIELD
        },
        "headers": record.fields,
        "http_header": http_header,
        "payload": payload,
        "file": file,
        "offset": record.offset,
    }


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    def __init__(self, folder: str, split_bytes: int):
        self._folder = folder
        self._split_bytes = split_bytes
        self._started = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        records = (
            gzip_member(self._encode(row.as_py()))
            for batch in iterator
            for row in batch.to_struct_array()
        )
        if (first_record := next(records, None)) is None:
            return WarcCommitMessage([])
        (filesystem, folder), name = (
            resolve_filesystem(self._folder),
            f"records-{uuid.uuid4().hex}.warc.gz",
        )
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            f"{folder}/{TEMP_FILE_PREFIX}{name}", None, READ_BUFFER_BYTES
        ) as file:
            split_offsets, offset = [0], file.write(first_record)
            for record in records:
                if offset - split_offsets[-1] >= self._split_bytes:
                    split_offsets.append(offset)
                offset += file.write(record)
        if len(split_offsets) == 1:
            return WarcCommitMessage([name])
        write_file(
            f"{self._folder}/{TEMP_FILE_PREFIX}{name}{SPLITS_SUFFIX}",
            "\n".join(map(str, split_offsets[1:])).encode(),
        )
        return WarcCommitMessage([name + SPLITS_SUFFIX, name])

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, folder = resolve_filesystem(self._folder)
        filesystem.create_dir(folder)
        for name in _get_staged_file_names(messages):
            filesystem.move(f"{folder}/{TEMP_FILE_PREFIX}{name}", f"{folder}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, folder = resolve_filesystem(self._folder)
        for staged_file in filesystem.get_file_info(
            [
                f"{folder}/{TEMP_FILE_PREFIX}{name}"
                for name in _get_staged_file_names(messages)
            ]
        ):
            if staged_file.is_file:
                filesystem.delete_file(staged_file.path)

    def _encode(self, row: dict[str, Any]) -> bytes:
        """Encode a row as a WARC record. Columns override the same fields in ``headers``, which override defaults."""
        record_type = row.get("record_type") or "resource"
        defaults = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": self._started,
        }
        if row.get("http_header") is not None:
            defaults["Content-Type"] = (
                f"{HTTP_CONTENT_TYPE};msgtype={'request' if record_type == 'request' else 'response'}"
            )
        column_fields = (
            (name, row.get(column)) for column, name in COLUMN_TO_FIELD.items()
        )
        all_fields = [*defaults.items(), *(row.get("headers") or ()), *column_fields]
        fields = {
            name.lower(): (name, str(value))
            for name, value in all_fields
            if value is not None
        }
        fields.pop("content-length", None)
        return encode_record(
            dict(fields.values()), row.get("http_header"), row.get("payload") or b""
        )


def _get_staged_file_names(messages: list[WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]
