"""Test helpers for writing small source tables."""

import os
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from closebook.sources import schemas

TABLES = {
    "payments": schemas.PAYMENTS,
    "orders": schemas.ORDERS,
    "credit_logs": schemas.CREDIT_LOGS,
    "customers": schemas.CUSTOMERS,
    "profiles": schemas.PROFILES,
    "locations": schemas.LOCATIONS,
    "rules": schemas.DIVISION_RULES,
    "units": schemas.BUSINESS_UNITS,
    "changes": schemas.ORDER_CHANGES,
    "lines": schemas.DUMP_LINES,
}


class SourceFolder(os.PathLike):
    """A folder of source tables. Rows are dicts; timestamps and amounts may be strings, and omitted columns are null."""

    def __init__(self, folder: Path, **tables: Iterable[dict]):
        self.folder = folder
        self._deliveries = count(1)
        self.deliver(**{**dict.fromkeys(TABLES, ()), **tables})

    def __fspath__(self) -> str:
        return str(self.folder)

    def deliver(self, **tables: Iterable[dict]) -> None:
        """Append one Parquet file to each given table, with a later modification time than all previous files."""
        part_number = next(self._deliveries)
        for name, rows in tables.items():
            schema = to_arrow_schema(schemas.SCHEMAS[TABLES[name]])
            typed_rows = [
                {
                    key: _coerce_value(value, schema.field(key).type)
                    for key, value in row.items()
                }
                for row in rows
            ]
            path = (
                self.folder / f"{TABLES[name]}.parquet" / f"part-{part_number}.parquet"
            )
            path.parent.mkdir(exist_ok=True)
            pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)
            os.utime(path, (part_number, part_number))


def _coerce_value(value: Any, data_type: pa.DataType) -> Any:
    if pa.types.is_timestamp(data_type) and isinstance(value, str):
        return datetime.fromisoformat(value)
    if pa.types.is_decimal(data_type) and value is not None:
        return Decimal(str(value))
    return value


def table(columns: str, *rows: tuple, **defaults: Any) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple per row; ``defaults`` apply to every row."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def data_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each data file under a folder."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def count_parquet_rows(folder: str | Path) -> int:
    """Count the rows in all Parquet files under a folder, including stale files."""
    return sum(pq.read_metadata(path).num_rows for path in data_file_mtimes(folder))
