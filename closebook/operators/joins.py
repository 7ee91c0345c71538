"""Skew-resistant joins and size-checked broadcasts."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    shiftright,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from closebook.operators.skew import HotKeys, find_hot_keys
from closebook.session import get_int_setting

# Maximum size of a broadcast table.
MAX_BROADCAST_BYTES_SETTING = "spark.closebook.broadcast.maxBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024

BYTES_PER_FIELD = 16
BYTES_PER_JSON_BYTE = 4

# Size id blocks so that most hash slots stay empty and collisions between blocks are rare.
SLOTS_PER_BLOCK = 32

SALT_COLUMN = "_salt"


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _max_broadcast_bytes(df: DataFrame) -> int:
    return get_int_setting(
        df.sparkSession, MAX_BROADCAST_BYTES_SETTING, DEFAULT_MAX_BROADCAST_BYTES
    )


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a value's in-memory size in bytes, without significantly underestimating it."""
    if isinstance(field.dataType, StringType | BinaryType):
        payload_bytes = octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        payload_bytes = lit(0)
    else:
        payload_bytes = (
            octet_length(to_json(field.name)).cast("bigint") * BYTES_PER_JSON_BYTE
        )
    return coalesce(payload_bytes, lit(0)).cast("bigint") + BYTES_PER_FIELD


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast limit. Scans the rows, as compressed file size is a poor estimate."""
    row_bytes = reduce(add, map(_estimate_field_bytes, df.schema))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _max_broadcast_bytes(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it for a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def prefilter_by_ids(df: DataFrame, on: str, ids: DataFrame) -> DataFrame:
    """Drop most rows whose ``on`` value is not in the single-column ``ids`` before a join, without shuffling ``df``.

    The id range is pushed down to the scan for file skipping. Small id sets are then broadcast directly. Larger sets
    are grouped into blocks of consecutive ids and hashed into a fixed number of slots. Ids increase over time, so one
    month's blocks still exclude most historical rows. False positives are possible.
    """
    ids = ids.toDF("_wanted")
    num_slots = _max_broadcast_bytes(df) // BYTES_PER_FIELD
    id_count, min_id, max_id = ids.agg(
        count("*"), F.min("_wanted"), F.max("_wanted")
    ).first()
    df = df.filter(col(on).between(lit(min_id), lit(max_id)))
    if num_slots <= 0:
        return df
    if id_count <= num_slots:
        return df.join(broadcast(ids), col(on) == col("_wanted"), "left_semi")

    def hash_to_slot(name: str) -> Column:
        return pmod(
            shiftright(name, (id_count * SLOTS_PER_BLOCK // num_slots).bit_length()),
            lit(num_slots),
        )

    occupied_slots = ids.select(hash_to_slot("_wanted").alias("_slot")).distinct()
    return df.join(
        broadcast(occupied_slots), hash_to_slot(on) == col("_slot"), "left_semi"
    )


def semi_join(df: DataFrame, on: str, ids: DataFrame) -> DataFrame:
    """Keep exactly the rows whose ``on`` value is in the single-column ``ids``, preserving duplicates."""
    return prefilter_by_ids(df, on, ids).join(
        ids.toDF("_listed"), col(on) == col("_listed"), "left_semi"
    )


def salted_join(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    row_id: str | Sequence[str] = "id",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a large ``df`` of distinct rows to a ``dimension`` with one row per key, salting hot keys.

    Rows with a hot key, including null, are distributed by a hash of ``row_id``, and only the dimension
    rows for those keys are replicated. Pass ``hot`` when the keys are known or ``df`` is expensive to sample.
    """
    join_keys = _as_column_list(on)
    row_id = _as_column_list(row_id)
    hot = find_hot_keys(df, join_keys, row_id) if hot is None else hot
    if not hot:
        return df.join(dimension, join_keys, how)
    num_salts = when(hot.covers(join_keys), hot.pieces).otherwise(1).cast("bigint")
    salted = df.withColumn(SALT_COLUMN, pmod(xxhash64(*row_id), num_salts))
    replicated = dimension.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def null_safe_join_condition(join_keys: Sequence[str], prefix: str) -> Column:
    """Return a null-safe equality condition on ``join_keys``, whose names on the other side start with ``prefix``."""
    return reduce(
        and_, (col(name).eqNullSafe(col(f"{prefix}{name}")) for name in join_keys)
    )


def require_columns_absent(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` already has a column that is about to be added."""
    conflicts = sorted(
        {name.lower() for name in df.columns} & {name.lower() for name in names}
    )
    if conflicts:
        raise ValueError(
            f"cannot add columns that are already there: {', '.join(conflicts)}"
        )


def enrich(
    df: DataFrame, dimension: DataFrame, on: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from ``dimension`` by left joining ``on`` to its unique ``id``.

    Unmatched rows get nulls, and a column that already exists in ``df`` raises ``ValueError``. ``df`` may
    contain duplicates, which hash-based salting cannot distribute. Hot-key rows therefore skip the shuffle:
    their dimension rows, one per hot key, are broadcast.
    """
    require_columns_absent(df, columns)
    lookup = dimension.select(col("id").alias(on), *columns)
    hot = find_hot_keys(df, [on], row_id=None)
    if not hot:
        return df.join(lookup, on, "left").select(*df.columns, *columns)
    is_hot = hot.covers([on])
    hot_joined = df.filter(is_hot).join(broadcast(lookup.filter(is_hot)), on, "left")
    return (
        df.filter(~is_hot)
        .join(lookup, on, "left")
        .union(hot_joined)
        .select(*df.columns, *columns)
    )


def with_membership_flag(
    df: DataFrame, text_col: str, values: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``text_col`` is in the single-column ``values`` (case-insensitive)."""
    lookup = values.select(lower(values.columns[0]).alias("_listed")).distinct()
    return (
        df.join(broadcast_if_small(lookup), lower(text_col) == col("_listed"), "left")
        .withColumn(flag_col, col("_listed").isNotNull())
        .drop("_listed")
    )
