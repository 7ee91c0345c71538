"""Small synthetic text corpora for the tests."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "su",
    "ta",
    "vé",
    "dor",
    "pi",
    "nu",
    "sha",
    "ber",
    "o",
    "ül",
    "zen",
    "gra",
)

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "row",
    "key",
    "count",
    "score",
    "keep",
    "piece",
    "offset",
    "length",
    "component_id",
    "spans",
    "a.b",
)


def words(seed: int, count: int, syllables: tuple[str, ...] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int, syllables: tuple[str, ...] = SYLLABLES) -> str:
    return " ".join(words(seed, count, syllables))


LONG_TEXT = "\n".join(generate_text(1000 + line, 200) for line in range(750))

EDGE_CASE_ROWS = [
    (-(2**63), "The smallest id."),
    (-1, None),
    (0, ""),
    (1, " \t\r\n\n "),
    (2, "one"),
    (3, "ক্রেডিট 😀 İstanbul\u00a0 \u2003 x\x00y <|endoftext|> it's  12.5% !\n\n end "),
    (4, generate_text(4, 60)),
    (4, generate_text(4, 60)),
    (5, generate_text(4, 60)),
    (6, "alpha, one of two texts under one id"),
    (6, "beta, one of two texts under one id"),
    (7, LONG_TEXT),
    (None, generate_text(4, 60)),
    (2**63 - 1, "a" * 3000),
]

# Expected documents for EDGE_CASE_ROWS: one per non-null ID, with null text treated as empty.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def table(
    spark: SparkSession,
    rows: Mapping | Iterable[tuple],
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    pairs = list(rows.items() if isinstance(rows, Mapping) else rows)
    columns = {key: [pair[0] for pair in pairs], text: [pair[1] for pair in pairs]}
    return spark.createDataFrame(
        pa.table(columns, pa.schema({key: pa.int64(), text: pa.string()}))
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def edge_case_table(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(table(spark, EDGE_CASE_ROWS))


def collect_by_id(rows: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    collected = rows.toArrow().to_pylist()
    rows_by_id = {row.pop(key): row for row in collected}
    assert len(rows_by_id) == len(collected)
    return rows_by_id
