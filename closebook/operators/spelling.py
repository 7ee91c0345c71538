"""Find strings at edit distance 1 without pairwise comparison.

Each string is indexed by all of its single-wildcard patterns, such as ``an?a`` for ``anna``, ``anja``
and ``ana``. Two strings are one edit apart if and only if they share a pattern, and a pattern matches
at most one string per character of the alphabet. Only hashes and single characters are shuffled,
so shuffle size is linear rather than quadratic in string length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    md5,
    overlay,
    sequence,
    shiftright,
    substring,
    unhex,
    when,
    xxhash64,
)

from closebook.functions.columns import build_struct
from closebook.operators.grouping import deduplicate_by_key


def suggest_spellings(
    counts: DataFrame, text_column: str, count_column: str
) -> DataFrame:
    """Return rows that have a more frequent string one edit away, adding ``suggested`` and ``suggested_count``.

    ``counts`` must be unique on ``text_column``. The most frequent neighbour is chosen, with ties broken
    in ascending lexicographic order.
    """
    counts = counts.withColumn("_digest", unhex(md5(text_column)))
    pattern_window = Window.partitionBy("_pattern_high", "_pattern_low")
    edits = (
        _generate_edit_patterns(counts, text_column, count_column)
        .withColumn("_best", F.min("_standing").over(pattern_window))
        .filter(col("_best.rarity") < col("_standing.rarity"))
    )
    suggestions = edits.join(counts, "_digest").select(
        text_column,
        count_column,
        overlay(
            text_column, col("_best.character"), col("_position"), col("_width")
        ).alias("suggested"),
        col("_best.rarity"),
    )
    best_suggestions = deduplicate_by_key(
        suggestions, [text_column], order_by=["rarity", "suggested"]
    )
    return best_suggestions.select(
        text_column,
        count_column,
        "suggested",
        (-col("rarity")).alias("suggested_count"),
    )


def _generate_edit_patterns(
    counts: DataFrame, text_column: str, count_column: str
) -> DataFrame:
    """Generate a wildcard pattern for each character (width 1) and each insertion point (width 0).

    ``_standing`` sorts a pattern's strings by descending count, then lexicographically: first those that
    sort before ``_closed_up`` (the pattern with its wildcard removed), then that string itself, then the rest.
    """
    wildcards = counts.withColumn(
        "_step", explode(sequence(lit(2), length(text_column) * 2 + 2))
    ).withColumns({"_position": shiftright("_step", 1), "_width": col("_step") % 2})
    position = col("_position")
    width = col("_width")
    without_wildcard = col("_closed_up")
    sort_group = when(col(text_column) < without_wildcard, -1).otherwise(width)
    return wildcards.withColumn(
        "_closed_up", overlay(text_column, lit(""), position, width)
    ).select(
        "_digest",
        "_position",
        "_width",
        xxhash64(position, without_wildcard).alias("_pattern_high"),
        xxhash64(-position, without_wildcard).alias("_pattern_low"),
        build_struct(
            rarity=-col(count_column),
            side=sort_group,
            character=substring(text_column, position, width),
        ).alias("_standing"),
    )
