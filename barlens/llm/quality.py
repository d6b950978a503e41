"""Threshold-based text quality rules, compiled into a single Spark expression.

Nothing is shuffled and no Python runs on the executors. A null, empty or blank text has no words
and ratios of 0, so it is rejected. Bounds are inclusive. Rows are evaluated independently, so
duplicate rows and null ids need no special handling.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from barlens.llm.corpus import text_or_empty, select_texts
from barlens.llm.expressions import count_where, let, record

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is for that it was with on by as be this at are from have
    der die und den von zu das sich mit des auf für ist nicht im dem ein eine
    de la le et les en un du une que pour est dans qui au par sur pas
    el y los las se del por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Bounds on a ``text_counts`` field, or on its ratio to the field named by ``per``."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self, counts: Column) -> Column:
        """Return whether the counts violate this rule's bounds."""
        value = counts[self.count]
        if self.per is not None:
            value = coalesce(try_divide(value, counts[self.per]), lit(0.0))
        return coalesce(
            (value < lit(self.least)) | (value > lit(self.most)), lit(False)
        )


# These rules always apply, regardless of which other rules are configured.
BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    QualityRule("word_length", "word_chars", "n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("letterless_words", "n_letterless_words", "n_words", most=0.2),
    QualityRule("stop_words", "n_stop_words", "n_words", least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of all counts that rules can reference. Blank lines are not counted."""

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_stop_words": count_where(
                words, lambda word: lower(word).isin(*stop_words)
            ),
            "n_letterless_words": count_where(
                words, lambda word: ~word.rlike(r"\p{L}")
            ),
            "n_lines": size(lines),
            "n_bullet_lines": count_where(
                lines, lambda line: line.rlike(r"^\s*[-*•‣◦▪]")
            ),
            "n_ellipsis_lines": count_where(lines, _ends_in_ellipsis),
        }
        return record(**{name: count.cast("long") for name, count in counts.items()})

    parts = record(
        words=regexp_extract_all(text, lit(r"\S+"), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
    )
    return let(parts, lambda bound: compute_counts(bound["words"], bound["lines"]))


def evaluate_rules(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the text's ``counts`` and the names of its ``broken_rules``."""

    def apply_rules(counts: Column) -> Column:
        violations = (
            when(rule.broken(counts), rule.name) for rule in (*BASE_RULES, *rules)
        )
        return record(counts=counts, broken_rules=array_compact(array(*violations)))

    return let(text_counts(text, stop_words), apply_rules)


def quality_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all counts, ``base_failed``, ``kept`` and ``broken_rules`` per row."""
    evaluated = select_texts(docs).withColumn(
        "verdict", evaluate_rules(col("text"), rules, stop_words)
    )
    violations = col("verdict.broken_rules")
    return evaluated.select(
        "doc_id",
        "verdict.counts.*",
        arrays_overlap(violations, lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        (size(violations) == 0).alias("kept"),
        violations,
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with all their columns."""
    return docs.filter(
        size(evaluate_rules(text_or_empty(docs), rules, stop_words)["broken_rules"])
        == 0
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return let(
        rtrim(line, lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting by hash makes equal trigrams adjacent using only integer comparisons. The few that share
    a hash with a neighbour are sorted again by their words, so the count is exact despite hash
    collisions.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def find_adjacent_duplicates(
        sorted_entries: Column, key: Callable[[Column], Column]
    ) -> Column:
        def matches_neighbour(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, index - 1)), key(get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, matches_neighbour)

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1)
        return record(words=concat_ws(" ", *get_trigram(start)), start=start)

    sorted_by_hash = sort_array(
        transform(sequence(lit(0), size(words) - 3), pack_hash_and_start)
    )
    candidates = let(
        sorted_by_hash,
        lambda entries: find_adjacent_duplicates(entries, lambda e: shiftright(e, 32)),
    )
    sorted_by_words = sort_array(transform(candidates, unpack_trigram))
    duplicates = let(
        sorted_by_words,
        lambda entries: find_adjacent_duplicates(entries, lambda e: e["words"]),
    )
    word_indices = transform(
        duplicates, lambda entry: sequence(entry["start"], entry["start"] + 2)
    )
    return when(size(words) > 3, size(array_distinct(flatten(word_indices)))).otherwise(
        0
    )
