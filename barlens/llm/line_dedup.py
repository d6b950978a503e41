"""Deduplicate runs of lines across a corpus using a suffix array.

Each distinct line gets an id, which turns a document into a sequence of ids. A line that occurs
once cannot be part of a repeat, so it only acts as a sequence boundary. The suffixes of all
sequences are sorted by prefix doubling. Each LCP interval is then a run of lines that cannot be
extended in all its occurrences; the first occurrence is kept and the rest are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    create_map,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from barlens.llm.corpus import (
    WHITE_SPACE,
    merge_result_columns,
    refresh_char_count,
    text_or_empty,
    select_texts,
)
from barlens.llm.expressions import let, record
from barlens.llm.scratch import ScratchDirectory
from barlens.llm.suffix_array import lcp_intervals, suffix_array
from barlens.sources.workspace import pin

MIN_LINES, MIN_CHARS = 2, 40
MIN_DOCUMENTS = 5
# Fraction of documents that may contain a short line such as "Yes." by chance, keyed by word count.
CHANCE_MATCH_RATES = {1: 0.01, 2: 0.002}

# The text hash distinguishes different texts that share a doc_id.
_DOCUMENT_KEY = ("doc_id", "text_hash")


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_removed_lines`` and ``removed_runs``.

    A line is removed if it belongs to a run that also starts earlier in the corpus (ordered by
    ``doc_id``, then line) and has at least ``min_lines`` lines or ``min_chars`` characters.
    Boilerplate is exempt from these minimums. A line is boilerplate if it appears in at least
    ``min_documents`` documents and, for lines of one or two words, in at least the fraction of
    documents given by ``CHANCE_MATCH_RATES``. Isolated short lines that repeat by chance are
    therefore kept, as is the first occurrence of every line.

    Lines are compared with surrounding whitespace trimmed. Blank lines belong to the preceding
    line and are not counted in ``removed_runs``, an array of ``first_line`` (zero-based) and
    ``n_lines`` structs.

    All rows and columns are preserved; a fully duplicated text becomes empty. Null and empty texts
    are unchanged, as are rows with a null ``doc_id``, which cannot be ordered. Duplicate rows count
    as one document and get the same result; different texts with the same ``doc_id`` are ordered
    by hash.
    """
    joined, removed_indices = _with_removed_lines(
        docs, min_lines, min_chars, min_documents
    )
    result_columns = {
        "text": _remove_lines(docs["text"], removed_indices),
        "n_removed_lines": size(removed_indices).cast("long"),
        "removed_runs": _run_length_encode(removed_indices),
    }
    return refresh_char_count(joined.select(merge_result_columns(docs, result_columns)))


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop documents that become blank."""
    joined, removed_indices = _with_removed_lines(
        docs, min_lines, min_chars, min_documents
    )
    text = _remove_lines(docs["text"], removed_indices)
    remaining_docs = joined.filter((size(removed_indices) == 0) | text.rlike(r"\S"))
    return refresh_char_count(
        remaining_docs.select(merge_result_columns(docs, {"text": text}))
    )


def _with_removed_lines(
    docs: DataFrame, min_lines: int, min_chars: int, min_documents: int
) -> tuple[DataFrame, Column]:
    """Join documents to the line indices to remove; return the DataFrame and the indices column."""
    if min(min_lines, min_chars, min_documents) < 1:
        raise ValueError("min_lines, min_chars and min_documents must be positive")
    with ScratchDirectory(docs.sparkSession) as scratch:
        repeated_lines = _find_repeated_lines(docs, min_chars, min_documents, scratch)
        lines = scratch.table(
            _with_sequence_positions(repeated_lines, min_lines, min_chars)
        )
        intervals = lcp_intervals(suffix_array(lines, scratch), min_lines, scratch)
        removals = pin(_find_lines_to_remove(lines, intervals))
    join_condition = (docs["doc_id"] == removals["doc_id"]) & (
        xxhash64(text_or_empty(docs)) == removals["text_hash"]
    )
    joined = docs.join(removals.hint("shuffle_hash"), join_condition, "left")
    return joined, coalesce(removals["removed"], array())


def _split_lines(text: Column) -> Column:
    return split(text, r"\n(?=[^\S\n]*\S)")


def _find_repeated_lines(
    docs: DataFrame, min_chars: int, min_documents: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return every occurrence of each repeated line, with the line's id as ``symbol``.

    For short boilerplate lines, ``chars`` is raised to ``min_chars``.
    """
    content = trim("content", lit(WHITE_SPACE))
    digest = unhex(substring(sha2(content, 256), 1, 32))
    word_count = when(length(content) < min_chars, regexp_count(content, lit(r"\S+")))
    line_columns = (
        length(content).alias("chars"),
        word_count.alias("words"),
        digest.alias("digest"),
    )
    lines = scratch.table(
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("text_hash", xxhash64("text"))
        .select(
            *_DOCUMENT_KEY,
            posexplode(_split_lines(col("text"))).alias("line", "content"),
        )
        .select(*_DOCUMENT_KEY, "line", *line_columns)
    ).filter("chars > 0")
    doc_count = lines.select(*_DOCUMENT_KEY).distinct().count()
    chance_rates = create_map(
        *(lit(part) for entry in CHANCE_MATCH_RATES.items() for part in entry)
    )
    doc_frequency = count_distinct(
        when(col("chars") < min_chars, struct(*_DOCUMENT_KEY))
    )
    min_doc_frequency = greatest(
        lit(min_documents), chance_rates[F.max("words")] * doc_count
    )
    line_ids = scratch.table(
        lines.groupBy("digest")
        .agg(
            count("*").alias("count"),
            (doc_frequency >= min_doc_frequency).alias("boilerplate"),
        )
        .filter("count > 1")
        .sortWithinPartitions("digest")
        .select("digest", "boilerplate", monotonically_increasing_id().alias("symbol"))
    )
    chars_expr = f"if(boilerplate, {min_chars}, chars) AS chars"
    return lines.join(line_ids, "digest").selectExpr(
        *_DOCUMENT_KEY, "line", chars_expr, "symbol"
    )


def _with_sequence_positions(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Add each line's ``position`` in corpus order and the ``end`` of its contiguous sequence.

    ``shortest`` is the minimum number of lines for a run starting there to qualify for removal.
    """
    doc_window = Window.partitionBy(*_DOCUMENT_KEY)
    sequence_window = Window.partitionBy(*_DOCUMENT_KEY, col("position") - col("line"))
    lookahead_window = doc_window.orderBy("offset").rangeBetween(0, min_chars - 1)
    has_min_chars = F.sum("chars").over(lookahead_window) >= min_chars
    min_run_length = least(
        when(has_min_chars, count("*").over(lookahead_window)), lit(min_lines)
    )
    return (
        lines.repartitionByRange(*_DOCUMENT_KEY)
        .distinct()
        .sortWithinPartitions(*_DOCUMENT_KEY, "line")
        .withColumn("position", monotonically_increasing_id())
        .withColumn(
            "offset", F.sum("chars").over(doc_window.orderBy("line")) - col("chars")
        )
        .withColumns(
            {
                "end": F.max("position").over(sequence_window) + 1,
                "shortest": min_run_length,
            }
        )
        .drop("chars", "offset")
    )


def _find_lines_to_remove(lines: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the sorted ``removed`` line indices for each affected document."""
    duplicate_runs = (
        intervals.filter("position > first")
        .groupBy("position")
        .agg(F.max("length").alias("n"))
    )
    running_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("line")
    return (
        lines.join(duplicate_runs, "position", "left")
        .withColumn(
            "reach",
            F.max(expr("if(n >= shortest, line + n, NULL)")).over(running_window),
        )
        .filter("line < reach")
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_list("line")).alias("removed"))
    )


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return concat_ws("\n", transform(remaining_indices, lambda index: lines[index]))

    return when(size(removed_indices) == 0, text).otherwise(
        let(_split_lines(text), join_remaining_lines)
    )


def _run_length_encode(indices: Column) -> Column:
    run_starts = array_except(indices, transform(indices, lambda index: index + 1))
    run_ends = array_except(indices, transform(indices, lambda index: index - 1))
    return zip_with(
        run_starts,
        run_ends,
        lambda start, end: record(first_line=start, n_lines=end - start + 1),
    )
