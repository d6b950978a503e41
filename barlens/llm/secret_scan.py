"""Detect and redact credentials using known patterns and randomness tests.

In addition to the matches of ``PATTERNS``, every token of at least 20 characters is a candidate
(at least 16 for base32 or single-case letters). Only numbers and capitalised words are excluded.
A candidate is dismissed if the tests in ``randomness`` show that it is not random, and reported as
kind ``random`` otherwise. The p-value threshold comes from the Benjamini-Hochberg procedure over
all candidates in the corpus, so real keys make up at most ``fdr`` (the false discovery rate) of
those dismissed. Test power grows with length, so thresholds are stratified by encoding and log2
length bucket.

Detection takes two scans using native Spark expressions. Only a bounded-size histogram is shuffled.

Null or empty text has no spans. Duplicate rows each count towards the thresholds and get the same
result, and ``doc_id`` is only passed through. Spans are zero-based, end-exclusive code point ranges.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    element_at,
    encode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from barlens.llm.corpus import (
    merge_result_columns,
    refresh_char_count,
    text_or_empty,
    select_texts,
)
from barlens.llm.expressions import let, record, prefix_scan
from barlens.llm.randomness import infer_encoding, randomness_p_value

FALSE_DISCOVERY_RATE = 0.01
PLACEHOLDER = "[SECRET]"
RANDOM_KIND = "random"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose matches are secrets if ``group`` has at least ``min_length`` characters."""

    regex: str
    min_length: int
    group: int = 0

    def accepts(self, match: Column) -> Column:
        """Return whether the captured group meets the minimum length."""
        return (
            length(regexp_extract(match["value"], self.regex, self.group))
            >= self.min_length
        )


PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]+", min_length=20),
    "hex": SecretPattern("[0-9a-f]{24,}", min_length=24),
}

_MIN_CANDIDATE_LENGTH = 16
_TOKEN_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERN = (
    f"(?<!{_TOKEN_CHAR_CLASS})(?={_TOKEN_CHAR_CLASS}{{{_MIN_CANDIDATE_LENGTH}}})"
    f"(?:{_TOKEN_CHAR_CLASS}{{20,}}+|[A-Z2-7]++|[a-z2-7]++)(?!{_TOKEN_CHAR_CLASS})={{0,2}}"
)
_VENDOR_PREFIX_OR_PADDING = "^([a-z]{2,8}[_-]){1,2}(?=[^=]{20})|=+$"
_CAPITALISED_OR_NUMBER = "^([A-Z][a-z+/_-]++|[0-9+/_-]++)$"
_SINGLE_CASE_PATTERN = "^([a-z+/_-]++|[A-Z+/_-]++)$"
# Number of equal-width histogram bins for p-values up to the false discovery rate.
_STEPS = 1000


def find_secrets(docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``(kind, start, end)`` structs.

    Spans are sorted by start, then in ``PATTERNS`` order, with ``random`` last. Spans of different
    kinds may overlap, but a random span is never fully contained in another span.
    """
    spans = secret_spans(col("text"), compute_p_value_thresholds(docs, fdr))
    return select_texts(docs).select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret with ``placeholder``, preserving all rows and columns.

    Overlapping spans share one placeholder. Texts without secrets, including nulls, are unchanged.
    """
    redacted_text = let(
        secret_spans(text_or_empty(docs), compute_p_value_thresholds(docs, fdr)),
        lambda spans: when(size(spans) == 0, docs["text"]).otherwise(
            _replace_spans(docs["text"], spans, placeholder)
        ),
    )
    return refresh_char_count(
        docs.select(merge_result_columns(docs, {"text": redacted_text}))
    )


def compute_p_value_thresholds(
    docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> dict[str, float]:
    """Return the Benjamini-Hochberg p-value threshold for each encoding and length stratum.

    Candidates at or below the threshold are dismissed as non-random.
    """
    if not 0 < fdr < 1:
        raise ValueError("the false-discovery rate must lie between 0 and 1")
    p_value_bin = greatest(
        lit(1), least(ceil(col("p") / fdr * _STEPS), lit(_STEPS + 1))
    )
    stratum_window = Window.partitionBy("stratum")
    ecdf = F.sum("count").over(stratum_window.orderBy("step")) / F.sum("count").over(
        stratum_window
    )
    thresholds = (
        docs.select(inline(_find_candidates(text_or_empty(docs))))
        .groupBy("stratum", p_value_bin.alias("step"))
        .count()
        .withColumn("share_below", ecdf)
        .filter(col("step") / _STEPS <= col("share_below"))
        .groupBy("stratum")
        .agg(F.max("step") * fdr / _STEPS)
    )
    return dict(thresholds.collect())


def secret_spans(text: Column, thresholds: Mapping[str, float]) -> Column:
    """Return the sorted secret spans of a non-null text.

    ``thresholds`` is the output of ``compute_p_value_thresholds``.
    """
    map_args = (lit(part) for entry in thresholds.items() for part in entry)
    threshold_map = create_map(*map_args).cast("map<string, double>")
    matches_by_kind = {
        kind: F.filter(_find_matches(text, p.regex), p.accepts)
        for kind, p in PATTERNS.items()
    }
    matches_by_kind[RANDOM_KIND] = F.filter(
        _find_candidates(text),
        lambda c: c["p"] > coalesce(threshold_map[c["stratum"]], lit(0.0)),
    )

    def label_matches(order: int, kind: str) -> Column:
        return transform(
            matches_by_kind[kind],
            lambda m: record(
                start=m["start"], order=lit(order), end=m["end"], kind=lit(kind)
            ),
        )

    def drop_nested_random_spans(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (
                (span["kind"] != RANDOM_KIND)
                | (index == 0)
                | (span["end"] > get(max_ends, index - 1))
            )

        return F.filter(spans, should_keep)

    sorted_spans = sort_array(
        concat(
            *(label_matches(order, kind) for order, kind in enumerate(matches_by_kind))
        )
    )
    filtered_spans = let(
        sorted_spans,
        lambda spans: let(
            _running_max_end(spans), lambda ends: drop_nested_random_spans(spans, ends)
        ),
    )
    return transform(
        filtered_spans, lambda s: record(kind=s["kind"], start=s["start"], end=s["end"])
    )


def _find_matches(text: Column, regex: str) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each regex match.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """

    def add_offsets(values: Column) -> Column:
        text_to_split = when(size(values) > 0, text).otherwise("")
        gaps = F.slice(split(text_to_split, regex), 1, size(values))
        offset_deltas = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(
            values,
            prefix_scan(offset_deltas, operator.add),
            lambda value, end: record(value=value, start=end - length(value), end=end),
        )

    return let(regexp_extract_all(text, lit(regex), 0), add_offsets)


def _find_candidates(text: Column) -> Column:
    """Return the ``start``, ``end``, ``stratum`` and p-value ``p`` of each candidate secret."""

    def normalise_token(match: Column) -> Column:
        body = regexp_replace(match["value"], _VENDOR_PREFIX_OR_PADDING, "")
        value = when(
            body.rlike(_SINGLE_CASE_PATTERN), translate(body, "+/_-", "")
        ).otherwise(body)
        return record(value=value, start=match["start"], end=match["end"])

    def is_candidate(token: Column) -> Column:
        value = token["value"]
        return (length(value) >= _MIN_CANDIDATE_LENGTH) & ~value.rlike(
            _CAPITALISED_OR_NUMBER
        )

    def score_candidate(token: Column) -> Column:
        value = token["value"]
        return let(
            infer_encoding(value),
            lambda encoding: record(
                start=token["start"],
                end=token["end"],
                stratum=concat_ws(":", encoding, floor(log2(length(value)))),
                p=randomness_p_value(value, encoding),
            ),
        )

    tokens = transform(_find_matches(text, _CANDIDATE_PATTERN), normalise_token)
    return transform(F.filter(tokens, is_candidate), score_candidate)


def _running_max_end(spans: Column) -> Column:
    """Return the inclusive running maximum of ``end`` over the sorted spans."""
    return prefix_scan(spans["end"], greatest)


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with ``placeholder``, slicing in UTF-32 for constant-time offset lookups."""

    def redact(utf32_bytes: Column, max_ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips one byte order mark, so prepend one to preserve any in the text.
            segment = utf32_bytes.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(unhex(lit("0000FEFF")), segment), "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            segment = concat(
                decode_slice(previous_end, span["start"]), lit(placeholder)
            )
            return when(span["start"] >= previous_end, segment)

        trailing_text = decode_slice(element_at(max_ends, -1), length(text))
        return concat_ws("", transform(spans, redact_span), trailing_text)

    bindings = record(wide=encode(text, "UTF-32"), reach=_running_max_end(spans))
    return let(bindings, lambda bound: redact(bound["wide"], bound["reach"]))
