"""Unicode-aware word tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all

_ALPHANUMERIC = r"[\p{L}\p{N}]"
_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"
_PUNCTUATION = r"[^\p{L}\p{N}\p{IsWhite_Space}]"


def extract_alphanumeric_words(text: Column | str) -> Column:
    """Split on whitespace, strip surrounding punctuation and keep only alphanumeric tokens."""
    pattern = (
        f"{_SPACE}{_PUNCTUATION}*+({_ALPHANUMERIC}++){_PUNCTUATION}*+(?!{_NOT_SPACE})"
    )
    return regexp_extract_all(concat(lit(" "), text), lit(pattern), 1)


def extract_words_with_punctuation(text: Column | str) -> Column:
    """Like ``extract_alphanumeric_words``, but keep words with inner punctuation, e.g. "don't"."""
    pattern = f"{_ALPHANUMERIC}(?:{_NOT_SPACE}*{_ALPHANUMERIC})?"
    return regexp_extract_all(text, lit(pattern), 0)
