"""Spark expressions that test whether a string looks uniformly random over its alphabet."""

from __future__ import annotations

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    create_map,
    exp,
    instr,
    least,
    length,
    lit,
    log1p,
    lower,
    octet_length,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    transform,
    when,
)

from barlens.llm.expressions import count_where, let, record, array_sum

# Encodings used for secret keys, ordered from smallest alphabet to largest.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "letters": ascii_lowercase,
    "upper_letters": ascii_uppercase,
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "url_base64": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# The most frequent letters and bigrams in English, German, French and Spanish.
_COMMON_LETTERS = "adehilnorstu"
_COMMON_SUCCESSORS = dict(entry.split(":") for entry in """
        a:bcdgilmnprstuvy b:aeiloru c:aehiklortu d:aeiou e:acdefgilmnprstuvx f:aefioru g:aehioru
        h:aeiot i:acdefglmnorstv j:a k:ei l:aeilotuy m:aeimopu n:acdeginost o:cdfilmnprstuw
        p:aeflopru q:u r:aeiorstu s:acehiopstu t:aehiorstuy u:aeilmnrstx v:aeio w:aehio z:aeu
    """.split())


def infer_encoding(value: Column) -> Column:
    """Return the name of the first alphabet that contains every character of the value, or null."""
    matches = (
        when(value.rlike(f"^[{re.escape(alphabet)}]++$"), name)
        for name, alphabet in ALPHABETS.items()
    )
    return coalesce(*matches)


def randomness_p_value(value: Column, encoding: Column) -> Column:
    """Return the probability that a random string of this length and encoding is at least as regular.

    Four tests are combined by Fisher's method: chi-squared uniformity over individual symbols and
    over character classes (uppercase, lowercase, other); a runs test on the lower and upper halves
    of the alphabet; and lag-1 serial correlation. Their tail probabilities are approximated.

    Single-case letter alphabets use common and rare letters as classes instead. Since that barely
    distinguishes words from keys, a bigram test is also run and the smaller p-value is used, with
    the Šidák correction.
    """
    alphabets = create_map(
        *(lit(part) for entry in ALPHABETS.items() for part in entry)
    )

    def sum_neg_log_p(alphabet: Column) -> Column:
        alphabet_size = length(alphabet)
        centred = transform(
            split(value, ""), lambda c: instr(alphabet, c) - (alphabet_size + 1) / 2
        )
        products = let(centred, _adjacent_products)
        serial_neg_log_p = let(
            products,
            lambda bound: _runs_test(bound)
            + _serial_correlation_test(bound, alphabet_size),
        )
        return (
            _symbol_uniformity_test(value, alphabet)
            + _class_uniformity_test(value, alphabet)
            + serial_neg_log_p
        )

    def fisher_p_value(neg_log_p: Column) -> Column:
        return exp(-neg_log_p) * sum(
            F.pow(neg_log_p, k) / math.factorial(k) for k in range(4)
        )

    def compute_p_value(alphabet: Column) -> Column:
        def apply_bigram_test(p: Column) -> Column:
            min_p = least(p, exp(-_letter_bigram_scores(lower(value))))
            return when(
                _has_single_char_class(alphabet), 1 - F.pow(1 - min_p, 2)
            ).otherwise(p)

        return let(let(sum_neg_log_p(alphabet), fisher_p_value), apply_bigram_test)

    return let(alphabets[encoding], compute_p_value)


def _has_single_char_class(alphabet: Column) -> Column:
    return alphabet.isin(ascii_lowercase, ascii_uppercase)


def _letter_bigram_scores(letters: Column) -> Column:
    """Return the upper-tail -log(p) of the total bigram score.

    Each bigram scores 2 if it is common, plus 1 if its second letter is common.
    """
    is_common_bigram = [
        [b in _COMMON_SUCCESSORS.get(a, "") for b in ascii_lowercase]
        for a in ascii_lowercase
    ]
    scores = 2 * np.array(is_common_bigram) + [
        b in _COMMON_LETTERS for b in ascii_lowercase
    ]
    mean = float(scores.mean())
    variance = float(scores.var())
    # Adjacent bigrams share a letter, so their scores are not independent.
    covariance = float((scores.mean(axis=0) * scores.mean(axis=1)).mean()) - mean**2
    bigram_pattern = lit(
        "|".join(
            f"{letter}(?=[{successors}])"
            for letter, successors in _COMMON_SUCCESSORS.items()
        )
    )
    letter_pattern = lit(f"(?!^)[{_COMMON_LETTERS}]")
    score = 2 * regexp_count(letters, bigram_pattern) + regexp_count(
        letters, letter_pattern
    )
    n_bigrams = length(letters) - 1
    stddev = sqrt(n_bigrams * variance + 2 * (n_bigrams - 1) * covariance)
    return _upper_tail_neg_log_p((score - n_bigrams * mean) / stddev)


def _adjacent_products(values: Column) -> Column:
    return transform(
        F.slice(values, 2, size(values)), lambda value, index: value * values[index]
    )


def _symbol_uniformity_test(value: Column, alphabet: Column) -> Column:
    n = octet_length(value)
    alphabet_size = length(alphabet)
    squared_counts = transform(
        split(alphabet, ""), lambda c: F.pow(n - octet_length(replace(value, c)), 2)
    )
    return _chi_squared_neg_log_p(
        array_sum(squared_counts) * alphabet_size / n - n, alphabet_size - 1
    )


def _class_uniformity_test(value: Column, alphabet: Column) -> Column:
    def compute_class_counts(pattern: Column) -> Column:
        probability = regexp_count(alphabet, pattern) / length(alphabet)
        return record(
            seen=regexp_count(value, pattern), due=probability * length(value)
        )

    def compute_neg_log_p(counts: Column) -> Column:
        terms = transform(counts, lambda c: F.pow(c["seen"] - c["due"], 2) / c["due"])
        return _chi_squared_neg_log_p(array_sum(terms), size(counts) - 1)

    by_frequency = lit([f"(?i)[{_COMMON_LETTERS}]", f"(?i)[^{_COMMON_LETTERS}]"])
    by_case = lit(["[A-Z]", "[a-z]", "[^A-Za-z]"])
    class_counts = transform(
        when(_has_single_char_class(alphabet), by_frequency).otherwise(by_case),
        compute_class_counts,
    )
    return let(F.filter(class_counts, lambda c: c["due"] > 0), compute_neg_log_p)


def _runs_test(products: Column) -> Column:
    n_pairs = size(products)
    sign_changes = count_where(products, lambda product: product < 0)
    return _two_sided_neg_log_p((2 * sign_changes - n_pairs) / sqrt(n_pairs))


def _serial_correlation_test(products: Column, alphabet_size: Column) -> Column:
    variance = (alphabet_size * alphabet_size - 1) / 12
    return _two_sided_neg_log_p(array_sum(products) / variance / sqrt(size(products)))


def _chi_squared_neg_log_p(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail chi-squared -log(p) using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return _upper_tail_neg_log_p(
        (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)
    )


def _upper_tail_neg_log_p(z_score: Column) -> Column:
    """Return the upper-tail -log(p) of a z-score."""

    def compute_upper_tail(z: Column) -> Column:
        one_sided_neg_log_p = _two_sided_neg_log_p(z) + math.log(2)
        return when(z >= 0, one_sided_neg_log_p).otherwise(
            -log1p(-exp(-one_sided_neg_log_p))
        )

    return let(z_score, compute_upper_tail)


def _two_sided_neg_log_p(z: Column) -> Column:
    """Return the two-sided -log(p) of a z-score using the approximation of Lin (1989)."""
    return let(F.abs(z), lambda abs_z: 0.717 * abs_z + 0.416 * abs_z * abs_z)
