"""Column expressions that test whether a string was sampled uniformly from its alphabet."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    cbrt,
    coalesce,
    concat,
    create_map,
    exp,
    instr,
    lit,
    pi,
    regexp_count,
    replace,
    signum,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallyline.llm.expressions import array_sum, let

# Common alphabets for secret keys, smallest first. Each has an even size.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + digits + ascii_lowercase,
    "base64": ascii_uppercase + digits + "+/" + ascii_lowercase,
    "base64url": ascii_uppercase + digits + "-_" + ascii_lowercase,
    "mixed": ascii_uppercase + digits + "+/-_" + ascii_lowercase,
}

_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^a-zA-Z]")

# Normal tail approximation (Abramowitz and Stegun, formula 26.2.17): scale, and coefficients by increasing power.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def infer_encoding(value: Column) -> Column:
    """Return the name of the smallest alphabet that contains all of the value's characters, or null."""
    matches = (
        when(value.rlike(rf"\A[{re.escape(symbols)}]+\z"), name)
        for name, symbols in ENCODINGS.items()
    )
    return coalesce(*matches)


def run_randomness_tests(value: Column, encoding: Column) -> Column:
    """Return four p-values for the null hypothesis that the value is a random string in the given encoding.

    Runs chi-squared uniformity tests on symbols and on character classes, a runs test on the lower and upper
    halves of the alphabet, and a serial correlation test on adjacent symbols. All use the standard
    large-sample approximations.
    """
    alphabets = create_map(
        *(lit(part) for entry in ENCODINGS.items() for part in entry)
    )

    def compute_p_values(alphabet: Column) -> Column:
        size = F.length(alphabet)
        # Ranks in the alphabet, standardized to mean 0 and variance 1 for a random string.
        ranks = transform(
            split(value, ""),
            lambda symbol: (instr(alphabet, symbol) - (size + 1) / 2)
            / sqrt((size**2 - 1) / 12),
        )
        uniformity = array(
            _symbol_uniformity(value, alphabet), _class_uniformity(value, alphabet)
        )
        return concat(uniformity, let(let(ranks, _adjacent_products), _order_tests))

    return let(alphabets[encoding], compute_p_values)


def combine_p_values(p_values: Column) -> Column:
    """Combine p-values with the Simes method, which allows for positively dependent tests."""

    def min_adjusted_p_value(sorted_p: Column) -> Column:
        return array_min(
            transform(sorted_p, lambda p_value, i: p_value * F.size(sorted_p) / (i + 1))
        )

    return let(sort_array(p_values), min_adjusted_p_value)


def _symbol_uniformity(value: Column, alphabet: Column) -> Column:
    length, size = F.length(value), F.length(alphabet)
    squares = transform(
        split(alphabet, ""),
        lambda symbol: (length - F.length(replace(value, symbol))) ** 2,
    )
    return _chi_squared_tail(array_sum(squares) * size / length - length, size - 1)


def _class_uniformity(value: Column, alphabet: Column) -> Column:
    def chi_squared_term(pattern: str) -> Column:
        expected = (
            regexp_count(alphabet, lit(pattern)) / F.length(alphabet) * F.length(value)
        )
        return let(
            expected,
            lambda mean: try_divide(
                (regexp_count(value, lit(pattern)) - mean) ** 2, mean
            ),
        )

    non_null_terms = array_compact(array(*map(chi_squared_term, _CHARACTER_CLASSES)))
    return let(
        non_null_terms,
        lambda terms: _chi_squared_tail(array_sum(terms), F.size(terms) - 1),
    )


def _adjacent_products(ranks: Column) -> Column:
    n_pairs = F.size(ranks) - 1
    return zip_with(
        F.slice(ranks, 1, n_pairs),
        F.slice(ranks, 2, n_pairs),
        lambda left, right: left * right,
    )


def _order_tests(products: Column) -> Column:
    """Return p-values for the runs and serial correlation tests. A negative product marks a run boundary."""
    sums = array_sum(transform(products, lambda product: signum(product))), array_sum(
        products
    )
    return array(
        *(2 * _normal_tail(F.abs(total) / sqrt(F.size(products))) for total in sums)
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    def upper_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        polynomial = sum(
            coeff * t**power for power, coeff in enumerate(_TAIL_COEFFICIENTS, 1)
        )
        tail_area = polynomial * exp(-z * z / 2) / sqrt(2 * pi())
        return let(tail_area, lambda area: when(z < 0, 1 - area).otherwise(area))

    return let(z_score, upper_tail)
