"""Statistical randomness tests for short tokens, implemented as column expressions.

A token is interpreted as digits of the smallest alphabet that contains all its characters. Each
test returns a p-value: the probability that a uniformly random token with the same alphabet and
length would give a result at least as extreme.
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    cbrt,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    position,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from floodgauge.llm.frames import indices, let, make_struct, array_sum

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
SYMBOL_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")


def infer_encoding(token: Column) -> Column:
    """Return the `name`, `alphabet` and `class_shares` of the first matching encoding, or null."""

    def match_encoding(name: str, alphabet: str) -> Column:
        shares = [
            len(re.findall(pattern, alphabet)) / len(alphabet)
            for pattern in SYMBOL_CLASSES
        ]
        encoding = make_struct(
            name=lit(name), alphabet=lit(alphabet), class_shares=lit(shares)
        )
        return when(token.rlike(rf"\A[{re.escape(alphabet)}]+\z"), encoding)

    return coalesce(
        *(match_encoding(name, alphabet) for name, alphabet in ENCODINGS.items())
    )


def normal_tail(z_score: Column) -> Column:
    """Approximate P(Z > z_score) using formula 26.2.16 of Abramowitz and Stegun."""

    def survival_function(z: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(z))
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail = density * t * (0.4361836 + t * (-0.1201676 + t * 0.937298))
        return when(z >= 0, tail).otherwise(1 - tail)

    return let(z_score, survival_function)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _two_sided_p_value(deviation: Column, variance: Column) -> Column:
    """Return the two-sided z-test p-value, or 0 (non-random) if the statistic has zero variance."""
    tail = normal_tail(try_divide(F.abs(deviation), sqrt(variance)))
    return least(coalesce(2 * tail, lit(0.0)), lit(1.0))


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet)
    counts = transform(
        split(alphabet, ""), lambda char: length - F.length(replace(token, char))
    )
    sum_of_squares = array_sum(transform(counts, lambda count: count * count), "double")
    return chi_squared_tail(
        sum_of_squares * alphabet_size / length - length, alphabet_size - 1
    )


def _class_uniformity_p_value(token: Column, shares: Column) -> Column:
    """Like `_symbol_uniformity_p_value`, but binned by character class so short tokens fill the bins."""
    length = F.length(token).cast("double")
    counts = array(*(regexp_count(token, lit(pattern)) for pattern in SYMBOL_CLASSES))
    terms = zip_with(
        counts,
        shares,
        lambda count, share: try_divide((count - length * share) ** 2, length * share),
    )
    return let(
        F.filter(terms, lambda term: term.isNotNull()),
        lambda valid_terms: when(
            size(valid_terms) > 1,
            chi_squared_tail(array_sum(valid_terms, "double"), size(valid_terms) - 1),
        ).otherwise(1.0),
    )


def _adjacent_products(values: Column) -> Column:
    return transform(indices(size(values) - 1), lambda i: values[i] * values[i + 1])


def _runs_p_value(centred: Column) -> Column:
    """Return the runs test p-value. Random digits cross the alphabet's midpoint half the time."""
    n_pairs = size(centred) - 1
    crossings = size(F.filter(_adjacent_products(centred), lambda product: product < 0))
    return _two_sided_p_value(
        greatest(F.abs(crossings - n_pairs / 2) - 0.5, lit(0.0)), n_pairs / 4
    )


def _serial_correlation_p_value(centred: Column, alphabet_size: Column) -> Column:
    digit_variance = (alphabet_size * alphabet_size - 1) / 12
    sum_of_products = array_sum(_adjacent_products(centred), "double")
    return _two_sided_p_value(sum_of_products / digit_variance, size(centred) - 1)


def _simes_p_value(p_values: list[Column]) -> Column:
    """Combine p-values using Simes's method.

    Unlike Fisher's method, it remains valid for positively dependent tests such as these.
    """
    sorted_p_values = sort_array(array(*p_values))
    return array_min(
        transform(sorted_p_values, lambda p, i: p * len(p_values) / (i + 1))
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of p-values: `symbols`, `classes`, `runs`, `serial` and all four `combined`."""
    alphabet = encoding["alphabet"]
    alphabet_size = F.length(alphabet)
    centred = transform(
        split(token, ""),
        lambda char: position(char, alphabet) - (alphabet_size + 1) / 2,
    )
    p_values = let(
        centred,
        lambda values: make_struct(
            symbols=_symbol_uniformity_p_value(token, alphabet),
            classes=_class_uniformity_p_value(token, encoding["class_shares"]),
            runs=_runs_p_value(values),
            serial=_serial_correlation_p_value(values, alphabet_size),
        ),
    )
    test_names = ("symbols", "classes", "runs", "serial")
    return let(
        p_values,
        lambda p: p.withField(
            "combined", _simes_p_value([p[name] for name in test_names])
        ),
    )


def benjamini_hochberg_rejections(
    p_values: Column, weights: Column, fdr: float
) -> Column:
    """Return a boolean array of the hypotheses rejected by the weighted Benjamini-Hochberg procedure.

    The false discovery rate is at most `fdr` (Genovese et al., 2006).
    """

    def step_up(weighted: Column) -> Column:
        significant = F.filter(
            sort_array(weighted), lambda p, i: p * size(weighted) <= fdr * (i + 1)
        )
        threshold = coalesce(array_max(significant), lit(-1.0))
        return let(threshold, lambda cutoff: transform(weighted, lambda p: p <= cutoff))

    mean_weight = try_divide(array_sum(weights, "double"), size(weights))
    scaled = let(
        mean_weight, lambda mean: zip_with(p_values, weights, lambda p, w: p * mean / w)
    )
    return let(scaled, step_up)
