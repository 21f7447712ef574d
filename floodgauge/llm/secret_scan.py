"""Detect credentials using known patterns and statistical randomness tests.

All spans are computed per row with built-in functions, so the job is a single scan with no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    concat,
    exists,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from floodgauge.llm.frames import indices, let, make_struct, with_struct_fields
from floodgauge.llm.randomness import (
    run_randomness_tests,
    infer_encoding,
    benjamini_hochberg_rejections,
)

# Secret kind -> (regex, capture group containing the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
KINDS = (*SECRET_PATTERNS, RANDOM)

FALSE_DISCOVERY_RATE = 0.01
MIN_KEY_BITS = 80

_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
# Words and numbers joined by punctuation, such as paths and slugs, are not encoded keys.
_WORDS_PATTERN = r"\A[+/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[+/_-]++|\z))*+\z"
_NUMBER_PATTERN = r"\A[0-9]+\z"


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling, which stays fast for texts with very many matches."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    return let(
        values,
        lambda arr: aggregate(
            indices(ceil(log2(size(arr))).cast("int")), arr, scan_step
        ),
    )


def _locate_matches(
    text: Column, pattern: str, group: int, predicate: Callable[[Column], Column]
) -> Column:
    """Return the `start` and `end` of each full match whose `token` (capture `group`) passes `predicate`."""

    def compute_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(zip_with(gaps, matches, lambda a, b: length(a) + length(b)))
        return zip_with(
            matches,
            ends,
            lambda match, end: make_struct(start=end - length(match), end=end),
        )

    def locate_tokens(tokens: Column) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 0) if group else tokens
        spans = zip_with(
            let(matches, compute_offsets),
            tokens,
            lambda span, token: span.withField("token", token),
        )
        selected = F.filter(spans, lambda match: predicate(match["token"]))
        return when(exists(tokens, predicate), selected).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), group), locate_tokens)


def _make_span(kind: str, match: Column, encoding: Column, p_value: Column) -> Column:
    """Build a span struct with the sort keys as its leading fields."""
    return make_struct(
        start=match["start"],
        place=lit(KINDS.index(kind)),
        end=match["end"],
        kind=lit(kind),
        encoding=encoding.cast("string"),
        p_value=p_value.cast("double"),
        value_start=match["end"] - length(match["token"]),
    )


def _find_pattern_spans(text: Column, kind: str) -> Column:
    pattern, group, min_length = SECRET_PATTERNS[kind]
    matches = _locate_matches(
        text, pattern, group, lambda token: length(token) >= min_length
    )
    return transform(
        matches, lambda match: _make_span(kind, match, lit(None), lit(None))
    )


def _find_random_spans(text: Column, fdr: float, min_bits: int) -> Column:
    def is_candidate(token: Column) -> Column:
        bits = length(token) * log2(length(infer_encoding(token)["alphabet"]))
        return (token.rlike(_NUMBER_PATTERN) | ~token.rlike(_WORDS_PATTERN)) & (
            bits >= min_bits
        )

    def score_match(match: Column) -> Column:
        return let(
            infer_encoding(match["token"]),
            lambda enc: _make_span(
                RANDOM,
                match,
                enc["name"],
                run_randomness_tests(match["token"], enc)["combined"],
            ),
        )

    def drop_non_random(spans: Column) -> Column:
        lengths = transform(spans, lambda span: span["end"] - span["start"])
        return let(
            benjamini_hochberg_rejections(spans["p_value"], lengths, fdr),
            lambda rejected: F.filter(spans, lambda _, i: ~rejected[i]),
        )

    return let(
        transform(_locate_matches(text, _TOKEN_PATTERN, 0, is_candidate), score_match),
        drop_non_random,
    )


def find_secrets(
    docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE, min_bits: int = MIN_KEY_BITS
) -> DataFrame:
    """Add `secrets`, a sorted array of spans with `start`, `end` (code points, exclusive) and `kind`.

    In addition to pattern matching, every token that could encode `min_bits` bits is tested for
    randomness. The tokens of a document form one family of hypotheses. Non-random tokens are
    dropped at false discovery rate `fdr`, weighted by length because the tests have more power on
    long tokens. The rest become `random` spans, with their `encoding` and `p_value`. Spans of
    different kinds may overlap. An assignment's span runs from its keyword to the end of its
    value, which begins at `value_start`. For the other kinds, `value_start` equals `start`.

    An existing `secrets` column is overwritten. Null and empty texts produce no spans, and long
    texts are scanned in full. Rows are evaluated independently, so null ids, duplicate rows and
    empty DataFrames are supported.
    """
    text = coalesce("text", lit(""))
    pattern_spans = [_find_pattern_spans(text, kind) for kind in SECRET_PATTERNS]
    spans = sort_array(concat(*pattern_spans, _find_random_spans(text, fdr, min_bits)))
    return with_struct_fields(
        docs,
        make_struct(secrets=transform(spans, lambda span: span.dropFields("place"))),
    )
