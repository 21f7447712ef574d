"""Line-level quality filtering: drop low-quality lines and reject documents that lose too much text.

All metrics are computed per row with built-in functions, so the job is a single scan with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from floodgauge.llm.frames import let, make_struct, temp_column_name, with_struct_fields
from floodgauge.llm.words import WORD_PATTERN

LINE_RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 3

SYMBOL = r"[#*$%&|<>]"
SENTENCE_MARK = r"[.!?…。！？؟।]"
SENTENCE_END = rf"(?:{SENTENCE_MARK}|[:;])[\"')\]»”’]*\s*\z"
NOISE = rf"{SYMBOL}|[!?](?=[!?])"
MENU_SEPARATOR = r"\||\s[»›>·•/](?=\s)"
NOT_INSIDE_WORD = r"(?<!\p{L}(?=\p{L}))"

# Link and button labels, matched against the whole line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "about us",
    "contact us",
    "log ?in",
    "sign (?:in|up)",
    "next(?: page)?",
    "previous(?: page)?",
    "back to top",
    "read more",
    "skip to (?:main )?content",
    "share this",
    "accueil",
    "lire la suite",
    "startseite",
    "weiterlesen",
    "inicio",
    "leer más",
)
# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "©",
    r"copyright (?:\(c\) )?\d{4}",
    "(?:licensed|released) under",
    "terms of (?:use|service)",
    "(?:privacy|cookie) policy",
    "uses? (?:of )?cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "tous droits réservés",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. A percentage check fails only if its limit is exceeded."""

    least_words: int = 50
    most_repeated_percent: int = 50
    most_lost_percent: int = 30
    # Limit on symbols and repeated punctuation per line; a small count is always allowed.
    most_noise_percent: int = 8
    tolerated_noise: int = 2
    # A line with two or more separators is a menu if its entries average at most this length.
    menu_entry_chars: int = 25
    # Longer lines are treated as prose that only mentions a boilerplate phrase.
    longest_notice_chars: int = 200
    # Longer lines that contain a sentence don't need terminal punctuation.
    longest_fragment_chars: int = 60


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _first_failed_rule(line: Column, n_chars: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all of them."""
    is_short = n_chars <= rules.longest_notice_chars
    is_label = is_short & line.rlike(rf"(?iU)\A\W*(?:{'|'.join(MENU_LABELS)})\W*\z")
    is_menu = let(
        _count_matches(line, MENU_SEPARATOR),
        lambda n_separators: (n_separators >= 2)
        & (n_chars <= (n_separators + 1) * rules.menu_entry_chars),
    )
    is_boilerplate = is_short & line.rlike(
        f"(?iu){NOT_INSIDE_WORD}(?:{'|'.join(BOILERPLATE_PHRASES)})"
    )
    noise_limit = greatest(
        lit(100 * rules.tolerated_noise), n_chars * rules.most_noise_percent
    )
    is_long_prose = (n_chars > rules.longest_fragment_chars) & line.rlike(SENTENCE_MARK)
    is_punctuated = is_long_prose | line.rlike(SENTENCE_END)
    is_prose = is_punctuated & (100 * _count_matches(line, NOISE) <= noise_limit)
    return (
        when(is_label | is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(line.rlike(WORD_PATTERN) & ~is_prose, "punctuation")
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column) -> Column:
        return let(
            length(line).cast("long"),
            lambda n_chars: make_struct(
                text=line, failed=_first_failed_rule(line, n_chars, rules)
            ),
        )

    return transform(split(text, "\n"), evaluate_line)


def _duplicate_window_starts(
    windows: Column,
    is_equal: Callable[[Column, Column], Column],
    get_start: Callable[[Column], Column],
) -> Column:
    """Return the start positions of duplicate windows. Equal windows must be adjacent when sorted."""

    def starts_if_equal(current: Column, following: Column) -> Column:
        return when(
            is_equal(current, following),
            array(get_start(current), get_start(following)),
        )

    pairs = let(
        sort_array(windows),
        lambda arr: zip_with(arr, F.slice(arr, 2, size(arr)), starts_if_equal),
    )
    return array_distinct(flatten(F.filter(pairs, lambda pair: pair.isNotNull())))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window (word n-gram) that occurs more than once in the text.

    Sorting hashes packed with their positions is fast and leaves few candidates to compare as text.
    Passes over all words zip shifted slices, which is much cheaper than indexing in a lambda.
    """

    def window_at(start: Column) -> Column:
        return make_struct(
            words=concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)), start=start
        )

    def hash_windows(word_hashes: Column) -> Column:
        n_windows = greatest(size(word_hashes) - (REPEAT_WINDOW - 1), lit(0))
        combined, *rest = (
            F.slice(word_hashes, 1 + offset, n_windows)
            for offset in range(REPEAT_WINDOW)
        )
        for shifted in rest:
            combined = zip_with(
                combined, shifted, lambda a, b: shiftleft(a, 1).bitwiseXOR(b)
            )
        return transform(combined, lambda h, start: shiftleft(h, 32).bitwiseOR(start))

    candidate_starts = _duplicate_window_starts(
        let(transform(words, lambda word: crc32(word)), hash_windows),
        lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0,
        lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    duplicate_starts = _duplicate_window_starts(
        transform(candidate_starts, window_at),
        lambda a, b: a["words"] == b["words"],
        lambda window: window["start"],
    )
    covered = transform(
        duplicate_starts, lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return size(array_distinct(flatten(covered))).cast("long")


def _compute_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_failed_lines(rule: str) -> Column:
        return size(F.filter(lines["failed"], lambda failed: failed == rule)).cast(
            "long"
        )

    lines_with_words = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    return make_struct(
        n_words=size(words).cast("long"),
        word_chars=length(concat_ws("", words)).cast("long"),
        n_symbols=_count_matches(text, SYMBOL),
        n_dup_lines=let(
            lines_with_words, lambda arr: size(arr) - size(array_distinct(arr))
        ).cast("long"),
        n_repeat_words=_count_repeated_words(words),
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in LINE_RULES},
        clean_text=concat_ws(
            "\n", F.filter(lines, lambda line: line["failed"].isNull())["text"]
        ),
    )


def _with_verdict(metrics: Column, text: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    n_chars = length(text).cast("long")
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.most_repeated_percent * n_words
    )
    lost_percent = (
        100 * (n_chars - length(metrics["clean_text"])) / greatest(n_chars, lit(1))
    )
    base_failed = (n_words < rules.least_words) | is_repetitive
    return let(
        metrics.withField("lost_percent", lost_percent).withField(
            "base_failed", base_failed
        ),
        lambda result: result.withField(
            "kept",
            ~result["base_failed"]
            & (result["lost_percent"] <= rules.most_lost_percent),
        ),
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, the cleaned text and a pass/fail flag to each row.

    - Input metrics: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`,
      and `base_failed`, which is true if the text is too short or too repetitive.
    - Cleaning results: `n_navigation_lines`, `n_boilerplate_lines`, `n_punctuation_lines`,
      `clean_text` and `lost_percent` (percentage of characters removed). Blank lines are preserved.
    - `kept`: true unless the base rules fail or too much text is removed.

    Existing columns with these names are overwritten. Null text is treated as empty and rejected;
    long texts are not truncated. Rows are evaluated independently, so null ids, duplicate rows
    and empty DataFrames are supported.
    """
    return with_struct_fields(docs, _build_assessment(rules))


def _build_assessment(rules: QualityRules) -> Column:
    text = coalesce("text", lit(""))
    metrics_expr = let(
        make_struct(
            words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
            lines=_evaluate_lines(text, rules),
        ),
        lambda parsed: let(
            parsed["words"],
            lambda words: _compute_metrics(text, words, parsed["lines"]),
        ),
    )
    return let(metrics_expr, lambda metrics: _with_verdict(metrics, text, rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with the input columns and cleaned `text`."""
    assessment_col = temp_column_name()
    assessed_df = with_struct_fields(
        docs, make_struct(**{assessment_col: _build_assessment(rules)})
    )
    passed_df = assessed_df.filter(col(assessment_col)["kept"])
    return passed_df.withColumn("text", col(assessment_col)["clean_text"]).drop(
        assessment_col
    )
