"""Heuristic quality rules, defined as thresholds and compiled into a single Spark projection without UDFs."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from heliofleet.llm.words import WORD_PATTERN, split_words


class QualityRule(NamedTuple):
    """Inclusive bounds that a document's metric must fall within to pass. ``None`` means unbounded."""

    measure: str
    least: float | None = None
    most: float | None = None


DEFAULT_RULES = (
    QualityRule("n_words", least=10),
    QualityRule("mean_word_length", least=2, most=14),
    QualityRule("symbol_ratio", most=0.25),
    QualityRule("stop_word_ratio", least=0.05),
    QualityRule("duplicate_line_ratio", most=0.5),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.5),
    QualityRule("repeated_word_ratio", most=0.2),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this have from are or not
    der die das und zu den von mit sich des auf für ist im dem nicht ein eine als auch
    le la les de et un une du en est que qui dans pour pas par sur au ne
    el y los se del las por con no una su para es al lo como
""".split()
# Additive smoothing for short texts: add this many pseudo-words to each text, one in five of them a stop word.
STOP_WORD_PRIOR = 10

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
REPEAT_WINDOW = 5


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Compute metrics on each full text in ``doc_id, text`` and evaluate the rules. One row per input row, no shuffle.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_stop_words``, ``n_lines`` (lines containing a
    word), ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines``, ``n_ellipsis_lines`` and
    ``n_repeat_words`` (words in a 5-gram that occurs more than once). A rule can reference any count or derived
    ratio. ``failed_rules`` lists the metrics that are out of bounds, and ``kept`` is true if there are none.
    Long text in a language not covered by ``stop_words`` fails ``stop_word_ratio``, so pass stop words for yours.

    Null or empty text has counts of 0, and a ratio with a zero denominator is 0. Bounds are inclusive. Duplicate
    rows and rows with a null ``doc_id`` are evaluated normally. Other columns are ignored, and empty input returns
    no rows.
    """
    counts = documents.select(
        "doc_id", inline(array(_compute_text_counts(col("text"), stop_words)))
    )
    metrics = {name: col(name) for name in counts.columns[1:]} | _build_ratio_columns()
    if unknown_metrics := sorted({rule.measure for rule in rules} - set(metrics)):
        raise ValueError(f"Unknown measures: {', '.join(unknown_metrics)}")
    violations = [
        when(_violates_rule(rule, metrics[rule.measure]), rule.measure)
        for rule in rules
    ]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    return counts.select(
        "doc_id",
        *[metric.alias(name) for name, metric in metrics.items()],
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )


def _violates_rule(rule: QualityRule, value: Column) -> Column:
    below_min = lit(False) if rule.least is None else value < rule.least
    return below_min if rule.most is None else below_min | (value > rule.most)


def _build_ratio_columns() -> dict[str, Column]:
    def safe_divide(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(col(denominator), lit(1))

    return {
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "symbol_ratio": safe_divide("n_symbols", "n_words"),
        "stop_word_ratio": (col("n_stop_words") + STOP_WORD_PRIOR / 5)
        / (col("n_words") + STOP_WORD_PRIOR),
        "duplicate_line_ratio": safe_divide("n_dup_lines", "n_lines"),
        "bullet_line_ratio": safe_divide("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": safe_divide("n_ellipsis_lines", "n_lines"),
        "repeated_word_ratio": safe_divide("n_repeat_words", "n_words"),
    }


def _compute_text_counts(text: Column, stop_words: Iterable[str]) -> Column:
    text = coalesce(text, lit(""))
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word.lower(), word.capitalize())
        }
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
            "n_repeat_words": _evaluate_once(
                _hash_windows(words), _count_words_in_repeats
            ),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        split_words(text),
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Otherwise Spark re-evaluates it for every element visited."""
    return transform(array(value), lambda x: func(x))[0]


def _hash_windows(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return transform(
        first_words,
        lambda word, i: xxhash64(
            word, *[words[i + k] for k in range(1, REPEAT_WINDOW)]
        ),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes duplicates adjacent, so the cost is O(n log n) for n words, however repetitive the text is.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (get(sorted_windows, i - 1)["key"] == window["key"]) | (
                get(sorted_windows, i + 1)["key"] == window["key"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: F.least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows, lambda key, start: struct(key.alias("key"), start.alias("start"))
    )
    n_covered = _evaluate_once(
        _evaluate_once(sort_array(indexed_windows), find_duplicate_starts),
        count_covered_words,
    )
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(n_covered)
