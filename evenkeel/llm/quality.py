"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

A word is a run of anything but ASCII white space; a line counts if it has a word. There is no
shuffle and no Python, and the work per text is at most that of sorting its words.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from evenkeel.functions.expressions import (
    all_matches,
    any_of,
    column,
    is_true,
    let,
    named_struct,
)
from evenkeel.llm.tasks import with_struct_fields
from evenkeel.llm.words import NOT_SPACE
from evenkeel.operators.frames import unique_column_name, with_columns_no_pushdown

REPEAT_WINDOW = 8
SYMBOL = "[#*$%&|<>]"

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from have not or "
    "der die und den von zu das mit sich des auf für ist im nicht dem ein eine als "
    "de la le et les en un du une que pour est par dans qui avec pas sur au "
    "el y los se las del por con no su una para es al lo"
).split()


@dataclass(frozen=True)
class Rule:
    """A document fails if ``measure``, divided by ``per`` if that is given, is below ``low`` or above ``high``.

    The rule does not apply to texts of fewer than ``from_words`` words, or where ``per`` is zero.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def fails(self, measures: Column) -> Column:
        value = (
            try_divide(measures[self.measure], measures[self.per])
            if self.per
            else measures[self.measure]
        )
        outside = any_of([value < lit(self.low), value > lit(self.high)])
        return is_true((measures["n_words"] >= self.from_words) & outside)


RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", high=0.3),
    Rule("word_length", "word_chars", per="n_words", low=2.5, high=12),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("few_letters", "n_letters", per="word_chars", low=0.4),
    Rule("shouting", "n_capitals", per="n_letters", high=0.5),
    Rule("few_stop_words", "n_stop_words", per="n_words", low=0.02, from_words=50),
    Rule("stutter", "n_echo_words", per="n_words", high=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", high=0.5, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add every measure, the names of the ``failed_rules`` and ``kept``.

    Each row is judged alone, so repeated rows get equal verdicts. A null or empty text measures
    zero throughout, which the default rules find too short.
    """
    name = unique_column_name(docs, "quality")
    settled = with_columns_no_pushdown(
        docs, **{name: _build_quality_report(column(text_column), rules, stop_words)}
    )
    return with_struct_fields(settled, col(name)).drop(name)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with their columns unchanged."""
    return docs.filter(
        _build_quality_report(column(text_column), rules, stop_words)["kept"]
    )


def _build_quality_report(
    text: Column, rules: Sequence[Rule], stop_words: Iterable[str]
) -> Column:
    def judge(measures: Column) -> Column:
        failed = all_matches(*((rule.fails(measures), rule.name) for rule in rules))
        return measures.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    text = coalesce(text.cast("string"), lit(""))
    parts = named_struct(
        words=regexp_extract_all(text, lit(f"{NOT_SPACE}+"), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(NOT_SPACE)),
    )
    return let(
        let(
            parts,
            lambda part: _compute_metrics(
                text, part["words"], part["lines"], sorted(stop_words)
            ),
        ),
        judge,
    )


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: list[str]
) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_letters": length(regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(stop_words))
        ),
        "n_echo_words": size(
            F.filter(words, lambda word, place: word == get(words, place - 1))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: right(line, lit(8)).rlike(r"(\.\.\.|…)\s*$"))
        ),
    }
    return named_struct(**{name: count.cast("long") for name, count in counts.items()})


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once. Distinct hashes prove at once that none do."""
    n_windows = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_windows)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    windows = transform(
        starts,
        lambda at: named_struct(
            text=concat_ws(" ", F.slice(words, at, REPEAT_WINDOW)), start=at
        ),
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return any_of(
                window["text"] == get(ordered, place + step)["text"] for step in (-1, 1)
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        gains = transform(
            found,
            lambda start, place: least(
                start - get(found, place - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    exact = let(let(sort_array(windows), repeated_starts), covered)
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(exact)
    )
