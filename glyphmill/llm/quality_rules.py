"""Heuristic quality rules, run as a short-circuit cascade. Only built-in functions are used.

A document is kept if no rule rejects it, so the order of the rules decides the cost and never the
verdict. Each rule is timed on a sample, and the rules are chained into one CASE expression by
rejections per second. The cascade is part of the scan and shuffles nothing.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.llm.corpus import select_texts, text_or_empty
from glyphmill.llm.text import ASCII_WHITESPACE, WORD, covered_length, let, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

SAMPLE_ROWS = 1000
SAMPLE_TASKS = 2

# Differences in time below this are noise, so no rule counts as cheaper.
MIN_SECONDS = 0.002

Rules = Mapping[str, Callable[[Column], Column]]


class CascadeStep(NamedTuple):
    """A rule in a cascade: its time on the sample, and the share that it was first to reject."""

    rule: str
    seconds: float
    rejected: float


def count_words(text: Column) -> Column:
    """The number of words between ASCII white space."""
    return F.size(words(text)).cast("long")


def count_word_chars(text: Column) -> Column:
    """The number of code points inside words."""
    squeezed = reduce(
        lambda rest, blank: F.replace(rest, F.lit(blank)), ASCII_WHITESPACE, text
    )
    return F.length(squeezed).cast("long")


def count_symbols(text: Column) -> Column:
    """The number of characters that are typical of markup and menus."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")


def count_duplicate_lines(text: Column) -> Column:
    """The number of lines that have a word and equal an earlier line."""
    return let(_non_blank_lines(text), _count_duplicates).cast("long")


def count_repeated_words(text: Column) -> Column:
    """The number of words inside any three-word window that the text has more than once."""
    return let(words(text), _count_repeated)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated(tokens: Column) -> Column:
    """Sorting "window position" strings brings equal windows together, exactly and in n log n."""

    def entry(start: Column) -> Column:
        window = [tokens[start + i] for i in range(REPEAT_WINDOW)]
        return F.concat_ws(" ", *window, start.cast("string"))

    def with_equal_neighbour(entries: Column) -> Column:
        return let(
            F.transform(
                entries, lambda entry: F.substring_index(entry, " ", REPEAT_WINDOW)
            ),
            lambda windows: F.filter(
                entries,
                lambda _, i: (windows[i] == F.get(windows, i - 1))
                | (windows[i] == F.get(windows, i + 1)),
            ),
        )

    def span(entry: Column) -> Column:
        start = F.substring_index(entry, " ", -1).cast("int")
        return F.struct(start.alias("start"), (start + REPEAT_WINDOW).alias("end"))

    starts = F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW)
    repeated = let(F.sort_array(F.transform(starts, entry)), with_equal_neighbour)
    covered = covered_length(F.transform(repeated, span))
    return F.when(F.size(tokens) > REPEAT_WINDOW, covered).otherwise(0)


def _is_too_short(text: Column) -> Column:
    return ~text.rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")


def _is_repetitive(text: Column) -> Column:
    """Each duplicate hash accounts for two windows at most, which clears most texts unsorted."""

    def verdict(tokens: Column) -> Column:
        n_words = F.size(tokens).cast("long")
        hashes = F.transform(
            tokens,
            lambda _, at: F.hash(
                *(F.get(tokens, at + i) for i in range(REPEAT_WINDOW))
            ),
        )
        at_most = 2 * REPEAT_WINDOW * _count_duplicates(hashes).cast("long")
        exactly = is_mostly_repeated(_count_repeated(tokens), n_words)
        return F.when(is_mostly_repeated(at_most, n_words), exactly).otherwise(False)

    return let(words(text), verdict)


def is_mostly_repeated(n_repeated: Column, n_words: Column) -> Column:
    """Whether too many of a text's words lie in repeated windows."""
    return 100 * n_repeated > MAX_REPEATED_PERCENT * n_words


def _has_repeated_lines(text: Column) -> Column:
    return let(
        _non_blank_lines(text),
        lambda lines: _count_duplicates(lines) > 0.5 * F.size(lines),
    )


def _has_odd_word_lengths(text: Column) -> Column:
    return let(
        F.try_divide(count_word_chars(text), count_words(text)),
        lambda mean: F.coalesce(~mean.between(2, 20), F.lit(False)),
    )


def _max_char_ratio_rule(characters: str, share: float) -> Callable[[Column], Column]:
    """A rule against texts in which a class of characters has more than this share."""
    return lambda text: (
        F.length(F.regexp_replace(text, f"{characters}+", ""))
        < (1 - share) * F.length(text)
    )


# A rule maps a text to whether it is rejected.
BASE_RULES: Rules = {"too_short": _is_too_short, "repetitive": _is_repetitive}
STYLE_RULES: Rules = {
    "symbols": lambda text: count_symbols(text) > 0.02 * F.length(text),
    "repeated_lines": _has_repeated_lines,
    "shouting": _max_char_ratio_rule(r"\p{Lu}", 0.4),
    "numbers": _max_char_ratio_rule("[0-9]", 0.3),
    "word_lengths": _has_odd_word_lengths,
}
ALL_RULES: Rules = {**BASE_RULES, **STYLE_RULES}


def order_rules(
    seconds: Mapping[str, float], outcomes: Mapping[frozenset[str], int]
) -> list[CascadeStep]:
    """Chain rules greedily by rejections per second.

    ``outcomes`` counts the sampled documents by the set of rules that reject them. A rule gets no
    credit for documents that an earlier one has rejected, so overlapping rules move apart.
    """
    n_sampled = max(1, sum(outcomes.values()))
    waiting = sorted(seconds, key=seconds.get)
    steps = []
    while waiting:
        gain = {
            name: sum(n for by, n in outcomes.items() if name in by) for name in waiting
        }
        best = max(waiting, key=lambda name: gain[name] / seconds[name])
        steps.append(CascadeStep(best, seconds[best], gain[best] / n_sampled))
        waiting.remove(best)
        outcomes = {by: n for by, n in outcomes.items() if best not in by}
    return steps


def plan_cascade(
    docs: DataFrame, rules: Rules = ALL_RULES, sample_rows: int = SAMPLE_ROWS
) -> list[CascadeStep]:
    """Measure the rules on a uniform sample of about ``sample_rows`` documents and order them."""
    texts, text = select_texts(docs), F.col("text")
    fraction = min(1.0, sample_rows / max(1, texts.count()))
    sample = (
        texts.select(text).sample(fraction, seed=0).repartition(SAMPLE_TASKS).persist()
    )

    def time_of(expression: Column) -> float:
        writer = sample.select(expression).write.format("noop").mode("append")
        started = time.perf_counter()
        writer.save()
        return time.perf_counter() - started

    try:
        verdicts = {name: rule(text) for name, rule in rules.items()}
        rejecting = F.array(
            *(F.when(verdict, name) for name, verdict in verdicts.items())
        )
        outcomes = sample.select(rejecting.alias("by")).groupBy("by").count().collect()
        overhead = time_of(F.octet_length(text))
        seconds = {
            name: max(MIN_SECONDS, time_of(verdict) - overhead)
            for name, verdict in verdicts.items()
        }
    finally:
        sample.unpersist()
    return order_rules(seconds, {frozenset(filter(None, by)): n for by, n in outcomes})


def first_rejection(text: Column, rules: Rules, steps: Sequence[CascadeStep]) -> Column:
    """The name of the first rule that rejects a text, or null. Later rules are not evaluated."""
    first, *rest = (step.rule for step in steps)
    return reduce(
        lambda cascade, name: cascade.when(rules[name](text), name),
        rest,
        F.when(rules[first](text), first),
    )


def evaluate_rules(
    docs: DataFrame, rules: Rules = ALL_RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``doc_id``, ``text`` and ``rejected_by``, which is null for a document that passes.

    Where several rules apply, the measured order decides which is named. A null or empty text is
    too short and breaks no other rule. Repeated rows are judged one by one, and rows without an id
    are left out. Other columns are ignored, and an empty table gives no rows.
    """
    cascade = first_rejection(
        F.col("text"), rules, plan_cascade(docs, rules, sample_rows)
    )
    return select_texts(docs).withColumn("rejected_by", cascade)


def filter_by_rules(docs: DataFrame, rules: Rules = ALL_RULES) -> DataFrame:
    """The rows of ``docs`` that ``judge`` passes, with all their columns unchanged."""
    cascade = first_rejection(text_or_empty(), rules, plan_cascade(docs, rules))
    return docs.filter(F.col("doc_id").isNotNull() & cascade.isNull())
