"""Text statistics computed per row with built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tabscore.llm.expressions import WORD_PATTERN, let, null_to_empty, extract_words

REPEAT_WINDOW = 5

# Common function words in English, French, German and Spanish.
FUNCTION_WORDS = (
    "a and are as be by for from have in is it of on that the this to was with "
    "au avec dans de des du en est et la le les par pas pour que qui sur un une "
    "als auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "al con del el es las lo los no para por se su una y"
).split()

# Maps each output column to the regex whose matches are counted over the full text.
PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capital_runs": r"[A-Z]{2,}+",
    "n_mark_runs": r"[!-/:-@|~]{2,}+",
    "n_sentence_breaks": r"[.!?](?:\s++\p{Lu}|\s*+\z)",
}


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts for each row. Null text is treated as empty.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (total code points in words).
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    - ``n_stutters``: words identical to the previous word.
    - ``n_function_words``: words listed in ``FUNCTION_WORDS``.
    - ``n_lines``: lines containing a word; ``n_dup_lines``: those that duplicate an earlier line.
    - A match count for each regex in ``PATTERNS``.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = documents.select("doc_id", null_to_empty("text")).select(
        "doc_id",
        let(extract_words(text), _word_counts).alias("words"),
        let(lines, _line_counts).alias("lines"),
        *[
            regexp_count(text, lit(pattern)).alias(name)
            for name, pattern in PATTERNS.items()
        ],
    )
    flattened = counts.select("doc_id", "words.*", "lines.*", *PATTERNS)
    return flattened.select(
        "doc_id", *[col(name).cast("long") for name in flattened.columns[1:]]
    )


def _line_counts(lines: Column) -> Column:
    return struct(
        size(lines).alias("n_lines"),
        (size(lines) - size(array_distinct(lines))).alias("n_dup_lines"),
    )


def _word_counts(words: Column) -> Column:
    consecutive_repeats = F.filter(words, lambda word, idx: word == get(words, idx - 1))
    return struct(
        size(words).alias("n_words"),
        size(array_distinct(words)).alias("n_distinct_words"),
        length(array_join(words, "")).alias("word_chars"),
        let(_repeated_window_starts(words), _count_covered_words).alias(
            "n_repeat_words"
        ),
        size(consecutive_repeats).alias("n_stutters"),
        size(F.filter(words, lambda word: word.isin(FUNCTION_WORDS))).alias(
            "n_function_words"
        ),
    )


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted start offsets of n-grams that occur more than once.

    Sorting integers is much cheaper than sorting strings, so each n-gram is first packed into a
    long, with a partial hash in the high bits and its offset in the low bits. Only n-grams whose
    hashes collide are compared by their full text.
    """

    def encode_ngram(word: Column, start: Column) -> Column:
        partial_hash = F.hash(
            word, words[start + REPEAT_WINDOW // 2], words[start + REPEAT_WINDOW - 1]
        )
        return shiftleft(partial_hash.cast("long"), 32).bitwiseOR(start)

    def decode_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        text = array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return struct(text.alias("text"), start.alias("start"))

    first_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    candidates = _filter_duplicate_prefixes(
        transform(first_words, encode_ngram), lambda key: shiftright(key, 32)
    )
    return sort_array(
        _filter_duplicate_prefixes(
            transform(candidates, decode_ngram), lambda ngram: ngram["text"]
        )["start"]
    )


def _filter_duplicate_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the array elements that share their prefix with another element."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_prefix(value: Column, idx: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(get(sorted_values, idx + offset)) for offset in (-1, 1)
            )
            return get_prefix(value).isin(prev_prefix, next_prefix)

        return F.filter(sorted_values, has_duplicate_prefix)

    return let(sort_array(values), filter_sorted)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by n-grams at the sorted ``starts``, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, idx: least(lit(REPEAT_WINDOW), start - get(starts, idx - 1)),
    )
    return aggregate(increments, lit(0), lambda total, count: total + count)
