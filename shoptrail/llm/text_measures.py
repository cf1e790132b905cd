"""Text metrics as native column expressions that need no shuffle or Python UDF."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    concat_ws,
    contains,
    exists,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from shoptrail.llm.corpus import WHITE_SPACE, WORD, word_count

WINDOW_WORDS = 3
# Common English insults. A single match is a weak signal; many indicate abusive text.
INSULTS = (
    "asshole bastard bitch cretin disgusting dumbass idiot imbecile loser moron pathetic scum "
    "scumbag stupid trash vermin worthless"
).split()

_BULLETS = [f"{mark} " for mark in "•‣◦▪*-"]
_POSITION_BITS = 31


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return transform(array(value), func)[0]


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def select_duplicates(sorted_items: Column) -> Column:
        def has_adjacent_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, has_adjacent_duplicate)

    return _evaluate_once(sort_array(items), select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, finding candidates by hash and verifying them by text."""

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def get_word_positions(ngram: Column) -> Column:
        return array(*[ngram["start"] + offset for offset in range(WINDOW_WORDS)])

    windows = array_repeat(lit(0), size(words) - (WINDOW_WORDS - 1))
    hashed = transform(windows, pack_hash_and_start)
    candidates = _items_with_duplicate_key(
        hashed, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _items_with_duplicate_key(
        transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
    )
    return size(array_distinct(flatten(transform(duplicates, get_word_positions))))


def repeat_words(text: Column) -> Column:
    """Count the words covered by repeated trigrams, including their first occurrences."""
    return _evaluate_once(regexp_extract_all(text, lit(WORD), 0), _count_repeated_words)


def _nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return _evaluate_once(
        _nonblank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


def _make_line_counter(
    predicate: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    def count_lines(text: Column) -> Column:
        lines = split(replace(text, lit("\r")), "\n")
        return size(F.filter(lines, lambda line: predicate(trim(line))))

    return count_lines


def _count_word_chars(text: Column) -> Column:
    return length(reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text))


def _count_insults(text: Column) -> Column:
    def count_matches(lower_text: Column) -> Column:
        # Prefilter by substring: it is several times faster than the regex and rules out most texts.
        is_candidate = exists(lit(INSULTS), lambda insult: contains(lower_text, insult))
        count_whole_words = _matches(rf"\b(?:{'|'.join(INSULTS)})s?\b")
        return when(is_candidate, count_whole_words(lower_text)).otherwise(0)

    return _evaluate_once(lower(text), count_matches)


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": _count_word_chars,
    "n_symbols": _matches("[#*$%&|<>]"),
    "n_dup_lines": duplicate_lines,
    "n_repeat_words": repeat_words,
    "n_lines": lambda text: size(_nonblank_lines(text)),
    "n_bullet_lines": _make_line_counter(
        lambda line: substring(line, 1, 2).isin(_BULLETS)
    ),
    "n_ellipsis_lines": _make_line_counter(
        lambda line: line.endswith("...") | line.endswith("…")
    ),
    "n_letter_words": _matches(r"\p{L}[^\x20\x09-\x0D]*"),
    "n_capital_runs": _matches(r"\p{Lu}{2,}"),
    "n_insults": _count_insults,
}
