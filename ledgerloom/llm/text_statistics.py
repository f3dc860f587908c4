"""Text statistics used by the quality rules. Words are split on ASCII whitespace, and lines on ``\\n``."""

import re
from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from ledgerloom.llm.batches import apply_scalar_udf
from ledgerloom.llm.columns import to_valid_utf8

SYMBOLS = b"#*$%&|<>"

# The most common stop words in English, French, German and Spanish.
STOP_WORDS = frozenset(b"""
    a and are as be by for from have in is it of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der die ein eine im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
    """.split())

# Leading and trailing punctuation that is normal for a word in prose.
_PUNCTUATION = ".,;:?\"'()[]«»„“”‘’¿¡…。、，"

_SENTENCE_END_PATTERN = re.compile(rb"[.?](?!\S)")


class TextStatistics(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_sentences: int
    n_exclamations: int
    n_doubled_words: int
    n_function_words: int
    n_plain_words: int
    n_capital_words: int
    n_letterless_words: int


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the ``TextStatistics`` fields, computed over the full text. All are 0 for null text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words in any trigram that occurs more
    than once. ``n_doubled_words`` counts words equal to the previous word. ``n_plain_words`` counts alphabetic
    words, ignoring surrounding punctuation, minus the doubled words so that repetition does not inflate it.
    """
    schema = ", ".join(f"{name} long" for name in TextStatistics._fields)
    return apply_scalar_udf(measure, schema, to_valid_utf8(text))


def measure(text: str) -> TextStatistics:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    n_doubled = sum(map(eq, words, words[1:]))
    n_plain = n_uppercase = n_letterless = 0
    for word, count in zip(map(bytes.decode, word_counts), word_counts.values()):
        if word.strip(_PUNCTUATION).isalpha():
            n_plain += count
        elif not any(map(str.isalpha, word)):
            n_letterless += count
        if word.isupper() and len(word) > 1:
            n_uppercase += count
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - _count_occurrences(data, b" \t\n\v\f\r"),
        n_symbols=_count_occurrences(data, SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_trigrams(words),
        n_lines=len(lines),
        n_sentences=len(_SENTENCE_END_PATTERN.findall(data)),
        n_exclamations=data.count(b"!"),
        n_doubled_words=n_doubled,
        n_function_words=sum(
            word_counts[word] for word in word_counts.keys() & STOP_WORDS
        ),
        n_plain_words=max(n_plain - n_doubled, 0),
        n_capital_words=n_uppercase,
        n_letterless_words=n_letterless,
    )


def _count_occurrences(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    n_trigrams = len(words) - 2
    if n_trigrams < 2:
        return 0
    first_index_by_trigram: dict[tuple[bytes, ...], int] = {}
    first_indices = np.fromiter(
        map(
            first_index_by_trigram.setdefault,
            zip(words, words[1:], words[2:]),
            range(n_trigrams),
        ),
        np.int64,
        n_trigrams,
    )
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [True] * 3)))
