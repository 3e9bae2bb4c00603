"""A character trigram model of a corpus, and the restoring of disguised words with it.

Words are disguised with look-alike symbols ("1d10t"), repeated letters ("iddiot") and
separators ("i d i o t", "id.iot", "id iot").  All readings of such a word form a lattice;
the Viterbi path under the trigram model and a model of the disguises is the likeliest one.
A word with a single reading is its own best path and is left as it is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters that a symbol may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}

_CLASSES = 64  # 0: no letter, 1-26: a-z, 27-58: from U+00DF, 63: any other letter
_LOG_DROPPED, _LOG_LITERAL, _LOG_SHORTENED = math.log(0.05), math.log(1e-4), math.log(0.2)
_SYMBOL = "".join(map(re.escape, LOOK_ALIKES))
_SEPARATOR = r"[ ._*\-]"
_DISGUISED = re.compile(rf"[{_SYMBOL}]|([^\W_])\1|[^\W_]{_SEPARATOR}+[^\W_]")
_WORD = re.compile(r"[^\W\d_]+")
_RUNS = re.compile(r"(.)\1*", re.DOTALL)
_SPACED = re.compile(rf"(?<![^\s])(?:[^\W_]|[{_SYMBOL}])(?:[ ._*\-](?:[^\W_]|[{_SYMBOL}])){{2,}}(?![^\s.,;:?])")


def _class_table() -> np.ndarray:
    table = np.zeros(0x250, np.uint8)
    for code in range(len(table)):
        if chr(code).isalpha():
            table[code] = code - 96 if 97 <= code <= 122 else code - 0xDF + 27 if 0xDF <= code < 0xFF else 63
    return table


_TABLE = _class_table()


def _classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return np.where(codes < len(_TABLE), _TABLE[np.minimum(codes, len(_TABLE) - 1)], 63).astype(np.int64)


def count_trigrams(docs: DataFrame) -> DataFrame:
    """``trigram`` (a number under 64 ** 3) and its ``count`` over all texts of ``docs``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CLASSES ** 3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                c = _classes(f"  {(text.as_py() or '').lower()} ")
                np.add.at(total, (c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:], 1)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"trigram": pa.array(seen), "count": pa.array(total[seen])})

    return (docs.select("text").mapInArrow(counted, "trigram long, count long")
            .groupBy("trigram").agg(F.sum("count").alias("count")))


class LetterModel:
    """Log-probabilities of a letter after the two before it."""

    def __init__(self, trigrams: list[tuple[int, int]]) -> None:
        counts = np.zeros(_CLASSES ** 3)
        for trigram, count in trigrams:
            counts[trigram] = count
        counts = counts.reshape((_CLASSES,) * 3)
        pairs = counts.sum(0)
        single = (pairs.sum(0) + 1) / (pairs.sum() + _CLASSES)
        after_one = (pairs + 5 * single) / (pairs.sum(1, keepdims=True) + 5)
        # One list, as single numbers are read from it.
        self.log = np.log((counts + 5 * after_one) / (counts.sum(2, keepdims=True) + 5)).ravel().tolist()

    def restore(self, disguised: str) -> str:
        """The likeliest reading of a lower-case string."""
        paths: dict[tuple[int, int], tuple] = {(0, 0): (0.0, None)}
        for run in _RUNS.finditer(disguised):
            new: dict[tuple[int, int], tuple] = {}
            for letters, codes, cost in _readings(run[1], min(len(run[0]), 3)):
                for (a, b), (score, back) in paths.items():
                    score += cost
                    for c in codes:
                        score += self.log[(a * _CLASSES + b) * _CLASSES + c]
                        a, b = b, c
                    if (a, b) not in new or score > new[a, b][0]:
                        new[a, b] = (score, (back, letters))
            paths = new
        back = max(((score + self.log[(a * _CLASSES + b) * _CLASSES], back)
                    for (a, b), (score, back) in paths.items()), key=lambda path: path[0])[1]
        parts = []
        while back:
            back, letters = back
            parts.append(letters)
        return "".join(reversed(parts))


@lru_cache(1 << 12)
def _readings(char: str, times: int) -> list[tuple[str, list[int], float]]:
    """What a run of one character may stand for: letters, their classes and a log-probability."""
    if char in LOOK_ALIKES:
        found = [(x * n, 0.0) for x in LOOK_ALIKES[char] for n in range(1, min(times, 2) + 1)]
        found += [(" ", _LOG_LITERAL), *([] if char.isdigit() else [("", _LOG_DROPPED)])]
    elif char.isalpha():
        found = [(char, 0.0 if times != 2 else _LOG_SHORTENED), *([(char * 2, 0.0)] if times > 1 else [])]
    else:
        found = [(" ", 0.0), ("", 0.0)] if char in " ._*-" else [(" ", 0.0)]
    return [(letters, _classes(letters).tolist(), cost) for letters, cost in found]


def spaced_words(text: str) -> list[str]:
    """Stretches of single characters with a separator between each two."""
    return [x[0] for x in _SPACED.finditer(text)]


def split_spellings(marks: Iterable[str]) -> re.Pattern:
    """Finds stretches of text that may be read as a word with one of ``marks``, however its
    letters are disguised and set apart.  A mark is a word's beginning, or a whole word and "."."""
    # Longer marks first, as a shorter one may end before the next separator.
    marks = sorted(marks, key=lambda m: (m[0], -len(m), m))
    ways = [f"{_any_of(_signs(first))}(?:{'|'.join(map(_spelling, own))})"
            for first, own in groupby(marks, key=lambda m: m[0])]
    return re.compile(rf"(?<![^\W_])(?<![{_SYMBOL}])(?:{'|'.join(ways) or '(?!)'})")


def _signs(letter: str) -> set[str]:
    return {letter, *(symbol for symbol, read in LOOK_ALIKES.items() if letter in read)}


def _any_of(signs: set[str]) -> str:
    return f"[{''.join(map(re.escape, sorted(signs)))}]"


def _spelling(mark: str) -> str:
    """Pattern of all ways to go on with ``mark`` after its first character.  Neighbours that
    share a symbol are matched as one group, so that no character can be matched in two ways
    and no time is lost on retries."""
    groups: list[tuple[set[str], int]] = []
    for letter in mark.removesuffix("."):
        signs = _signs(letter)
        if groups and groups[-1][0] & signs:
            groups[-1] = (groups[-1][0] | signs, groups[-1][1] + 1)
        else:
            groups.append((signs, 1))
    parts = []
    for signs, count in groups:
        run = _any_of(signs)
        more = f"(?:{_SEPARATOR}*+{run}++){{0,{count - 1}}}+" if count > 1 else ""
        parts.append(f"{run}{'++' if parts else '*+'}{more}")
    return f"{_SEPARATOR}*+".join(parts) + (r"(?![^\W_])" if mark.endswith(".") else r"\S*+")


def letters_of(token: str, model: LetterModel) -> list[str]:
    """The words of a lower-case token and, if it can be read in more than one way, those of
    its likeliest reading."""
    words = _WORD.findall(token)
    if words and _DISGUISED.search(token):
        words += _WORD.findall(model.restore(token))
    return words
