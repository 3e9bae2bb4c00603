"""Token counts that follow edits without encoding the whole text again.

A text is cut into stretches of whole pre-tokens.  A segment tree over them holds the
tokens of each stretch at its leaves and sums above.  An edit encodes only the stretches it
touches, and neighbours whose common border no longer lies between two pre-tokens, and
updates the sums on the way up.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_STRETCH = 512
_BORDER = re.compile(r"(?<=[a-zA-Z0-9.,;:!?]) ")

Counter = Callable[[list[str]], list[int]]


@dataclass
class TokenTree:
    """``parts``: the text's stretches.  ``sums[1]`` is the number of tokens, those below
    node i are at 2 i and 2 i + 1, and the leaves are the last half.  ``encoded``: code
    points given to the encoder so far."""
    parts: list[str]
    sums: list[int]
    encoded: int = field(default=0)

    @classmethod
    def of(cls, text: str, count: Counter) -> TokenTree:
        parts = _cut(text)
        width = 1 << (len(parts) - 1).bit_length()
        sums = [0] * width + count(parts) + [0] * (width - len(parts))
        for node in range(width - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return cls(parts, sums, len(text))

    @property
    def tokens(self) -> int:
        return self.sums[1]

    def edit(self, at: int, removed: int, added: str, count: Counter) -> None:
        """Put ``added`` in place of ``removed`` code points from ``at``; a place beyond the
        end means the end."""
        first = 0
        while first < len(self.parts) - 1 and at > len(self.parts[first]):
            at -= len(self.parts[first])
            first += 1
        last, text = first, self.parts[first]
        while last < len(self.parts) - 1 and len(text) < at + removed:
            last += 1
            text += self.parts[last]
        text = text[:at] + added + text[at + removed:]
        while first and text and not _apart(self.parts[first - 1], text):
            first -= 1
            text = self.parts[first] + text
        while last < len(self.parts) - 1 and text and not _apart(text, self.parts[last + 1]):
            last += 1
            text += self.parts[last]
        # An emptied stretch leaves two others side by side, whose border held before.
        new = _cut(text, last - first + 1)
        new += [""] * (last - first + 1 - len(new))
        self.parts[first:last + 1] = new
        self.encoded += len(text)
        self._update(first, count(new))

    def _update(self, first: int, counts: list[int]) -> None:
        low = first + len(self.sums) // 2
        high = low + len(counts) - 1
        self.sums[low:high + 1] = counts
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]


def _apart(left: str, right: str) -> bool:
    """Whether a pre-token must end between two stretches (empty ones do not part others)."""
    return bool(left and right and right[0] == " " and _BORDER.match(left[-1] + " ", 1))


def _cut(text: str, most: int | None = None) -> list[str]:
    """Stretches of about 512 code points that end where a pre-token must; at most ``most``."""
    parts, start = [], 0
    while most is None or len(parts) < most - 1:
        border = _BORDER.search(text, start + _STRETCH)
        if not border:
            break
        parts.append(text[start:border.start()])
        start = border.start()
    return [*parts, text[start:]]


def counter(ranks: dict[bytes, int]) -> Counter:
    """Counts the tokens of texts under byte-level BPE ``ranks``."""
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [len(encoding.encode_ordinary(t)) if t else 0 for t in texts]


def read_ranks(path: str) -> dict[bytes, int]:
    """A .tiktoken file: each line has a token in base64 and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def edited_counts(text: Column, edits: Column, ranks: dict[bytes, int]) -> Column:
    """``tokens`` of each text, ``edited_tokens`` after ``edits`` (an array of structs ``at``,
    ``removed``, ``added``, applied in turn), the ``edited`` text, and how many code points
    were ``encoded_again``.  A null text is empty; null edits are none, as are edits with a
    null place."""
    kind = pa.struct([("tokens", pa.int64()), ("edited_tokens", pa.int64()), ("edited", pa.string()),
                      ("encoded_again", pa.int64())])

    @F.arrow_udf("tokens long, edited_tokens long, edited string, encoded_again long")
    def counted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        count = counter(ranks)
        for texts, changes in batches:
            rows = []
            for one, change in zip(texts, changes):
                own = one.as_py() or ""
                tree = TokenTree.of(own, count)
                before = tree.tokens
                for e in change.as_py() or []:
                    if e and e["at"] is not None:
                        tree.edit(max(0, e["at"]), max(0, e["removed"] or 0), e["added"] or "", count)
                rows.append((before, tree.tokens, "".join(tree.parts), tree.encoded - len(own)))
            yield pa.array(rows, kind)
    return counted(text, edits)
