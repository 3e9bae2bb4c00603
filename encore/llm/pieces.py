"""SentencePiece encoding and decoding by a Viterbi search over batches of words.

Words of equal length advance together, one character at a time.  At each place the hashes
of all substrings that end there are looked up among the sorted hashes of the pieces, and
the best of those found is stored as the way back.  In a unigram model the best is the one
with the largest sum of scores.  In a BPE model it is the only one that merging would put
after the piece before it: a sequence is what BPE yields if each two neighbours are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

_SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LONG = 48  # longer words go one by one
_WORDS_KEPT = 400_000
_TOGETHER = 4096
_MAYBE = np.uint64(44)
_CHUNK = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6


class Pieces:
    """The pieces of a SentencePiece model file, and the words met so far."""

    def __init__(self, path: str) -> None:
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            content = file.read()
        model.ParseFromString(content)
        self.digest = xxhash.xxh3_128_digest(content)
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        self.bpe = model.trainer_spec.model_type == 2
        self.prefix = _SPACE if spec.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (_NORMAL, _USER_DEFINED)}
        self.scores = np.array([p.score for p in model.pieces])
        self.bytes_at = min(i for i, p in enumerate(model.pieces) if p.type == _BYTE)
        self.raw = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else
                    p.piece.replace(_SPACE, " ").encode() if p.type in (_NORMAL, _USER_DEFINED) else b""
                    for p in model.pieces]
        self.longest = max(map(len, self.ids))
        self.lengths = np.array([len(p.piece) for p in model.pieces])
        self.names = [p.piece for p in model.pieces]
        known = "".join(sorted(c for c in self.ids if len(c) == 1))
        self.unknown = re.compile(f"([^{re.escape(known)}])")
        hashes = np.array([_hashes(np.array([[ord(c)] for c in p], np.uint64))[-1, 0] for p in self.ids])
        order = np.argsort(hashes)
        self.keys, self.key_ids = hashes[order], np.array([*self.ids.values()])[order]
        self.maybe = np.zeros(1 << 20, bool)  # whether a key begins with these 20 bits
        self.maybe[self.keys >> _MAYBE] = True
        self.powers = np.array([pow(int(_BASE), n, 1 << 64) for n in range(_LONG + 1)], np.uint64)
        self.pairs, self.pair_fits = np.full(1 << 20, -1), np.zeros(1 << 20, bool)
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.edges: dict[tuple[int, int], list] = {}
        self.words: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for null and empty ones."""
        chunked = [self._chunks(t) if t else [] for t in texts]
        if len(self.words) > _WORDS_KEPT:
            self.words.clear()
        self._learn(set().union(*chunked) - self.words.keys())
        return [np.frombuffer(b"".join(map(self.words.__getitem__, chunks)), np.int32) for chunks in chunked]

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text

    def _chunks(self, text: str) -> list[str]:
        """Parts of a text that no piece crosses: each begins at white space."""
        if self.prefix and _SPACE not in text and "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")  # the usual case; the space before each is implied
        return [x[1:] if x[0] == _SPACE and x[1:2] not in ("", _SPACE) else "\0" + x
                for x in _CHUNK.findall(self.prefix + text.replace(" ", _SPACE))]

    def _learn(self, chunks: set[str]) -> None:
        plain = [c for c in chunks if c[0] != "\0" and not self.unknown.search(c)]
        for c, ids in zip(plain, self._ids_of([_SPACE + c for c in plain])):
            self.words[c] = ids
        mixed = {c: self.unknown.split(c[1:] if c[0] == "\0" else _SPACE + c) for c in chunks.difference(plain)}
        words = [*{w for parts in mixed.values() for w in parts[::2] if w}]
        found = dict(zip(words, self._ids_of(words)))
        for c, parts in mixed.items():
            self.words[c] = b"".join(
                found[w] if i % 2 == 0 else np.array([self.bytes_at + b for b in w.encode()], np.int32).tobytes()
                for i, w in enumerate(parts) if w)

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of words without unknown characters, as bytes."""
        found: list[bytes] = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for length, group in groupby(order, key=lambda i: len(words[i])):
            for same in batched(group, _TOGETHER):
                some = [words[i] for i in same]
                for i, ids in zip(same, self._search(some, length) if length <= _LONG else map(self._search_long, some)):
                    found[i] = ids
        return found

    def _search(self, words: list[str], length: int) -> list[bytes]:
        """Ids of words of one length.  Rows of the tables are places, columns are words."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, length).T.astype(np.uint64)
        hashes = np.concatenate([np.zeros((1, len(words)), np.uint64), _hashes(codes)])
        last = np.full((length + 1, len(words)), -1, np.int32)
        best = np.full((length + 1, len(words)), -np.inf)
        best[0] = 0
        for end in range(1, length + 1):
            low = max(0, end - self.longest)
            wanted = hashes[end] - hashes[low:end] * self.powers[end - low:0:-1, None]
            start, word = np.nonzero(self.maybe[wanted >> _MAYBE])
            wanted = wanted[start, word]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[at] == wanted
            start, word, piece = start[known] + low, word[known], self.key_ids[at[known]]
            if self.bpe:
                value = np.where(self._follow(last[start, word], piece, start == 0), 0.0, -np.inf)
            else:
                value = best[start, word] + self.scores[piece]
            np.maximum.at(best[end], word, value)
            top = (value == best[end, word]) & (value > -np.inf)
            last[end, word[top][::-1]] = piece[top][::-1]  # of equals the longest piece
        # All words walk back together from their ends.
        end, steps, columns = np.full(len(words), length), [], np.arange(len(words))
        while (end > 0).any():
            piece = np.where(end > 0, last[end, columns], -1)
            steps.append(piece)
            end = np.where(end > 0, end - self.lengths[piece], 0)
        path = np.stack(steps[::-1], axis=1).astype(np.int32)
        ids, ends = path[path >= 0].tobytes(), np.cumsum(4 * (path >= 0).sum(axis=1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _search_long(self, word: str) -> bytes:
        """The same search for one word."""
        last, best = [-1] * (len(word) + 1), [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = self.ids.get(word[start:end])
                if piece is None or start and last[start] < 0:
                    continue
                value = (0.0 if self._pair(last[start], piece) else -np.inf) if self.bpe else best[start] + self.scores[piece]
                if value > best[end]:
                    best[end], last[end] = value, piece
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= self.lengths[last[end]]
        return np.array(ids[::-1], np.int32).tobytes()

    def _follow(self, before: np.ndarray, piece: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether merging leaves each two neighbours, or a first piece, as they are.  Answers
        are kept in a table of fixed size, where a new one may take the place of another."""
        keys = (before.astype(np.int64) + 1) * len(self.names) + piece
        slots = keys * 0x2545F4914F6CDD1D >> 43 & len(self.pairs) - 1
        fits = self.pair_fits[slots]
        new = np.flatnonzero(self.pairs[slots] != keys)
        if len(new):
            asked, one, back = np.unique(keys[new], return_index=True, return_inverse=True)
            answers = np.array([self._pair(k // len(self.names) - 1, k % len(self.names)) for k in asked.tolist()])
            fits[new] = answers[back]
            self.pairs[slots[new[one]]], self.pair_fits[slots[new[one]]] = asked, answers
        return fits & (first | (before >= 0))

    def _pair(self, before: int, piece: int) -> bool:
        if before < 0:
            return self._halves(self.names[piece]) is not None
        return self._apart(self._edge(piece, 0), self._edge(before, 1))

    def _apart(self, right: list[tuple], left: list[tuple]) -> bool:
        """Whether no merge joins the edges of two neighbours while both grow."""
        for x, made_x, gone_x in left:
            for y, made_y, gone_y in right:
                piece = self.ids.get(x + y)
                if piece is not None:
                    rank = -self.scores[piece]
                    at = (max(rank, made_x, made_y), rank)
                    if at < gone_x and at <= gone_y:  # of equals the leftmost merges first
                        return False
        return True

    def _edge(self, piece: int, side: int) -> list[tuple[str, float, tuple[float, float]]]:
        """What stands at one edge of a piece while it is merged, last first: the part, when
        it was made, and when (and with what rank) it was merged into the next."""
        edge = self.edges.get((piece, side))
        if edge is None:
            name = self.names[piece]
            edge = [(name, self._made(name), (np.inf, np.inf))]
            while len(name) > 1:
                made, rank = self._made(name), -self.scores[self.ids[name]]
                name = (self._halves(name) or name)[side]
                edge.append((name, self._made(name), (made, rank)))
            self.edges[piece, side] = edge
        return edge

    def _made(self, name: str) -> float:
        if len(name) == 1:
            return 0.0
        return max(-self.scores[self.ids[name]], *map(self._made, self._halves(name) or ("", "")[:0]), 0.0)

    def _halves(self, name: str) -> tuple[str, str] | None:
        """The two parts that a piece is merged from; None if merging does not lead to it."""
        if name not in self.halves:
            parts = list(name)
            while len(parts) > 2:
                joined = [(-self.scores[self.ids[x + y]], i) for i, (x, y) in enumerate(zip(parts, parts[1:]))
                          if x + y in self.ids]
                if not joined:
                    break
                i = min(joined)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[name] = (parts[0], parts[-1]) if len(parts) <= 2 else None
        return self.halves[name]


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of all beginnings of each column, modulo 2 ** 64."""
    out = np.empty_like(codes)
    total = np.zeros(codes.shape[1], np.uint64)
    for i, row in enumerate(codes):
        out[i] = total = total * _BASE + row + np.uint64(1)
    return out


_WARM: dict[bytes, Pieces] = {}


def _warm(pieces: Pieces) -> Pieces:
    """The same pieces with the words that this process has met in earlier tasks."""
    return _WARM.setdefault(pieces.digest, pieces)


def _model(path: str | None) -> Pieces:
    return Pieces(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _encoded(texts: pa.Array, pieces: Pieces, check: bool) -> tuple[pa.Array, pa.Array]:
    """Ids of each text and, if asked for, whether they decode to it."""
    ids, restored = [np.empty(0, np.int32)], []
    for at in range(0, len(texts), 500):
        some = texts[at:at + 500].to_pylist()
        new = pieces.encode(some)
        ids += new
        restored += [pieces.decode(x.tolist()) == (t or "") for x, t in zip(new, some)] if check else [None] * len(some)
    ends = np.cumsum([*map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))), pa.array(restored, pa.bool_())


def piece_ids(text: Column, model: str | None = None) -> Column:
    """Ids (array of int) of ``text`` under the SentencePiece model file ``model``, by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names.  No ids for null and empty
    texts.  Characters without a piece become their UTF-8 bytes."""
    pieces = _model(model)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _encoded(texts, _warm(pieces), check=False)[0]
    return encoded(text)


def checked_piece_ids(text: Column, model: str | None = None) -> Column:
    """``piece_ids`` and whether they decode to the text (``restored``), as a struct.  A text
    that holds U+2581, the pieces' sign for a space, is not restored."""
    pieces = _model(model)

    @F.arrow_udf("piece_ids array<int>, restored boolean")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.StructArray.from_arrays(_encoded(texts, _warm(pieces), check=True), ["piece_ids", "restored"])
    return encoded(text)


def text_of(ids: Column, model: str | None = None) -> Column:
    """The text that :func:`piece_ids` made ``ids`` from; empty for null."""
    pieces = _model(model)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.array([pieces.decode(x.values.to_pylist()) if x.is_valid else "" for x in lists], pa.string())
    return decoded(ids)
