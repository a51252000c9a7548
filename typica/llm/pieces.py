"""Encode and decode text with SentencePiece vocabularies by unigram Viterbi over a double-array trie.

The pieces' log scores come from the model file.  Vocabularies made by merging store ranks instead
of log scores; those are turned into log-probabilities by Zipf's law.  Characters that no piece
covers become byte pieces, spaces become the marker U+2581, and decoding restores the exact text.
"""

from __future__ import annotations

import math
import re
import struct
import sys
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: Distinct words kept per worker process, and their characters; the store starts afresh beyond either.
MAX_KNOWN_WORDS = 600_000
MAX_KNOWN_CHARS = 16 << 20
#: Texts are split into words together until they hold this many characters; their new words are encoded at once.
CHARS_AT_ONCE = 1 << 16
#: Pieces found in new words that are weighed at a time.
MATCHES_AT_ONCE = 1 << 16


class DoubleArrayTrie:
    """Trie in two arrays: the child of node s by code c is base[s] + c if check holds s there."""

    def __init__(self, words: dict[str, int]):
        self.codes = {c: i + 1 for i, c in enumerate(sorted({c for w in words for c in w}))}
        root: dict = {}
        for word, value in words.items():
            node = root
            for c in word:
                node = node.setdefault(self.codes[c], {})
            node[0] = value
        self.base, self.check, self.value = [0], [0], [-1]
        free, queue = 1, [(0, root)]
        while queue:
            at, node = queue.pop()
            self.value[at] = node.pop(0, -1)
            if not node:
                continue
            first, last, tries = min(node), max(node), 0
            start = max(1, free - first)
            while True:
                self._grow(start + last + 1)
                if all(self.check[start + c] < 0 for c in node):
                    break
                start += 1
                tries += 1
            if tries > 20:      # nearly full up to here: later searches start further on
                free = start + first
            self.base[at] = start
            for c in node:
                self.check[start + c] = at
            queue += [(start + c, child) for c, child in node.items()]
        self._grow(max(self.base) + len(self.codes) + 1)
        self.base, self.check, self.value = (np.array(x, np.int64) for x in (self.base, self.check, self.value))
        self.code_of = np.zeros(sys.maxunicode + 1, np.int32)
        self.code_of[[ord(c) for c in self.codes]] = list(self.codes.values())

    def _grow(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more

    def matches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and value of every word found anywhere in ``codes``, by start; no word spans a zero.

        All starts walk down the trie together, one character a step.
        """
        at = np.flatnonzero(codes)
        node, found, length = np.zeros(len(at), np.int64), [], 0
        while len(at):
            code = codes[at + length]
            to = self.base[node] + code
            goes_on = (code > 0) & (self.check[to] == node)
            at, node, length = at[goes_on], to[goes_on], length + 1
            word = self.value[node] >= 0
            found.append((at[word], at[word] + length, self.value[node[word]]))
        starts, ends, values = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order], values[order]


class PieceTokenizer:
    """Unigram encoder and decoder for the pieces of a SentencePiece model file."""

    def __init__(self, pieces: list[str], scores: list[float], special: set[int] = frozenset()):
        self.pieces = pieces
        self.bytes = {int(m[1], 16): i for i, p in enumerate(pieces) if (m := BYTE_PIECE.fullmatch(p))}
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary lacks byte pieces")
        words = {p: i for i, p in enumerate(pieces) if p and i not in special and i not in self.bytes.values()}
        if all(scores[i] == int(scores[i]) for i in words.values()):      # ranks of merges
            total = math.log(sum(1 / (r + 2) for r in range(len(words))))
            scores = list(scores)
            for rank, i in enumerate(sorted(words.values(), key=lambda i: (-scores[i], i))):
                scores[i] = -math.log(rank + 2) - total
        self.scores = np.array(scores, np.float64)
        self.byte_score = min(scores[i] for i in words.values()) - 10
        self.trie = DoubleArrayTrie(words)
        # Where no piece has a marker after another character, words can be encoded one by one.
        inside = any(MARKER in p.lstrip(MARKER) for p in words)
        lines = any("\n" in p for p in words)
        self.cut = re.compile(r"(?s).+" if inside or lines else " *[^ \n]+| +|\n")
        # A marker in the text itself goes in as bytes, so that it isn't read back as a space; it is the word None.
        self.marker = np.array([self.bytes[b] for b in MARKER.encode()], "<u4").tobytes()
        self.known: dict[str | None, bytes] = {None: self.marker}
        self.known_chars = 0

    @classmethod
    def from_file(cls, path: str) -> "PieceTokenizer":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], special)

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of each word's segmentation with the highest sum of scores; of equal ones, that whose last pieces start first."""
        text = "\0".join(words).replace(" ", MARKER) + "\0"
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(lengths + 1) - lengths - 1
        codes = self.trie.code_of[chars]
        codes[begins + lengths] = 0
        starts, ends, pieces = self.trie.matches(codes)
        # A character that is no piece by itself may become bytes.
        alone = np.ones(len(chars), bool)
        alone[starts[ends == starts + 1]] = False
        alone[begins + lengths] = False
        alone = np.flatnonzero(alone)
        scores = np.concatenate([self.scores[pieces], np.full(len(alone), self.byte_score)])
        starts, ends = np.concatenate([starts, alone]), np.concatenate([ends, alone + 1])
        pieces = np.concatenate([pieces, np.full(len(alone), -1)])
        order = np.argsort(starts, kind="stable")
        best, came_from, chosen = [-math.inf] * len(chars), [0] * len(chars), [-1] * len(chars)
        for at in begins.tolist():
            best[at] = 0.0
        for at in range(0, len(order), MATCHES_AT_ONCE):
            some = order[at:at + MATCHES_AT_ONCE]
            for start, end, piece, score in zip(starts[some].tolist(), ends[some].tolist(), pieces[some].tolist(), scores[some].tolist()):
                total = best[start] + score
                if total > best[end]:
                    best[end], came_from[end], chosen[end] = total, start, piece
        for word, begin, length in zip(words, begins.tolist(), lengths.tolist()):
            ids, end = [], begin + length
            while end > begin:
                piece, start = chosen[end], came_from[end]
                if piece >= 0:
                    ids.append(piece)
                else:
                    ids += [self.bytes[b] for b in reversed(text[start].encode())]
                end = start
            self.known[word] = struct.pack(f"<{len(ids)}I", *reversed(ids))
        self.known_chars += len(text)

    def _words(self, text: str) -> list:
        """The words of a text, each with the spaces before it; an empty text has none."""
        if MARKER not in text:
            return self.cut.findall(" " + text) if text else []
        words = []
        for i, part in enumerate(text.split(MARKER)):
            words += [None] * (i > 0) + self.cut.findall(" " * (not i) + part)
        return words

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        waiting, chars = [], 0
        for at, text in enumerate(texts, 1):
            waiting.append(self._words(text))
            chars += len(text)
            if chars < CHARS_AT_ONCE and at < len(texts):
                continue
            if len(self.known) > MAX_KNOWN_WORDS or self.known_chars > MAX_KNOWN_CHARS:
                self.known, self.known_chars = {None: self.marker}, 0
            new = set().union(*waiting).difference(self.known)
            if new:
                self._learn(list(new))
            for words in waiting:
                yield b"".join(map(self.known.__getitem__, words))
            waiting, chars = [], 0

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        return next(self.encode_all([text]))

    def decode(self, ids: bytes) -> str:
        """The text that ``encode`` was given."""
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        spelled = self._spelled = getattr(self, "_spelled", None) or [
            values.get(i, p.replace(MARKER, " ").encode()) for i, p in enumerate(self.pieces)]
        return b"".join(map(spelled.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of this worker process, with the words it has met so far."""
    return PieceTokenizer.from_file(path)


def encode_and_decode(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode whole texts and decode them again.

    Returns ``doc_id``, ``n_pieces``, ``ids_crc32`` and ``restored`` (the decoded text equals the
    original), with ``ids`` too if asked for.  A null text counts as empty; repeated rows are encoded
    alike, and a table without rows gives none.
    """
    def run(batches):
        tokenizer = piece_tokenizer(path)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = list(tokenizer.encode_all(texts))
            arrays = [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                      pa.array([tokenizer.decode(x) == t for x, t in zip(ids, texts)])]
            if with_ids:
                arrays.append(pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_pieces", "ids_crc32", "restored", "ids"][:len(arrays)])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_pieces long, ids_crc32 long, restored boolean" + ", ids array<int>" * with_ids)
