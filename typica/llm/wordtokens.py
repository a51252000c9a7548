"""Encode texts with a ``tokenizers`` vocabulary file, one distinct word at a time.

Tokenizers that cut at white space give a word the same ids wherever it stands, so each task
asks the tokenizer for every distinct word once and joins the stored ids.  Words of plain Latin
letters with trailing punctuation skip the tokenizer's normaliser and splitter, which cost more
than the merges themselves, and go to its model directly; all other words take the whole way.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain
from operator import add

import numpy as np

#: Letters whose normal form and lower case need no context, then marks that the splitter keeps together.
#: Words come one to a line; any other word fills the third group.
WORD_PARTS = re.compile("^(?:([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|*#$%&]*)|(.+))$", re.M)
WORD_END = "</w>"
#: Distinct words kept per worker process, and their bytes; the store starts afresh beyond either.
MAX_KNOWN_WORDS = 600_000
MAX_KNOWN_BYTES = 16 << 20
TEXT_CHUNK_BYTES = 2 << 20


def _byte_letters() -> dict[int, str]:
    """The printable stand-in that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """Ids of texts as little-endian unsigned 32-bit integers, white space dropped."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        vocab = self.whole.get_vocab(with_added_tokens=False)
        ends = np.zeros(max(vocab.values()) + 1, dtype=bool)
        ends[[i for piece, i in vocab.items() if piece.endswith(WORD_END)]] = True
        self.ends = ends
        self.model = None
        if ends.any() and self._drops_space():
            self.model = Tokenizer(self.whole.model)
            self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        elif not self._drops_space():
            raise ValueError(f"{path}: this vocabulary encodes white space, so words can't be encoded alone")
        self.letters = _byte_letters()
        del self.letters[ord(" ")]      # parts words here
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    def _drops_space(self) -> bool:
        apart = [i for w in ("one", "two") for i in self.whole.encode(w, add_special_tokens=False).ids]
        return self.whole.encode(" one \n two ", add_special_tokens=False).ids == apart

    def encode(self, texts: list[str | None]):
        """Yield the ids of each text as bytes; a null text has none."""
        chunk, size = [], 0
        for text in texts:
            chunk.append((text or "").encode().split())
            size += len(text or "")
            if size > TEXT_CHUNK_BYTES:
                yield from self._encode_words(chunk)
                chunk, size = [], 0
        yield from self._encode_words(chunk)

    def _encode_words(self, chunk: list[list[bytes]]):
        if len(self.known) > MAX_KNOWN_WORDS or self.known_bytes > MAX_KNOWN_BYTES:
            self.known, self.known_bytes = {}, 0
        known = self.known
        self._learn(list(set(chain.from_iterable(chunk)).difference(known)))
        for own in chunk:
            yield b"".join(map(known.__getitem__, own))

    def _learn(self, words: list[bytes]) -> None:
        if not words:
            return
        known, other, lines = self.known, words, b"\n".join(words)
        self.known_bytes += len(lines)
        if self.model:
            letters, marks, rest = zip(*WORD_PARTS.findall(lines.decode()))
            letters = "\n".join(letters).lower().encode().split(b"\n")
            marks = "\n".join(marks).encode().split(b"\n")
            known[b""] = b""
            self._learn_parts(list({*letters, *marks}.difference(known)))
            known.update(zip(words, map(add, map(known.__getitem__, letters), map(known.__getitem__, marks))))
            other = [word for word, whole in zip(words, rest) if whole]
        encoded = self.whole.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)
        for word, e in zip(other, encoded):
            known[word] = np.array(e.ids, dtype="<u4").tobytes()

    def _learn_parts(self, parts: list[bytes], at_once: int = 500) -> None:
        """Store the ids of words that the splitter leaves whole; a word's last piece marks its end."""
        lines = [parts[i:i + at_once] for i in range(0, len(parts), at_once)]
        spelled = [b" ".join(line).decode("latin-1").translate(self.letters) for line in lines]
        for line, e in zip(lines, self.model.encode_batch_fast(spelled, add_special_tokens=False) if lines else []):
            ids = np.array(e.ids, dtype="<u4")
            cuts = (np.flatnonzero(self.ends[ids]) + 1).tolist()
            if len(cuts) != len(line):
                raise ValueError("a word did not end in exactly one closing piece")
            raw, start = ids.tobytes(), 0
            for part, cut in zip(line, cuts):
                self.known[part] = raw[4 * start:4 * cut]
                start = cut


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, with the words it has met so far."""
    return WordTokenizer(path)
