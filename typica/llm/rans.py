"""Range asymmetric numeral system for integer ids, vectorised over blocks and lanes with NumPy.

A section holds the ids of a run of documents.  One frequency table serves all its blocks; each
block is coded on its own by ``LANES`` interleaved coders that share one stream of 32-bit words.
Checkpoints store the coders' states and the place in the stream, so decoding can start inside a
block, and every block has a checksum.  Blocks are independent, so any of them decodes alone.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

MAGIC = b"RANS0001"
LANES = 128
BLOCK_IDS = 1 << 16
#: Coding steps between two checkpoints; a step codes one id in every lane.
CHECKPOINT_STEPS = 128
SMALL_IDS = 1 << 22
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
HEADER = struct.Struct("<8sQIIIIII")


def distinct_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids in order, the place of each id among them, and their counts; counted without sorting while ids are small."""
    if int(ids.max()) >= SMALL_IDS:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places = np.zeros(len(counts), dtype=np.int32)
    places[symbols] = np.arange(len(symbols))
    return symbols, places[ids], counts[symbols]


def frequency_table(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Frequencies in proportion to the counts, none of them zero, and the power of two that they add up to."""
    bits = max(12, min(18, int(counts.sum()).bit_length()), len(counts).bit_length() + 2)
    total = 1 << bits
    freqs = np.maximum(1, counts * total // counts.sum())
    spare = total - int(freqs.sum())
    if spare > 0:
        freqs[np.argmax(freqs)] += spare
    while spare < 0:  # rare ids were rounded up: take it back from the frequent ones
        most = np.argmax(freqs)
        cut = min(-spare, int(freqs[most]) // 2)
        freqs[most] -= cut
        spare += cut
    return freqs.astype("<u4"), bits


def encode_section(ids: np.ndarray) -> bytes:
    """Code a section of ids; an empty section is a header alone."""
    n = len(ids)
    if not n:
        return HEADER.pack(MAGIC, 0, 0, 0, 0, 0, 0, 0)
    symbols, order, counts = distinct_ids(ids)
    freqs, bits = frequency_table(counts)
    blocks = -(-n // BLOCK_IDS)
    steps = -(-n // (blocks * LANES))
    # Steps run over all blocks at once; ids past the end repeat the commonest one and are cut when read.
    padded = np.full(blocks * steps * LANES, np.argmax(freqs), dtype=np.int64)
    padded[:n] = order
    grid = np.ascontiguousarray(padded.reshape(blocks, steps, LANES).transpose(1, 0, 2)).reshape(steps, -1)
    freq = freqs.astype(np.uint64)
    below = np.cumsum(freq, dtype=np.uint64) - freq
    limit = ((LOWEST >> np.uint64(bits)) << WORD) * freq
    state = np.full(blocks * LANES, LOWEST, dtype=np.uint64)
    full = np.zeros((steps, blocks * LANES), dtype=bool)
    words = np.zeros((steps, blocks * LANES), dtype="<u4")
    marks = {}
    for step in range(steps - 1, -1, -1):
        s = grid[step]
        f = freq[s]
        out = state >= limit[s]
        full[step] = out
        words[step] = state & np.uint64(0xFFFFFFFF)
        state = np.where(out, state >> WORD, state)
        whole, part = np.divmod(state, f)
        state = (whole << np.uint64(bits)) + part + below[s]
        if step % CHECKPOINT_STEPS == 0:
            marks[step] = state
    full, words = full.reshape(steps, blocks, LANES), words.reshape(steps, blocks, LANES)
    table = zlib.compress(symbols.astype("<u4").tobytes() + freqs.tobytes(), 1)
    states = np.stack([marks[s] for s in sorted(marks)]).reshape(-1, blocks, LANES)
    before = np.concatenate([np.zeros((1, blocks), np.int64), np.cumsum(full.sum(2), axis=0)])[sorted(marks)]
    parts, directory = [], []
    for b in range(blocks):
        body = before[:, b].astype("<u4").tobytes() + states[:, b].astype("<u8").tobytes() + words[:, b][full[:, b]].tobytes()
        parts.append(body)
        directory.append((len(body), zlib.crc32(body)))
    head = HEADER.pack(MAGIC, n, len(symbols), bits, blocks, steps, len(marks), len(table))
    return head + table + np.array(directory, dtype="<u4").tobytes() + b"".join(parts)


@dataclass
class Section:
    """A coded section opened for decoding of any run of its blocks."""

    data: bytes

    def __post_init__(self):
        (magic, self.n, count, self.bits, self.blocks, self.steps, self.marks, size) = HEADER.unpack_from(self.data)
        if magic != MAGIC:
            raise ValueError("this is not a coded section")
        if not self.n:
            return
        at = HEADER.size
        table = np.frombuffer(zlib.decompress(self.data[at:at + size]), dtype="<u4")
        self.symbols, freqs = table[:count], table[count:]
        self.freq = freqs.astype(np.uint64)
        self.below = np.cumsum(self.freq, dtype=np.uint64) - self.freq
        self.slots = np.repeat(np.arange(count), freqs)
        at += size
        self.directory = np.frombuffer(self.data, dtype="<u4", count=2 * self.blocks, offset=at).reshape(-1, 2)
        sizes = self.directory[:, 0].astype(np.int64)
        self.starts = at + 8 * self.blocks + np.cumsum(sizes) - sizes

    def block(self, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in the stream and states at the checkpoints, then the stream, of a block that is whole."""
        size, crc = map(int, self.directory[b])
        body = self.data[int(self.starts[b]):int(self.starts[b]) + size]
        if len(body) != size or zlib.crc32(body) != crc:
            raise ValueError(f"block {b} is damaged: its checksum differs")
        cut = 4 * self.marks
        end = cut + 8 * self.marks * LANES
        return (np.frombuffer(body[:cut], "<u4"), np.frombuffer(body[cut:end], "<u8").reshape(-1, LANES),
                np.frombuffer(body[end:], "<u4"))

    def decode(self, first: int = 0, last: int | None = None, mark: int = 0) -> np.ndarray:
        """Ids of blocks ``first`` to before ``last``, all from checkpoint ``mark`` on."""
        if not self.n:
            return np.zeros(0, "<u4")
        last = self.blocks if last is None else last
        opened = [self.block(b) for b in range(first, last)]
        stream = np.concatenate([x[2] for x in opened] + [np.zeros(1, "<u4")]).astype(np.uint64)
        sizes = np.array([len(x[2]) for x in opened])
        at = np.cumsum(sizes) - sizes + np.array([int(x[0][mark]) for x in opened])
        state = np.stack([x[1][mark] for x in opened])
        begin = mark * CHECKPOINT_STEPS
        out = np.empty((self.steps - begin, len(opened), LANES), dtype=np.int32)
        shift, mask = np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        for step in range(self.steps - begin):
            slot = state & mask
            s = self.slots[slot.astype(np.int64)]
            out[step] = s
            state = self.freq[s] * (state >> shift) + slot - self.below[s]
            low = state < LOWEST
            seen = np.cumsum(low, axis=1)
            word = stream[np.minimum(at[:, None] + seen - 1, len(stream) - 1)]
            state = np.where(low, (state << WORD) | word, state)
            at = at + seen[:, -1]
        ids = self.symbols[out.transpose(1, 0, 2)]
        if last == self.blocks:
            kept = self.n - (self.blocks - 1) * self.steps * LANES - begin * LANES
            return np.concatenate([ids[:-1].ravel(), ids[-1].ravel()[:max(0, kept)]])
        return ids.ravel()
