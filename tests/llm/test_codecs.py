"""Tokenizers, entropy coding and packing plans without Spark."""

import os
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest

from typica.llm.packing import plan_runs
from typica.llm.pieces import PieceTokenizer
from typica.llm.rans import BLOCK_IDS, CHECKPOINT_STEPS, LANES, Section, encode_section
from typica.llm.wordtokens import WordTokenizer

# Made up to hold odd characters, unclosed signs and special-token spellings.
ODD_TEXTS = ["", " ", "\n\n", "don't 'S it'll", "a\x1cb\x85c d", "İstanbul ΑΣ ſ ª µ ß", "é ǅ 中文 😀", "<|endoftext|> x<|endoftext|>y",
             "word... (a) $$$ |", "1234 10th", "▁ x ▁▁y", "  two  spaces ", "tab\tend\r\n"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("n", [0, 1, 31, 33, 5000, BLOCK_IDS, BLOCK_IDS + 1, 200_001])
def test_sections_decode_to_their_ids(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 49408).astype("<u4")
    assert np.array_equal(Section(encode_section(ids)).decode(), ids)


def test_blocks_and_checkpoints_decode_alone_and_damage_is_found():
    ids = (np.random.default_rng(1).zipf(1.2, 5 * BLOCK_IDS) % 1000).astype("<u4")
    data = encode_section(ids)
    section = Section(data)
    block = section.steps * LANES
    assert np.array_equal(section.decode(2, 4), ids[2 * block:4 * block])
    assert np.array_equal(section.decode(1, 2, mark=2), ids[block + 2 * CHECKPOINT_STEPS * LANES:2 * block])
    broken = bytearray(data)
    broken[-5] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Section(bytes(broken)).decode()


def test_word_by_word_ids_equal_those_of_whole_texts():
    own = WordTokenizer(tokenizer_path("word_bpe_49k.json"))
    for text, ids in zip(ODD_TEXTS, own.encode(ODD_TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == own.whole.encode(text, add_special_tokens=False).ids, text
    assert list(own.encode([None])) == [b""]


def sequential_best_fit(lengths, capacity):
    gaps, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else capacity
        opened += gap == capacity
        if gap > length:
            insort(gaps, gap - length)
    return opened


@pytest.mark.parametrize("lengths, capacity", [
    (np.random.default_rng(0).integers(1, 101, 3000), 100), ([1] * 500, 64), ([64] * 5, 64), ([33] * 7 + [31] * 9, 64), ([], 8)])
def test_packing_plan_needs_as_many_sequences_as_one_by_one_best_fit(lengths, capacity):
    runs = plan_runs(Counter(map(int, lengths)), capacity)
    sizes = np.array(sorted(lengths, reverse=True), dtype=int)
    rank = np.arange(len(sizes))
    filled = Counter()
    if len(sizes):
        first, sequence, each, length, offset = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1].T
        assert (length == sizes).all()
        for s, at, size in sorted(zip(sequence + (rank - first) // each, offset + (rank - first) % each * length, sizes)):
            assert filled[s] == at
            filled[s] += size
    assert max(filled.values(), default=0) <= capacity
    assert len(filled) == sequential_best_fit(map(int, lengths), capacity)


@pytest.fixture(scope="module")
def pieces():
    return PieceTokenizer.from_file(tokenizer_path("piece_bpe_32k.model"))


def test_pieces_restore_every_text(pieces):
    for text in ODD_TEXTS:
        assert pieces.decode(pieces.encode(text)) == text


def test_piece_path_has_the_best_score_of_all_segmentations(pieces):
    known = {p: s for i, (p, s) in enumerate(zip(pieces.pieces, pieces.scores)) if i > 2 and i not in pieces.bytes.values()}
    texts = ["internationalization", "über", "中文x", "  a", "zzzzqq", "a\0b"]
    for text, found in zip(texts, pieces.encode_all(texts)):      # all new words are encoded together
        word = "▁" + text.replace(" ", "▁")
        best = [0.0]
        for end in range(1, len(word) + 1):
            ways = [best[at] + known[word[at:end]] for at in range(end) if word[at:end] in known]
            ways += [] if word[end - 1] in known else [best[end - 1] + pieces.byte_score]
            best.append(max(ways))
        whole = [i for i in np.frombuffer(found, "<u4") if i not in pieces.bytes.values()]
        spelled = sum(c not in known for c in word)
        assert sum(pieces.scores[i] for i in whole) + spelled * pieces.byte_score == pytest.approx(best[-1])
