"""Toxicity scores that see through disguised spelling.

Writers hide insults with digits and signs for letters, gaps between letters and repeated letters.
Each such passage becomes a lattice of the letters it may stand for, and a character language model
picks the likeliest reading (Viterbi).  The restored text is scored by words and word beginnings
that labelled documents show to be toxic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typica.session import run_dir, write_table

#: Labelled documents read per label.
SAMPLE_ROWS = 3000
#: Lengths of the word beginnings that are counted beside whole words.
BEGINNINGS = (4, 5, 6)
#: A mark is in this share of the sampled toxic documents, and this many times commoner there than in others.
MIN_SHARE, MIN_RATIO = 0.02, 25
#: Letters that digits and signs commonly stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
LETTER = rf"(?:[^\W\d_]|[{re.escape(''.join(STANDS_FOR))}])"
APART = re.compile(rf"(?<![^\W_]){LETTER}(?:[ .\-_*]++{LETTER}){{3,}}(?![^\W_])")    # l e t t 3 r s apart
#: A match starts where letters do, so that a long text without spaces is tried once and not from every letter.
DISGUISED = re.compile(
    r"(?<![^\W_])[^\W_]*[^\W\d_][0-9@$!|+€(*]+(?=[^\W\d_])[^\s]*|(?<!\S)[0-9@$!|+€(]+[^\W\d_][^\s]*"  # signs within a word
    r"|(?<![^\W\d_])[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*")                                            # a letter three times or more
GAPS = re.compile(r"[ .\-_*]+")
REPEAT = re.compile(r"(.)\1+")
SIGNS = "".join(c for c in STANDS_FOR if not c.isdigit())
OTHER = re.compile(r"[\W\d_]+")
EDGE = " "
#: The letter model tells these apart: a word's edge, a to z, and any other letter.
LETTERS = EDGE + "abcdefghijklmnopqrstuvwxyz" + "ß"
CODES = np.array([LETTERS.find(c) if c in LETTERS else len(LETTERS) - 1 if c.isalpha() else 0 for c in map(chr, range(256))], dtype=np.int16)
#: Share of the letter model that comes from the known marks, which running text seldom holds.
MARKS_SHARE = 0.02
CHARS_AT_ONCE = 1 << 20
#: Distinct words kept per worker process, and their letters; the store starts afresh beyond either.
MAX_KNOWN_WORDS = 600_000
MAX_KNOWN_LETTERS = 16 << 20


def _apart(text: str) -> set[str]:
    """Passages of letters set apart, and what they may be without their neighbours."""
    parts = set()
    for m in APART.finditer(text):
        # Where gaps differ, the wider ones may stand between words.
        for gap in {len(g) for g in GAPS.findall(m[0])}:
            for word in re.split(rf"[ .\-_*]{{{gap + 1},}}", m[0]):
                letters = GAPS.sub("", word)
                if len(letters) < 4 or letters.isdigit():
                    continue
                # A one-letter word or a closing sign beside letters set apart isn't one of them.
                for part in (letters, letters.rstrip(SIGNS)):
                    parts.update((part, part[1:], part[:-1]))
    return parts


class _WordMarks(dict):
    """Marks in each word met so far, found when first asked for."""

    def __init__(self, find):
        super().__init__()
        self.find = find
        self.letters = 0

    def __missing__(self, word: str) -> tuple:
        if len(self) > MAX_KNOWN_WORDS or self.letters > MAX_KNOWN_LETTERS:
            self.clear()
            self.letters = 0
        self.letters += len(word)
        found = self[word] = self.find(word)
        return found


@dataclass
class ToxicityModel:
    """Probability of the toxic label per mark, for texts without marks, and the letter model."""
    marks: dict[str, float]      # " word " or " begin"
    base: float
    letters: np.ndarray          # log-probability of a letter after two others, by their places in LETTERS

    def __post_init__(self):
        self.finder = None

    def restore(self, written: str) -> str:
        """Likeliest letters behind a disguised passage."""
        steps, at = [], 0
        plain = GAPS.sub("", written)
        for run in re.finditer(r"(.)\1*", plain):
            options = STANDS_FOR.get(run[1], run[1] if run[1].isalpha() else "")
            if options:
                # A run may stand for one letter or for a true double.
                steps.append([o * n for o in options for n in ((1, 2) if len(run[0]) > 1 else (1,))])
        best = {(0, 0): (0.0, None)}      # by the last two letters: the score, and the letters as a chain from the last one back
        for options in steps + [[EDGE]]:
            after: dict[tuple[int, int], tuple] = {}
            for context, (score, before) in best.items():
                for option in options:
                    own, last = score, context
                    for c in option:
                        code = LETTERS.find(c) if c in LETTERS else len(LETTERS) - 1
                        own += self.letters[last + (code,)]
                        last = last[1], code
                    if last not in after or own > after[last][0]:
                        after[last] = (own, (before, option))
            best = after
        chain, letters = max(best.values(), key=lambda reading: reading[0])[1], []
        while chain:
            chain, option = chain
            letters.append(option)
        return "".join(reversed(letters)).strip()

    def _marks_in(self, word: str) -> tuple:
        """Marks in a word as written or as restored."""
        hidden = [self.restore(m[0]) for m in DISGUISED.finditer(word)]
        plain = f" {OTHER.sub(' ', word)}  {'  '.join(hidden)} "
        return tuple(sorted({mark for _, mark in self.finder.iter(plain)})) if self.marks else ()

    def score(self, text: str) -> float:
        """Probability that the whole text is labelled toxic."""
        if self.finder is None:
            self.finder = ahocorasick.Automaton()
            for mark in self.marks:
                self.finder.add_word(mark, mark)
            self.finder.make_automaton()
            self.words = _WordMarks(self._marks_in)
        lower = text.lower()
        found = set().union(*set(map(self.words.__getitem__, lower.split())))
        for part in _apart(lower):
            found.update(self.words[self.restore(part)])
        clean = 1 - self.base
        for mark in found:
            clean *= 1 - self.marks[mark]
        return float(min(1.0, max(0.0, 1 - clean)))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents per label, chosen by hash of their key.

    Near copies, told by their smallest line hash, count once, or one copied document would make all
    its words look telling.  Null labels and texts are left out.  Without rows of both labels nothing
    marks a text and every score is the share of toxic labels.  The letter model counts all texts.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    totals = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    # Sorted and cut per label, so that every task passes on no more rows than are chosen.
    first = lambda value: known.where(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(sample_rows)
    chosen = first(0).union(first(1))
    line = F.array_min(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)))
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).where("text != ''")
    # At most two samples of keys are broadcast; only their texts are written, for the counts below.
    sample = write_table(texts.join(F.broadcast(chosen), "key").withColumn("line", line).dropDuplicates(["label", "line"]),
                         run_dir(docs.sparkSession, "labelled-sample"))
    words = F.array_distinct(F.split(F.lower("text"), "[^\\p{L}]+"))
    begins = [F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.lit(EDGE), F.substring(w, 1, n))) for n in BEGINNINGS]
    whole = F.transform(F.filter(words, lambda w: F.length(w) > 2), lambda w: F.concat(F.lit(EDGE), w, F.lit(EDGE)))
    seen = sample.select("label", F.explode(F.array_distinct(F.concat(whole, *begins))).alias("mark"))
    counts = seen.groupBy("mark").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    marks = {}
    if sizes.get(0) and sizes.get(1):
        # Only marks much commoner in toxic documents, and too common there for chance, are brought here.
        rate_toxic, rate_clean = F.col("toxic") / sizes[1], (F.col("clean") + 2) / sizes[0]
        telling = counts.where((F.col("toxic") >= max(8, MIN_SHARE * sizes[1])) & (rate_toxic > MIN_RATIO * rate_clean)).collect()
        for r in telling:
            # A beginning says nothing of its own where one longer mark explains its toxic documents.
            if any(m["mark"] != r["mark"] and m["mark"].startswith(r["mark"]) and m["toxic"] >= 0.8 * r["toxic"]
                   and m["clean"] < r["clean"] for m in telling):
                continue
            toxic, clean = share * r["toxic"] / sizes[1], (1 - share) * (r["clean"] + 2) / sizes[0]
            marks[r["mark"]] = toxic / (toxic + clean)
    return ToxicityModel(marks, min(share, 0.05) if marks else share, _letter_model(letter_counts(docs, text), marks))


def _count_letters(text: str) -> np.ndarray:
    """How often each of ``LETTERS`` follows two others; words have two edges between them."""
    size = len(LETTERS)
    counts = np.zeros(size ** 3, dtype=np.int64)
    for at in range(0, len(text), CHARS_AT_ONCE):
        codes = CODES[np.frombuffer(f" {text[at:at + CHARS_AT_ONCE].lower()} ".encode("latin-1", "replace"), dtype=np.uint8)]
        codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
        codes = np.repeat(codes, np.where(codes > 0, 1, 2)).astype(np.int32)
        counts += np.bincount((codes[:-2] * size + codes[1:-1]) * size + codes[2:], minlength=size ** 3)
    return counts.reshape(size, size, size)


def letter_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """``_count_letters`` of all texts together; a task passes on one number for each combination met."""
    def run(batches):
        total = np.zeros((len(LETTERS),) * 3, dtype=np.int64)
        for batch in batches:
            for own in batch.column(0).to_pylist():
                total += _count_letters(own or "")
        flat = total.ravel()
        met = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(flat[met])], names=["place", "n"])

    total = np.zeros(len(LETTERS) ** 3)
    found = docs.select(F.col(text).cast("string")).mapInArrow(run, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    for place, n in found.collect():      # at most one row for each combination of three letters
        total[place] = n
    return total.reshape((len(LETTERS),) * 3)


def _letter_model(counts: np.ndarray, marks: dict[str, float]) -> np.ndarray:
    """Log-probabilities of a letter after two others, from running text and the known marks."""
    own = _count_letters("".join(marks))
    both = counts + own * max(1.0, MARKS_SHARE * counts.sum() / max(1, own.sum()))
    return np.log((both + 0.1) / (both.sum(axis=2, keepdims=True) + 0.1 * len(LETTERS)))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for every whole text; a null text is scored as empty.

    Repeated rows are scored alike, and a table without rows gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            scores = np.array([shared.value.score(t or "") for t in batch.column(1).to_pylist()], dtype=float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")
