"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built over a sample of labelled text.  A document is then
parsed greedily into the longest phrases that occur in that sample: text in the sample's language
needs few, long phrases, other text many short ones.  The language needing the fewest phrases per
character wins.  The automaton is stored as a table with the restart of a phrase built in, so whole
batches are parsed side by side with one look-up per character and language.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Of each language, the sample has this many different passages at most, from anywhere in its labelled texts.
SAMPLE_PASSAGES = 128
PASSAGE_CHARS = 400
#: Shorter passages are sampled only where a language has too few others.
SHORT_PASSAGE = 20
UNKNOWN = "und"
#: Texts are parsed in lanes of this many symbols; a phrase ends where its lane does.
LANE = 512
LANES_AT_ONCE = 1 << 13
LETTER = re.compile(r"[^\W\d_]")
PAD, GAP, UNSEEN, FIRST = 0, 1, 2, 3
#: This many letters have a symbol of their own; each of the others is a pair of symbols out of ``PAIRED`` more.
SINGLE_LETTERS, PAIRED = 120, 130


class Alphabet:
    """Letters of the samples as one or two small symbols each, so that tables stay narrow for scripts of any size."""

    def __init__(self, texts: list[str]):
        counts = Counter(c for t in texts for c in t if c.isalpha())
        letters = np.array([ord(c) for c in sorted(counts, key=lambda c: (-counts[c], c))], dtype=np.int64)
        self.first, self.second = np.full(0x110000, GAP, dtype=np.uint8), np.zeros(0x110000, dtype=np.uint8)
        self.first[[c for c in range(0x110000) if chr(c).isalpha()]] = UNSEEN
        single, paired = letters[:SINGLE_LETTERS], letters[SINGLE_LETTERS:SINGLE_LETTERS + PAIRED * PAIRED]
        self.first[single] = FIRST + np.arange(len(single))
        upper, lower = np.divmod(np.arange(len(paired)), PAIRED)
        self.first[paired], self.second[paired] = FIRST + SINGLE_LETTERS + upper, FIRST + SINGLE_LETTERS + lower

    def symbols(self, text: str) -> tuple[np.ndarray, int]:
        """Lower-case letters as symbols, with every run of other characters as one gap, and the number of letters and gaps."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
        first = self.first[codes]
        gap = first == GAP
        gap[1:] &= gap[:-1]
        gap[:1] = False
        first, second = first[~gap], self.second[codes[~gap]]
        if not second.any():
            return first, len(first)
        both = np.stack([first, second], axis=1).ravel()
        return both[both > 0], len(first)


def suffix_automaton(word: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``word``; state 0 is the start."""
    go, link, length, last = [{}], [-1], [0], 0
    for c in word:
        new = len(go)
        go.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in go[at]:
            go[at][c] = new
            at = link[at]
        if at >= 0:
            to = go[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(go)
                go.append(dict(go[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and go[at].get(c) == to:
                    go[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return go


def phrase_table(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column of each symbol, and the next state times two, plus one where the phrase ends and another starts at this symbol.

    Only symbols of the sample have a column of their own; the second one is for all others, which match nothing.
    """
    used = np.unique(word)
    columns = np.ones(256, dtype=np.int32)
    columns[PAD] = 0
    columns[used] = 2 + np.arange(len(used))
    go = suffix_automaton(columns[word].tolist())
    start = np.zeros(2 + len(used), dtype=np.int32)
    for c, to in go[0].items():
        start[c] = to
    table = np.tile(2 * start + 1, (len(go), 1))
    for state, moves in enumerate(go):
        for c, to in moves.items():
            table[state, c] = 2 * to
    table[:, 0] = 2 * np.arange(len(go))
    return columns, table.ravel()


@dataclass
class LanguageModel:
    languages: list[str]
    samples: list[str]
    tables: list[tuple[np.ndarray, np.ndarray]]

    def __post_init__(self):
        self.alphabet = None      # large and quickly built, so it isn't sent along

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text needs in each language, and its number of letters and gaps."""
        if self.alphabet is None:
            self.alphabet = Alphabet(self.samples)
        counts = np.zeros((len(texts), len(self.languages)))
        sizes = np.zeros(len(texts), dtype=np.int64)
        lanes, owners = [], []

        def parse():
            if not lanes:
                return
            steps = np.ascontiguousarray(np.concatenate(lanes).reshape(-1, LANE).T)
            owner = np.concatenate(owners)
            for k, (columns, table) in enumerate(self.tables):
                width = int(columns.max()) + 1
                state = np.zeros(len(owner), dtype=np.int32)
                ended = np.ones(len(owner), dtype=np.int32)
                for step in steps:
                    move = table[state * width + columns[step]]
                    ended += move & 1
                    state = move >> 1
                np.add.at(counts[:, k], owner, ended)
            lanes.clear()
            owners.clear()

        held = 0
        for i, text in enumerate(texts):
            codes, sizes[i] = self.alphabet.symbols(text)
            rows = -(-len(codes) // LANE)
            lanes.append(np.pad(codes, (0, rows * LANE - len(codes))))
            owners.append(np.full(rows, i))
            held += rows
            if held >= LANES_AT_ONCE:
                parse()
                held = 0
        parse()
        return counts, sizes


def _lowest(rows: DataFrame, many: int, *groups: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy("short", "hash"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= many)


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", passages: int = SAMPLE_PASSAGES) -> LanguageModel:
    """Build a model from a bounded, repeatable sample of labelled passages; null texts and labels are left out.

    Whole texts are cut into passages, and of each language those with the smallest hashes are taken,
    so every part of every text has the same chance.  Copies of a passage count once, or a much copied
    one could fill its language's sample.

    Without any labelled text the model knows no language and answers ``und``.
    """
    rows = labelled.select(F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("text")).where("language is not null")
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), F.lit(0))
    rows = rows.select("language", F.explode(cut).alias("text")).where(F.rlike("text", F.lit(r"\p{L}")))
    rows = rows.select("language", (F.length("text") < SHORT_PASSAGE).alias("short"), F.xxhash64("text").alias("hash"), "text")
    # A language may have most of the passages: its best are found in shares first.
    shares = _lowest(rows.select("language", "short", "hash").distinct().withColumn("share", F.pmod("hash", F.lit(64))), passages, "language", "share")
    chosen = _lowest(shares.drop("rank"), passages, "language").select("language", "hash", "rank")
    sample = rows.join(F.broadcast(chosen), ["language", "hash"]).groupBy("language", "rank").agg(F.min("text").alias("text")).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda r: (r["language"], r["rank"])):
        texts.setdefault(row["language"], []).append(row["text"].lower())
    joined = [" ".join(texts[k]) for k in texts]
    alphabet = Alphabet(joined)
    return LanguageModel(list(texts), joined, [phrase_table(alphabet.symbols(t)[0]) for t in joined])


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Language of a text as a struct of ``lang_pred``, ``score`` and ``phrase_rate``.

    ``score`` is how many fewer phrases the winner needs than the runner-up, as a share from 0 to 1
    (1 if only one language is known).  ``phrase_rate`` is the winner's phrases per character; near
    1 the text is in no language that the model knows.  Null texts and texts without letters are
    ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, phrase_rate double")
    def run(column: pa.Array) -> pa.Array:
        known = shared.value
        texts = [t or "" for t in column.to_pylist()]
        counts, sizes = known.phrases(texts)
        names, scores, rates = [], [], []
        for t, own, n in zip(texts, counts, sizes):
            if not known.languages or not LETTER.search(t):
                names.append(UNKNOWN), scores.append(0.0), rates.append(None)
                continue
            best = int(np.argmin(own))
            rest = np.delete(own, best)
            names.append(known.languages[best])
            scores.append(float(1 - own[best] / rest.min()) if len(rest) else 1.0)
            rates.append(float(own[best] / n))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rates, pa.float64())],
                                          names=["lang_pred", "score", "phrase_rate"])

    return run(text.cast("string"))


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the fields of ``language_of`` for every row."""
    found = language_of(docs.sparkSession, model, F.col(text))
    return docs.select(F.col(key).cast("long").alias("doc_id"), found.alias("found")).select("doc_id", "found.*")
