"""Document search, cached token counts and spelling variants against plain Python, on small tables that the tests build."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from typica.llm import search, spelling, tokencounts
from typica.session import run_dir

# Invented texts; null, empty, repeated and very long ones, other scripts, and columns whose names the operators use too.
TEXTS = [None, "", " .\n", "Red river, red stone", "red river", "red river", "The RIVER\x7fand the stone-bridge", "Café été 2024 café",
         "río río río", " ".join(["river"] * 50_000), "x" * 100_000, "<|endoftext|> red", "日本語 red"]
SCHEMA = "doc_id long, text string, size int, terms string, digest int, score int, row int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 5 else i, t, 1, "x", 2, 3, 4) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


def test_search_equals_scoring_every_document(spark, docs, monkeypatch):
    lower = str.maketrans({c: c.lower() for c in spelling.UPPER})
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower))
    items = [(1, "red river"), (2, "Café río"), (3, None), (4, "nothing here"), (5, "river river stone"), (1, "red river"), (6, "red " * 400_000)]
    table = [(r["doc_id"], Counter(words(r["text"]))) for r in docs.collect()]
    total, size = sum(bool(c) for _, c in table), sum(c.total() for _, c in table)
    want = []
    for item, text in dict.fromkeys(items):
        scores = []
        for doc, own in table:
            length = 25 + 75 * own.total() * total // size
            score = 0
            for term in words(text):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in c for _, c in table) + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * length))
                if item == 6:          # one term, repeated
                    score *= 400_000
                    break
            scores.append((-score, doc is None, doc))
        want += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(s for s in scores if s[0])[:4], 1)]
    queries = spark.createDataFrame(items, "item_id int, text string")
    for cells in (1 << 22, 4):         # all queries at once, then in blocks
        monkeypatch.setattr(search, "BLOCK_CELLS", cells)
        found = search.best_documents(docs.repartition(5), queries, k=4)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert search.best_documents(docs.limit(0), queries).count() == search.best_documents(docs, queries.limit(0)).count() == 0


def test_tiles_add_up_exactly():
    rng = np.random.default_rng(1)
    weights = rng.integers(0, 20_000, (7, 1500)) * (rng.random((7, 1500)) < 0.3)
    weights[0, 3] = 1 << 36            # too large for exact floating point sums
    dense = rng.integers(1, 900_000, (1500, 40)) * (rng.random((1500, 40)) < 0.1)
    terms, docs = np.nonzero(dense)
    mixed = rng.permutation(len(terms))
    assert (search.score_tile(weights, terms[mixed], docs[mixed], dense[terms, docs][mixed], 40) == weights @ dense).all()


def test_token_counts_come_from_the_cache(spark, docs, monkeypatch):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), run_dir(spark, "test-cache")
    plain = Tokenizer.from_file(path)
    want = sorted(((r["doc_id"], len((r["text"] or "").encode()), len(plain.encode(r["text"] or "", add_special_tokens=False).ids)) for r in docs.collect()), key=str)
    count = lambda table: sorted(map(tuple, tokencounts.count_tokens(table, cache, path).collect()), key=str)
    assert count(docs.limit(0)) == []
    assert count(docs) == want
    rows = lambda: spark.read.parquet(cache).count()
    first = rows()
    assert spark.read.parquet(cache).select("digest").distinct().count() == len({t or "" for t in TEXTS})
    assert count(docs) == want and rows() == first          # nothing is encoded again
    more = docs.union(spark.createDataFrame([(99, "one new text", 1, "", 1, 1, 1)], SCHEMA))
    assert len(count(more)) == len(want) + 1 and rows() == first + 1
    monkeypatch.setattr(tokencounts, "tokenizer_version", lambda path: "another")
    assert count(docs) == want and rows() == 2 * first + 1


def plain_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_comparing_all_words(spark):
    rng = np.random.default_rng(6)
    words = {"".join(rng.choice(list("abç"), rng.integers(1, 8))) for _ in range(400)} | {"a" * n for n in range(1, 40)}
    words |= {"b" * 3000 + "c", "b" * 3001 + "c", "b" * 1500 + "a" + "b" * 1500 + "c"}          # very long words with one edit
    counts = {w: int(10 ** rng.uniform(0, 5)) for w in sorted(words)}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and plain_near(v, w)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(6))
    assert {tuple(r) for r in got.collect()} == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_whole_letter_runs(spark):
    table = spark.createDataFrame([("Été, LETTERS letters2letters_x",), (None,), ("",)], "text string")
    words = table.select(spelling.letter_runs(table["text"], 3).alias("runs")).collect()
    assert [r["runs"] for r in words] == [["Été", "letters", "letters", "letters"], None, []]
    runs = spark.createDataFrame([(w,) for w in ["letters"] * 3 + ["short", None, "seldomly"]], "word string")
    assert [tuple(r) for r in spelling.count_words(runs).collect()] == [("letters", 3)]
