"""Group spelling variants: rare words under the frequent word that they differ from by one letter.

All words are laid out as one trie in an edge table.  A state is a pair of trie nodes whose paths
differ by one edit; it stands for all words below the first node and all below the second.  States
start wherever a node has several letters to go on with: either two of them replace each other, or
one is left out.  Level by level they are joined with the edge table and go on where both nodes have
the same letter.  As soon as only one word is left below a node, its remaining letters are looked up
at once among those of the other side, so long words need no more levels than short ones.

Nodes are numbered by hashes of their paths.  A collision could only propose a false pair, and every
pair is checked letter by letter.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typica.session import run_dir, write_table

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PRIME, BASE = (1 << 61) - 1, 1_000_003
ROOT, END = 1, 0
#: A word in the edge table has one step for each letter and one that ends it; ``rest`` is a hash of what follows the step.
STEPS = "node long, letter int, child long, rest long, word long, name string, n long"


def letter_runs(text: Column, least: int = 1) -> Column:
    """Maximal runs of at least ``least`` Latin letters, with A-Z lower-cased; null for a null text."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"({LETTERS}{{{least},}})"), F.lit(1))


def count_words(words: DataFrame, least_letters: int = 7, least_times: int = 2, word: str = "word") -> DataFrame:
    """``word`` and its number of rows ``n``, for words that are long and frequent enough; nulls don't count."""
    long = words.select(F.col(word).cast("string").alias("word")).where(F.length("word") >= least_letters)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_times)


def _steps(batches):
    """Arrow function: (word, n) to its steps through the trie; the last one carries the word itself."""
    for batch in batches:
        columns = [[] for _ in range(7)]
        for name, n in zip(*(c.to_pylist() for c in batch.columns)):
            letters = [*map(ord, name), END]
            nodes, rests = [ROOT], [0]
            for letter in letters:
                nodes.append((nodes[-1] * BASE + letter + 1) % PRIME)
            for letter in reversed(letters[1:]):
                rests.append((rests[-1] * BASE + letter + 1) % PRIME)
            steps, others = len(letters), [None] * (len(letters) - 1)
            for column, own in zip(columns, (nodes[:-1], letters, nodes[1:], reversed(rests), [nodes[-1]] * steps, [*others, name], [*others, n])):
                column.extend(own)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["node", "letter", "child", "rest", "word", "name", "n"])


def _named(edges: DataFrame, prefix: str) -> DataFrame:
    return edges.select(*[F.col(c).alias(f"{prefix}_{c}") for c in edges.columns])


def _state(a: str, b: str) -> list[Column]:
    return [F.col(f"{a}_child").alias("a"), F.col(f"{a}_only").alias("a_only"), F.col(f"{b}_child").alias("b"), F.col(f"{b}_only").alias("b_only")]


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter: ``a``, ``b``, their counts ``a_n``, ``b_n``; each pair once."""
    folder = run_dir(counts.sparkSession, "spelling")
    steps = write_table(counts.select("word", "n").mapInArrow(_steps, STEPS), f"{folder}/steps")
    edges = steps.groupBy("node", "letter", "child").agg(F.count("*").alias("words"), F.max("word").alias("word"), F.max("rest").alias("rest"))
    edges = write_table(edges.select("node", "letter", "child", F.when(F.col("words") == 1, F.struct("word", "rest")).alias("only")), f"{folder}/edges")
    x, y, z = (_named(edges, name) for name in "xyz")

    beside = x.join(y, (F.col("x_node") == F.col("y_node")) & (F.col("x_letter") != F.col("y_letter")) & (F.col("x_letter") != END))
    replaced = beside.where((F.col("x_letter") < F.col("y_letter")) & (F.col("y_letter") != END)).select(*_state("x", "y"))
    # Of equal letters in a row the last is left out, so the next one differs and every pair is found once.
    left_out = beside.join(z, (F.col("x_child") == F.col("z_node")) & (F.col("y_letter") == F.col("z_letter"))).select(*_state("z", "y"))
    levels = [write_table(replaced.union(left_out), f"{folder}/states-0")]
    while True:
        open_states = levels[-1].where("a_only is null and b_only is null")
        if open_states.isEmpty():
            break
        on = open_states.join(x, F.col("a") == F.col("x_node")).join(y, (F.col("b") == F.col("y_node")) & (F.col("x_letter") == F.col("y_letter")))
        levels.append(write_table(on.select(*_state("x", "y")), f"{folder}/states-{len(levels)}"))

    states = reduce(DataFrame.union, levels)
    single = states.where("a_only.rest = b_only.rest").select("a_only.word", F.col("b_only.word").alias("other"))
    sought = states.where("a_only is null and b_only is not null").select("b_only.*", F.col("a").alias("child")).union(
        states.where("a_only is not null and b_only is null").select("a_only.*", F.col("b").alias("child")))
    found = sought.join(steps.select("child", "rest", F.col("word").alias("other")), ["child", "rest"]).select("word", "other")
    names = steps.where(F.col("letter") == END).select("word", "name", "n")
    pairs = single.union(found).join(names.select("word", F.col("name").alias("a"), F.col("n").alias("a_n")), "word") \
        .join(names.select(F.col("word").alias("other"), F.col("name").alias("b"), F.col("n").alias("b_n")), "other")
    return pairs.where(F.levenshtein("a", "b", 1) == 1).select("a", "b", "a_n", "b_n")


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """Follow ``root`` of each ``word`` to its end; every pass doubles the steps taken."""
    now, step = write_table(forms, f"{folder}/0"), 0
    while True:
        after = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(after, "root", "left_semi").isEmpty():
            return now
        step += 1
        now = write_table(now.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"{folder}/{step}")


def group_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """Each word's most frequent near word, if at least ``times`` as frequent, and the word at the end of such steps.

    ``counts`` has distinct words and their numbers ``n``.  Returns ``word``, ``form`` (null if none),
    ``root`` (the word itself if it has no form), ``n``, ``n_near`` and ``form_n``.  Of equally
    frequent near words the smallest in code-point order is taken.  An empty table gives an empty result.
    """
    folder = run_dir(counts.sparkSession, "spelling-groups")
    counts = write_table(counts.select("word", "n"), f"{folder}/counts")
    pairs = write_table(near_words(counts), f"{folder}/pairs")
    both = pairs.select("a", "b", "b_n").union(pairs.select("b", "a", "a_n")).toDF("word", "near", "near_n")
    nearest = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")) \
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    joined = counts.join(nearest, "word", "left")
    frequent = F.col("near_n") >= times * F.col("n")
    grouped = write_table(joined.select("word", F.when(frequent, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                        F.when(frequent, F.col("near_n")).alias("form_n")), f"{folder}/forms")
    roots = _roots(grouped.where("form is not null").select("word", F.col("form").alias("root")), f"{folder}/roots")
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
