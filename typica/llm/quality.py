"""Quality rules: repetition inside a document, and lines that a host repeats across documents.

The base rule counts words, symbols and repeats within each text.  The cross-document rule hashes
normalised lines, counts in how many distinct documents of a host each line occurs, removes lines
above the limits and rejects documents that lose most of their text.  Copies of a document are one
document here: what tells documents apart is a sample of the word pairs of the whole text, chosen by
hash.  Copies and most lightly edited copies share it, so a popular article isn't mistaken for
boilerplate; documents that share only a block of lines don't, as their own text is sampled too.

Everything is DataFrame functions; only hashes are shuffled, never text within a document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typica.session import run_dir, write_table

SPACE = " \t\n\u000b\f\r"
SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Word pairs that tell a document from others.  More of them part documents with little text of their own, and more edited copies too.
SAMPLED_PAIRS = 8
ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept")


@dataclass(frozen=True)
class QualityLimits:
    """When a document or a line is rejected."""
    min_words: int = 50
    max_repeat_percent: int = 50      # of words, in 3-word windows that occur more than once
    min_line_documents: int = 10      # a line in fewer distinct documents of a host always stays
    max_line_share: float = 0.05      # of a host's distinct documents that may share a line
    min_kept_share: float = 0.3       # of a text's characters that must be left without removed lines


#: Names of columns that hold steps of the work; input columns of these names are set aside meanwhile.
STEPS = ("_words", "_lines", "_windows", "_sorted", "_host", "_common")


def _set_aside(docs: DataFrame) -> dict[str, str]:
    """Other names for the columns that are named like steps; longer than any name there, so they are free."""
    free = "_" * max([len(c) for c in docs.columns], default=0)
    return {c: f"{free}_{i}" for i, c in enumerate(docs.columns) if c.lower() in STEPS}


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def _line_hashes(text: Column) -> Column:
    """Hash of every line with letters, case, digits and spacing aside; null for other lines."""
    plain = lambda line: F.btrim(F.regexp_replace(F.lower(line), "[\\x20\\x09-\\x0D0-9]+", " "))
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.rlike(line, F.lit("\\p{L}")), F.xxhash64(plain(line))))


def _with_document(rows: DataFrame, text: str) -> DataFrame:
    """Replace a text by ``document``, a hash of its ``SAMPLED_PAIRS`` smallest word pair hashes; case and digits don't count."""
    words = F.filter(F.split(F.lower(F.col(text)), "[^\\p{L}]+"), lambda w: w != "")
    rows = rows.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    pairs = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1)))
    sampled = F.slice(F.sort_array(F.array_distinct(pairs)), 1, SAMPLED_PAIRS)
    return rows.withColumn("document", F.xxhash64(sampled)).drop("_words", text)


def base_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``; null counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    out = docs.withColumns({"_words": _words(whole), "_lines": lines})
    window = lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.size("_words") >= 3, F.transform(F.sequence(F.lit(0), F.size("_words") - 3), window))
                     .otherwise(F.array().cast("array<bigint>")),
    })
    # Windows are sorted with their places only where some window repeats.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    beside = lambda i: F.get("_sorted", i)["h"]
    repeated = F.filter("_sorted", lambda w, i: F.coalesce(w["h"] == beside(i - 1), F.lit(False)) | F.coalesce(w["h"] == beside(i + 1), F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    out = out.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long"))
    return out.drop("_words", "_lines", "_windows", "_sorted")


def common_lines(docs: DataFrame, host: str, text: str = "text", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Per host, the hashes of lines in too many distinct documents: ``host``, ``common``.

    A host has at most (lines per document) / ``max_line_share`` of them, whatever its size.
    """
    own = F.array_distinct(F.array_compact(_line_hashes(F.col(text))))
    hashed = docs.select(F.col(host).alias("host"), own.alias("own"), F.col(text).alias("text")).where(F.size("own") > 0)
    hashed = _with_document(hashed, "text")
    seen = hashed.select("host", F.explode("own").alias("line"), "document")
    counted = seen.distinct().groupBy("host", "line").agg(F.count("*").alias("documents")) \
        .where(F.col("documents") >= limits.min_line_documents)
    totals = hashed.select("host", "document").distinct().groupBy("host").agg(F.count("*").alias("total"))
    return counted.join(totals, counted["host"].eqNullSafe(totals["host"])) \
        .where(F.col("documents") > limits.max_line_share * F.col("total")) \
        .groupBy(counted["host"]).agg(F.collect_list("line").alias("common"))


def apply_rules(docs: DataFrame, host: str, text: str = "text", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """All rows and columns of ``docs`` with the base counts, ``base_failed``, ``clean_text`` and ``kept``.

    ``clean_text`` is the text without removed lines.  A null text counts as empty and fails; rows
    with a null host form one host; repeated rows are judged alike.  Columns named like those added
    are replaced.
    """
    given, aside = docs.columns, _set_aside(docs)
    docs = docs.withColumnsRenamed(aside)
    host, text = aside.get(host, host), aside.get(text, text)
    # Written first: its true size then decides whether Spark broadcasts it.
    common = write_table(common_lines(docs, host, text, limits), run_dir(docs.sparkSession, "common-lines")) \
        .select(F.col("host").alias("_host"), F.col("common").alias("_common"))
    counted = base_counts(docs, text)
    failed = (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))
    joined = counted.withColumn("base_failed", failed).join(common, F.col(host).eqNullSafe(F.col("_host")), "left")
    whole = F.coalesce(F.col(text), F.lit(""))
    pairs = F.arrays_zip(F.split(whole, "\n").alias("line"), _line_hashes(whole).alias("hash"))
    left = F.filter(pairs, lambda p: ~F.coalesce(F.array_contains("_common", p["hash"]), F.lit(False)))
    clean = F.when(F.col("_common").isNull(), whole).otherwise(F.array_join(F.transform(left, lambda p: p["line"]), "\n"))
    out = joined.withColumn("clean_text", clean)
    depleted = F.length("clean_text") < limits.min_kept_share * F.length(whole)
    out = out.withColumn("kept", ~F.col("base_failed") & ~depleted)
    # Through a generator, because a filter on ``kept`` is pushed below projections and repeats their expressions.
    return out.select(*[F.col(aside.get(c, c)).alias(c) for c in given if c.lower() not in ADDED], F.inline(F.array(F.struct(*ADDED))))
