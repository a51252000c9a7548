"""I-Match document fingerprints over randomised lexicon subsets.

Terms that occur in a chosen band of document shares form the lexicon.  A document's distinct
lexicon terms are sorted and, for each of ``2 * SUBSETS`` pseudo-random subsets of the lexicon,
those in the subset are hashed together.  Equal texts agree in every subset; the more an edit
changes, the fewer subsets agree.  Half of the subsets are sparse, so that long documents too have
subsets with few terms.  Everything runs as DataFrame functions.

The lexicon's size is bounded: a document has m distinct terms on average, so at most
m / ``min_share`` terms reach that share of documents, however large the corpus is.  It travels as
a bit table that is tested in place, so no term is shuffled after counting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SHARE = 0.005
MAX_SHARE = 0.1
SUBSETS = 32
#: What Spark's hash gives for an empty array.
HASH_SEED = 42
#: The bit table has this many words of 64 bits; each term sets two bits.
TABLE_BITS = 14


def _terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text, sorted."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    return F.sort_array(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def lexicon(docs: DataFrame, text: str = "text", min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> DataFrame:
    """Hashes ``term`` of the words found in ``min_share`` to ``max_share`` of all documents."""
    total = docs.count()
    return docs.select(F.explode(_terms(F.col(text))).alias("term")).groupBy("term").agg(F.count("*").alias("n")) \
        .where(F.col("n").between(min_share * total, max_share * total)).select("term")


def bit_table(terms: DataFrame) -> list[int]:
    """The lexicon as words of 64 bits; few other words pass both tests (one in 4000 for 8000 terms)."""
    words, mask = [0] * (1 << TABLE_BITS), (1 << TABLE_BITS) - 1
    for (term,) in terms.collect():
        for shift in (0, 24):
            part = term >> shift
            words[part & mask] |= 1 << ((part >> TABLE_BITS) & 63)
    return [w - (1 << 64) if w >> 63 else w for w in words]


def _in_table(table: Column, term: Column) -> Column:
    def bit(part):
        word = F.get(table, part.bitwiseAND(F.lit((1 << TABLE_BITS) - 1)).cast("int"))
        place = F.shiftright(part, TABLE_BITS).bitwiseAND(F.lit(63))
        return F.call_function("shiftright", word, place.cast("int")).bitwiseAND(F.lit(1)) == 1
    return bit(term) & bit(F.shiftright(term, 24))


def _subsets(terms: Column) -> Column:
    """For each subset, 16 bits of the hash of the sorted terms in it; the hash of no terms becomes 0."""
    def subset(k):
        own = F.filter(terms, lambda t: F.shiftright(t, 50).bitwiseAND(F.lit(SUBSETS - 1)) == k)
        return F.xxhash64(own).bitwiseXOR(F.lit(HASH_SEED)).bitwiseAND(F.lit(0xFFFF)).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), subset)


def add_fingerprint(docs: DataFrame, table: list[int], text: str, name: str) -> DataFrame:
    """Add array ``name`` with the hash of every subset; texts without lexicon terms use all their terms."""
    # One text literal that Spark folds into an array, rather than an expression for each word of the table.
    words = F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")
    out = docs.withColumn("_all", _terms(F.col(text)))
    out = out.withColumn("_in", F.filter("_all", lambda t: _in_table(words, t)))
    out = out.withColumn("_in", F.when(F.size("_in") > 0, F.col("_in")).otherwise(F.col("_all"))).drop("_all")
    out = out.withColumn("_few", F.filter("_in", lambda t: F.shiftright(t, 56).bitwiseAND(F.lit(15)) == 0))
    return out.withColumn(name, F.concat(_subsets(F.col("_in")), _subsets(F.col("_few")))).drop("_in", "_few")


def likeness(a: Column, b: Column) -> Column:
    """Share of the subsets with terms in either document whose hashes agree; 1 for equal fingerprints."""
    both = F.zip_with(a, b, lambda x, y: F.when((x == 0) & (y == 0), None).otherwise((x == y).cast("int")))
    found = F.array_compact(both)
    agree = F.size(F.filter(found, lambda x: x == 1)) / F.size(found)
    return F.when(a == b, F.lit(1.0)).otherwise(agree).cast("double")


def as_text(print_: Column) -> Column:
    """Four hexadecimal digits for each subset."""
    return F.array_join(F.transform(print_, lambda x: F.lower(F.lpad(F.hex(x), 4, "0"))), "")


def with_next(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, Window]:
    """Deal documents into ranges of ascending ids so that each range also holds the document after it.

    Returns the rows with ``_range`` and ``_extra`` (1 on the borrowed row) and the window in which
    the next row is the next document; after the last comes the first.  Only ids are scanned for
    the ranges, and the driver sees a few numbers per range.
    """
    spark = docs.sparkSession
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(docs.agg(F.percentile_approx(key, shares, 10 * ranges)).first()[0] or [0]))
    step = math.isqrt(len(cuts)) + 1
    rows = [cuts[i:i + step] for i in range(0, len(cuts), step)]
    below = lambda values: F.size(F.filter(values, lambda x: x < F.col(key)))
    row = below(F.lit([r[-1] for r in rows]))
    dealt = docs.withColumn("_row", row).withColumn(
        "_range", F.col("_row") * step + F.coalesce(below(F.get(F.lit([r + [2 ** 63 - 1] * (step - len(r)) for r in rows]), F.col("_row"))), F.lit(0))).drop("_row")
    firsts = {r["_range"]: r["first"] for r in dealt.groupBy("_range").agg(F.min(key).alias("first")).collect()}
    used = sorted(firsts)
    before = dict(zip(used, used[-1:] + used[:-1]))
    size = used[-1] + 1 if used else 1
    first = F.get(F.lit([firsts.get(i, None) or 0 for i in range(size)]), F.col("_range"))
    lender = F.get(F.lit([before.get(i, 0) for i in range(size)]), F.col("_range"))
    own = F.struct(F.col("_range").cast("int").alias("_range"), F.lit(0).alias("_extra"))
    lent = F.when(F.col(key) == first, F.struct(lender.cast("int").alias("_range"), F.lit(1).alias("_extra")))
    placed = dealt.withColumn("_place", F.explode(F.array_compact(F.array(own, lent)))).drop("_range").select("*", "_place.*").drop("_place")
    return placed, Window.partitionBy("_range").orderBy("_extra", key)


def edited_likeness(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edit of it whose last half is the next document's beginning.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints and the likeness of the
    document's fingerprint to the edit's and to the next document's.  Null texts count as empty and
    agree with other empty texts.  Ids should be unique; of repeated ids the order is undefined.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    table = bit_table(lexicon(rows))
    placed, order = with_next(rows)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    out = placed.withColumn("n_chars", F.length("text").cast("long")).withColumn("_next", F.lead("text").over(order))
    out = out.withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half),
                                            F.substring(F.coalesce("_next", F.lit("")), F.lit(1), half))).drop("_next")
    out = out.withColumn("edited_sha256", F.sha2("edited", 256))
    out = add_fingerprint(add_fingerprint(out, table, "text", "own"), table, "edited", "changed").drop("text", "edited")
    out = out.withColumn("following", F.lead("own").over(order)).where("_extra = 0")
    return out.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                      as_text(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                      likeness(F.col("own"), F.col("following")).alias("near_next"))
