"""Document fingerprints from the words that tell documents apart (I-Match).

Very common words say little and very rare ones are often misspelt, so only words within a
band of inverse document frequency count. They are dealt at random to many small subsets of
the lexicon. Of each subset, the distinct words that a document has are sorted and hashed;
the hashes together are its fingerprint. An edit changes only the subsets whose words it
touches, so the share of equal hashes tells how alike two documents are.

There are ``SUBSETS`` subsets with one word in ``SHARES[0]`` each, and as many with one in
``SHARES[1]`` for documents of many words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyroframe.llm.files import kept, table
from pyroframe.llm.ordering import split_points, with_slice

LEAST_SHARE, MOST_SHARE = 1 / 2000, 1 / 10  # of all documents that have a word of the lexicon
SUBSETS = 64
SHARES = (128, 4096)
FILLED = 8  # subsets that the sparser kind needs to be the one compared


def words(text: Column) -> Column:
    """The hashes of a text's distinct words, in order. Words are runs of letters and digits
    in lower case."""
    parts = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_sort(F.array_distinct(F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.hash(w))))


def _subset(word: Column, kind: int) -> Column:
    """The word's subset of a kind; ``SUBSETS`` and more are none."""
    return F.pmod(F.shiftrightunsigned(word, 8 * kind), F.lit(SHARES[kind]))


def dealt(hashes: Column) -> Column:
    """The words that are in a subset of either kind."""
    return F.filter(hashes, lambda w: (_subset(w, 0) < SUBSETS) | (_subset(w, 1) < SUBSETS))


def lexicon(texts: DataFrame, column: str) -> DataFrame:
    """Each ``word`` whose share of the texts lies in the band. There are at most a text's
    mean number of words divided by ``LEAST_SHARE``, whatever the number of texts."""
    total = texts.count()
    counted = texts.select(F.explode(column).alias("word")).groupBy("word").count()
    return counted.where(F.col("count").between(total * LEAST_SHARE, max(1, total * MOST_SHARE))).select("word")


def subset_hashes(texts: DataFrame, key: str, column: str, known: DataFrame) -> DataFrame:
    """For each key, the hashes of the subsets that its words of the lexicon fill: pairs of
    the subset's number and the hash of its sorted words."""
    found = (texts.select(key, F.explode(column).alias("word")).join(known, "word")
             .groupBy(key).agg(F.sort_array(F.collect_set("word")).alias("found")))

    def of_kind(kind: int) -> Column:
        filled = F.array_distinct(F.filter(F.transform("found", lambda w: _subset(w, kind)), lambda s: s < SUBSETS))
        return F.transform(filled, lambda s: F.struct(
            (s + kind * SUBSETS).cast("int").alias("subset"),
            F.hash(F.filter("found", lambda w: _subset(w, kind) == s)).alias("hash")))

    return found.select(key, F.array_sort(F.concat(of_kind(0), of_kind(1))).alias("hashes"))


def fingerprint(hashes: Column, whole: Column) -> Column:
    """The fingerprint as text. A document without a word in any subset has the hash of all
    its words instead."""
    each = F.transform(hashes, lambda h: F.concat(F.lpad(F.hex(h["subset"]), 2, "0"), F.lpad(F.hex(h["hash"].bitwiseAND(0xFFFFFFFF)), 8, "0")))
    return F.when(F.size(hashes) > 0, F.array_join(each, " ")).otherwise(F.concat(F.lit("all "), F.hex(whole)))


def likeness(one: Column, other: Column, same_words: Column) -> Column:
    """The share of equal hashes among the subsets that either document fills, of the sparser
    kind if at least ``FILLED`` are. Documents with the same words are wholly alike."""

    def share(kind: int) -> tuple[Column, Column]:
        a, b = (F.filter(x, lambda h: (h["subset"] >= SUBSETS) == F.lit(bool(kind))) for x in (one, other))
        filled = F.size(F.array_union(F.transform(a, lambda h: h["subset"]), F.transform(b, lambda h: h["subset"])))
        return F.size(F.array_intersect(a, b)) / filled, filled

    (dense, many), (sparse, few) = share(0), share(1)
    return (F.when(same_words, 1.0).when(few >= FILLED, sparse).when(many > 0, dense).when(few > 0, sparse).otherwise(0.0))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Rows of (doc_id, text) with a unique ``place`` in the order of the ids, the text of the
    next row and its place. After the last row comes the first."""
    points = split_points(docs, "doc_id")
    rows = with_slice(docs, "doc_id", points)
    found = sorted((r["slice"], r["id"]) for r in rows.groupBy("slice").agg(F.min("doc_id").alias("id")).collect())
    after = {s: found[(i + 1) % len(found)] for i, (s, _) in enumerate(found)}
    order = Window.partitionBy("slice").orderBy("doc_id", "text")
    inner = rows.select("*", F.row_number().over(order).alias("number"), F.lead("text").over(order).alias("following"))
    spark = docs.sparkSession
    links = spark.createDataFrame([(s, t, i) for s, (t, i) in after.items()], "slice int, next_slice int, head bigint")
    heads = docs.where(F.col("doc_id").isNull() | F.col("doc_id").isin([i for _, i in found if i is not None])).groupBy("doc_id").agg(F.min("text").alias("head_text"))
    heads = links.join(heads, links["head"].eqNullSafe(heads["doc_id"])).select("slice", "next_slice", "head_text")
    place = lambda part, number: F.shiftleft(part.cast("bigint"), 40) + number
    last = F.col("following").isNull()
    return inner.join(heads, "slice").select(
        "doc_id", "text", place(F.col("slice"), F.col("number")).alias("place"), F.when(last, F.col("head_text")).otherwise(F.col("following")).alias("next_text"),
        F.when(last, place(F.col("next_slice"), F.lit(1))).otherwise(place(F.col("slice"), F.col("number") + 1)).alias("next_place"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """The fingerprint of every (doc_id, text), of an edited form of the text, and how alike
    the text's fingerprint is to that and to the next document's.

    The edited form ends, instead of its last half, with as much of the beginning of the next
    text. A missing text is empty; rows with equal ids follow each other by text, and those
    without an id come last.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    if texts.isEmpty():
        return docs.sparkSession.createDataFrame([], "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = with_next_text(texts).withColumn("edited", F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half)))
    rows = (edited.select("doc_id", "place", "next_place", size.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                          words(F.col("text")).alias("own"), words(F.col("edited")).alias("changed"))
            .select("doc_id", "place", "next_place", "n_chars", "edited_sha256", F.xxhash64("own").alias("own_all"), F.xxhash64("changed").alias("changed_all"),
                    dealt(F.col("own")).alias("own"), dealt(F.col("changed")).alias("changed")))
    rows = kept(rows, "word-hashes")
    known = kept(lexicon(rows, "own"), "lexicon")
    none = F.array().cast("array<struct<subset:int,hash:int>>")
    facts = rows.drop("own", "changed")
    own = subset_hashes(rows, "place", "own", known).withColumnRenamed("hashes", "own")
    changed = subset_hashes(rows, "place", "changed", known).withColumnRenamed("hashes", "changed")
    every = kept(facts.join(own, "place", "left").join(changed, "place", "left")
                 .withColumns({c: F.coalesce(c, none) for c in ("own", "changed")}), "fingerprints")
    following = every.select(F.col("place").alias("next_place"), F.col("own").alias("next"), F.col("own_all").alias("next_all"))
    return every.join(following, "next_place").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own"), F.col("own_all")).alias("fingerprint"),
        fingerprint(F.col("changed"), F.col("changed_all")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed"), F.col("own_all") == F.col("changed_all")).alias("near_edited"),
        likeness(F.col("own"), F.col("next"), F.col("own_all") == F.col("next_all")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprints of all documents and of their edited forms."""
    return edited_fingerprints(table(spark, folder, "documents").select("doc_id", "text"))
