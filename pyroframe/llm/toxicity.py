"""Scoring texts for toxicity with two language models, one of toxic and one of other texts.

Both are Kneser-Ney models of words after their predecessors. They subtract a discount from
every count and spend what that frees on shorter contexts, and in the end on counts that both
share: the logarithm of how many documents of the whole corpus have a word, so that frequent
words, which either model knows well, leave enough for the rare ones. Discounts depend on the
count and are estimated for each model from how many expressions it has seen once, twice and
so on. So a single sighting says little, several say much, and no expression is left out.

A text's log-likelihoods are compared for passages of several lengths, each divided by its
length, and the passage that leans most to the toxic side counts. A logistic regression on
labelled texts that the models have not seen turns the differences into a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pyroframe.llm.files import kept, table
from pyroframe.llm.shingles import Words, mixed
from pyroframe.llm.wordpieces import spread, text_blocks

TRAINING_ROWS = 30_000  # labelled texts used at most, those with the smallest hashed ids
USUAL_DISCOUNT = 0.75  # where there are too few expressions for an estimate
PASSAGES = (1, 4, 16)  # words
PIECES = 8  # of the table of expressions, a power of two
TOXIC_FROM = 0.3
KINDS = ("toxic", "ordinary")
_U = np.uint64
_COUNTS = "previous bigint, word bigint, toxic bigint, ordinary bigint, documents bigint"


def _words(texts: list[str | None]) -> Words:
    parts = np.ones(256, bool)
    parts[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = False
    return Words(texts, parts)


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word a hash of its predecessor, 1 at the beginning of a text, and of both."""
    previous = np.concatenate([np.ones(1, _U), words.hashes[:-1]])[:len(words.hashes)]
    previous[words.starts[:-1][np.diff(words.starts) > 0]] = 1
    return previous, mixed(mixed(previous) + words.hashes)


def _summed(keys: list[np.ndarray], sums: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The distinct rows of the key columns with the sums of the others."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    first = np.flatnonzero(fresh)
    return [k[first] for k in keys], [np.add.reduceat(s[order], first) if len(first) else s for s in sums]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words (after 0) and pairs of words stand in labelled texts of either kind,
    and in how many texts each word does."""
    for batch in batches:
        texts, labels = batch.column(0).to_pylist(), batch.column(1).fill_null(-1).to_numpy()
        for part in text_blocks(texts):
            words = _words(texts[part])
            text = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
            label = labels[part][text]
            (_, once), (toxic, ordinary) = _summed([text, words.hashes], [(label == 1).astype(np.int64), (label == 0).astype(np.int64)])
            single = _summed([once], [toxic, ordinary, np.ones(len(once), np.int64)])
            seen = label >= 0
            previous = _pairs(words)[0][seen]
            pairs = _summed([previous, words.hashes[seen]], [(label[seen] == 1).astype(np.int64), (label[seen] == 0).astype(np.int64)])
            none = [np.zeros(len(x), np.int64) for x in (single[0][0], pairs[0][0])]
            columns = [np.concatenate(c) for c in zip([none[0], single[0][0].view(np.int64), *single[1]],
                                                      [pairs[0][0].view(np.int64), pairs[0][1].view(np.int64), *pairs[1], none[1]])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["previous", "word", "toxic", "ordinary", "documents"])


def discounts(seen: list[int]) -> tuple[float, float, float]:
    """What to subtract from counts of one, two, and three or more, given how many expressions
    are seen once, twice, three and four times."""
    if not all(seen[:3]):
        return (USUAL_DISCOUNT,) * 3
    share = seen[0] / (seen[0] + 2 * seen[1])
    return tuple(min(max(k - (k + 1) * share * seen[k] / seen[k - 1], 0.05), k) for k in (1, 2, 3))


def _by_kind(name: str, of: Callable[[str], Column]) -> list[Column]:
    return [of(kind).alias(f"{name}_{kind}") for kind in KINDS]


def _with_discounts(counts: DataFrame) -> DataFrame:
    """The counts with what each model subtracts from them."""
    seen = counts.agg(*[F.count_if(F.col(kind) == k).alias(f"{kind}{k}") for kind in KINDS for k in (1, 2, 3, 4)]).first()
    found = {kind: discounts([seen[f"{kind}{k}"] for k in (1, 2, 3, 4)]) for kind in KINDS}
    return counts.select("*", *_by_kind("freed", lambda kind: F.when(F.col(kind) == 0, 0.0).when(F.col(kind) == 1, found[kind][0])
                                        .when(F.col(kind) == 2, found[kind][1]).otherwise(found[kind][2])))


def expression_ratios(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``ratio`` of log-likelihoods, toxic to ordinary, of each word of the labelled texts
    (after 0) and of each word after its predecessor.

    ``docs`` has ids and texts; ``labels`` has ids with 1 for toxic and 0, of at most
    ``TRAINING_ROWS`` texts, whose different words fit into memory. Documents are counted in
    the whole corpus.
    """
    marked = docs.join(F.broadcast(labels), "id", "left").select("text", "toxic")
    corpus, weight = Observation(), F.log2(F.col("documents") + 1)
    counts = (marked.mapInArrow(_count, _COUNTS).groupBy("previous", "word")
              .agg(*[F.sum(c).alias(c) for c in (*KINDS, "documents")])
              .observe(corpus, F.sum(F.when(F.col("previous") == 0, weight)).alias("weight")))
    counts = kept(counts.where("toxic + ordinary > 0"), "expression-counts")
    whole = corpus.get["weight"] or 1.0  # of all words of the corpus, those without labels too
    single, pairs = (_with_discounts(counts.where(part)) for part in ("previous = 0", "previous != 0"))
    sums = _by_kind("all", F.sum) + _by_kind("spent", lambda kind: F.sum(f"freed_{kind}"))
    total = single.agg(*sums).first().asDict()

    def alone(kind: str) -> Column:
        shared = (total[f"spent_{kind}"] or 0.0) * weight / whole
        return (F.col(kind) - F.col(f"freed_{kind}") + shared) / max(1, total[f"all_{kind}"] or 0)

    def after(kind: str) -> Column:
        likely = (F.col(kind) - F.col(f"freed_{kind}") + F.col(f"spent_{kind}") * F.col(f"alone_{kind}")) / F.col(f"all_{kind}")
        return F.when(F.col(f"all_{kind}") > 0, likely).otherwise(F.col(f"alone_{kind}"))

    words = single.select("word", *_by_kind("alone", alone))
    contexts = pairs.groupBy("previous").agg(*sums)
    pairs = pairs.join(F.broadcast(words), "word").join(F.broadcast(contexts), "previous")
    ratio = lambda of: F.log(of("toxic") / of("ordinary")).alias("ratio")
    return (words.select(F.lit(0).cast("bigint").alias("previous"), "word", ratio(lambda kind: F.col(f"alone_{kind}")))
            .union(pairs.select("previous", "word", ratio(after))).where("ratio is not null"))


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One number for each word, or pair of words, and its ratio."""
    for batch in batches:
        previous, word = (batch.column(k).to_numpy().view(_U) for k in (0, 1))
        pair = previous != 0
        keys = np.where(pair, mixed(mixed(previous) + word), word).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(keys), batch.column(2).cast(pa.float32())], ["pair", "expression", "ratio"])


def sorted_ratios(found: DataFrame) -> dict[str, list[tuple[np.ndarray, np.ndarray]]]:
    """The hashes of all words and of all pairs in order, with their ratios. There are at most as
    many as the texts of ``TRAINING_ROWS`` labels have words. They come in ``PIECES`` ranges of
    equal width, so that the driver never holds more than a piece twice."""
    rows = kept(found.mapInArrow(_hashed, "pair boolean, expression bigint, ratio float"), "ratios")
    width = 2**64 // PIECES
    out: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {"word": [], "pair": []}
    for name, pieces in out.items():
        for low in range(-(2**63), 2**63, width):
            piece = rows.where((F.col("pair") == (name == "pair")) & F.col("expression").between(low, low + width - 1)).select("expression", "ratio").toArrow()
            order = np.argsort(keys := piece["expression"].to_numpy())
            pieces.append((keys[order], piece["ratio"].to_numpy()[order]))
    return out


def _looked_up(keys: np.ndarray, pieces: list[tuple[np.ndarray, np.ndarray]], otherwise: np.ndarray) -> np.ndarray:
    """The ratios of hashed expressions; ``otherwise`` has the values for unknown ones."""
    out, piece = otherwise.copy(), (keys // (2**64 // PIECES)) + PIECES // 2
    for number, (known, ratios) in enumerate(pieces):
        if len(known):
            here = np.flatnonzero(piece == number)
            at = np.minimum(np.searchsorted(known, keys[here]), len(known) - 1)
            hit = known[at] == keys[here]
            out[here[hit]] = ratios[at[hit]]
    return out


def passage_ratios(texts: list[str | None], ratios: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> np.ndarray:
    """For each text and length of passages the highest ratio per word that a passage has. A
    shorter text is one passage; a text without words has 0. In passages of one word it
    counts without its predecessor."""
    words = _words(texts)
    values, sums = np.zeros(len(words.hashes)), []
    for keys, of in ((words.hashes, "word"), (_pairs(words)[1], "pair")):
        values = _looked_up(keys.view(np.int64), ratios[of], values)
        sums.append(np.concatenate([[0], np.cumsum(values)]))
    counts, out = np.diff(words.starts), np.zeros((len(words.starts) - 1, len(PASSAGES)))
    for column, size in enumerate(PASSAGES):
        number = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        first = spread(words.starts[:-1], number)
        length = np.repeat(np.minimum(counts, size), number)
        if len(first):
            of = sums[size > 1]
            out[counts > 0, column] = np.maximum.reduceat((of[first + length] - of[first]) / length, (np.cumsum(number) - number)[counts > 0])
    return out


def regression(features: np.ndarray, toxic: np.ndarray, steps: int = 30, penalty: float = 1.0) -> np.ndarray:
    """The weights of a logistic regression, the constant first, by Newton's method. Labels
    of one kind, or none, give every input their share (0.25 without any)."""
    if not 0 < toxic.sum() < len(toxic):
        share = (toxic.sum() + 0.5) / (len(toxic) + 2)
        return np.array([np.log(share / (1 - share)), *np.zeros(features.shape[1])])
    inputs = np.column_stack([np.ones(len(features)), features])
    weights, shrink = np.zeros(inputs.shape[1]), penalty * np.eye(inputs.shape[1])
    shrink[0, 0] = 1e-6
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (toxic - chance) - shrink @ weights
        weights = weights + np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + shrink, slope)
    return weights


def toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of every row with a ``score`` between 0 and 1, and ``predicted`` 1 from
    ``TOXIC_FROM`` on.

    ``labels`` has ids with ``toxic`` 1 or 0, others are not used. Two thirds of them, by
    hash, teach the language models, the others the regression. Missing texts are scored as
    empty. Without labels of both kinds every row has about the share of toxic labels.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).cast("bigint").alias("id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and id is not null")
    known = known.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    known = kept(known.withColumn("teaches", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)) > 0), "labels")
    shared = docs.sparkSession.sparkContext.broadcast(sorted_ratios(expression_ratios(rows, known.where("teaches").drop("teaches"))))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_blocks(texts):
                lists = pa.array(list(passage_ratios(texts[part], shared.value)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.start, part.stop - part.start), lists], ["id", "ratios"])

    compared = kept(rows.mapInArrow(compare, "id bigint, ratios array<double>"), "passage-ratios")
    shared.destroy()
    taught = compared.join(F.broadcast(known.where("not teaches")), "id").select("ratios", "toxic").toPandas()
    weights = regression(np.array(taught["ratios"].tolist()).reshape(-1, len(PASSAGES)), taught["toxic"].to_numpy(float))
    sum_ = sum((F.col("ratios")[i] * float(w) for i, w in enumerate(weights[1:])), F.lit(float(weights[0])))
    score = 1 / (1 + F.exp(-sum_))
    return compared.select(F.col("id").alias(id_column), score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"))


def held_out(id_column: str = "doc_id") -> Column:
    """The quarter of ids whose labels are kept for judging the scores."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels that are not held out."""
    labels = table(spark, folder, "labels").where(~held_out())
    scores = toxicity(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
