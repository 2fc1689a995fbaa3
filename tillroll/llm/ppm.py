"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts, kept as a table: every sequence of up to ``order`` bytes and the
byte after it, with its count. A byte that followed its context before is predicted from that count.
Otherwise the model escapes to the next shorter context, where the bytes that the longer one would
have predicted are excluded. The same pass counts words, for a unigram model to compare with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir, ship_package
from tillroll.sources.tables import read_table

#: No text in UTF-8 holds this byte; it stands before a text's start and for its end.
EDGE = 0xFF
#: The key of a text's end among the words. All word keys are negative, those of byte sequences are not.
END = -1
#: Bytes of text whose keys are counted together in a task, and those whose keys are made at a time, which takes
#: up to a hundred times as much memory.
SLICE, PART = 1 << 22, 1 << 19
#: At most this many frequent keys are sent to all tasks; the others are joined.
FREQUENT = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def slices(texts: list[bytes], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``most`` bytes together."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def byte_keys(data: np.ndarray, order: int) -> np.ndarray:
    """Each byte with the ``order`` bytes before it, as one number; too few give the start's edge."""
    keys = np.zeros(len(data), dtype=np.int64)
    for back in range(order, -1, -1):
        keys <<= 8
        keys[back:] |= data[:len(data) - back]
        keys[:back] |= EDGE
    return keys


def word_keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the words in ``data`` and a 63-bit hash of each, A to Z in lower case."""
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D)) | (data == EDGE)
    change = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]])))
    starts, ends = change[::2], change[1::2]
    lower = (data + 32 * ((data >= 65) & (data <= 90)) + 1).astype(np.uint64)
    powers = np.cumprod(np.full(len(data), BASE))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(lower * powers)])
    unshift = np.cumprod(np.full(len(data), INVERSE))
    hashes = (sums[ends] - sums[starts]) * unshift[starts]
    hashes = (hashes ^ hashes >> np.uint64(32)) * BASE
    return starts, (hashes >> np.uint64(1) | np.uint64(1 << 63)).view(np.int64)


def text_keys(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """All keys of ``texts``, of bytes, words and ends, and the number of the text each is from."""
    edge = bytes([EDGE])
    data = np.frombuffer(b"".join(edge * order + t + edge for t in texts), dtype=np.uint8)
    owner = np.repeat(np.arange(len(texts)), [len(t) + order + 1 for t in texts])
    first = np.cumsum([0] + [len(t) + order + 1 for t in texts[:-1]])
    real = np.ones(len(data), dtype=bool)
    for i in range(order):
        real[first + i] = False
    starts, words = word_keys(data)
    return (np.concatenate([byte_keys(data, order)[real], words, np.full(len(texts), END)]),
            np.concatenate([owner[real], owner[starts], np.arange(len(texts))]))


def count_texts(order: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that turns rows of (text, learn) into (key, n), slice by slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, learn = batch.column("text").to_pylist(), np.array(batch.column("learn").to_pylist(), dtype=bool)
            for a, b in slices(texts, SLICE):
                known, other = [], []
                for c, d in slices(texts[a:b], PART):
                    keys, owner = text_keys(texts[a + c:a + d], order)
                    learnt = learn[a + c:a + d][owner]
                    known.append(keys[learnt])
                    other.append(np.unique(keys[~learnt]))
                found, n = np.unique(np.concatenate(known), return_counts=True)
                rest = np.unique(np.concatenate(other))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([found, rest])), pa.array(
                    np.concatenate([n, np.zeros(len(rest), dtype=np.int64)]))], names=["key", "n"])

    return run


def count_keys(docs: DataFrame, order: int) -> DataFrame:
    """(key, n) of all keys in (text, learn): how often each occurs in the texts to learn from, or 0."""
    return docs.mapInArrow(count_texts(order), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def predict_bytes(counts: DataFrame, order: int) -> DataFrame:
    """(key, value): the log10 probability of the last byte of each key after the bytes before it.

    From the shortest context to the longest: a byte seen n times in a context seen t times, with d
    different bytes, gets (n - 1/2) / t. The escape d / 2t is shared out as the shorter context
    predicts, without the bytes that were seen here. A context has at most 256 rows.
    """
    levels = [counts]
    for k in range(order - 1, -1, -1):
        levels.insert(0, levels[0].groupBy(F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("key"))
                      .agg(F.sum("n").alias("n")))
    lower = None
    for k, level in enumerate(levels):
        if lower is None:
            level = level.withColumn("low", F.lit(1 / 256))
        else:
            level = level.withColumn("suffix", F.col("key").bitwiseAND((1 << 8 * k) - 1)).join(lower, "suffix")
        same = Window.partitionBy(F.shiftright("key", 8))
        seen = F.col("n") > 0
        p = level.withColumns({"t": F.sum("n").over(same), "d": F.sum(seen.cast("int")).over(same),
                               "excluded": F.sum(F.when(seen, F.col("low")).otherwise(0.0)).over(same)})
        p = p.withColumn("p", F.when(F.col("t") == 0, F.col("low")).when(seen, (F.col("n") - 0.5) / F.col("t"))
                         .otherwise(F.col("d") / (2 * F.col("t")) * F.col("low")
                                    / F.greatest(1 - F.col("excluded"), F.lit(1e-12))))
        lower = p.select(F.col("key").alias("suffix"), F.col("p").alias("low"))
    return p.select("key", F.log10("p").alias("value"), "n")


def frequent_values(values: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The keys seen at least 2^m times, sorted, and their values, for the least m that keeps them to
    ``FREQUENT``."""
    size = F.floor(F.log2("n")).cast("int")
    steps = values.filter("n > 0").groupBy(size.alias("m")).count().orderBy(F.desc("m")).collect()
    total, least = 0, 64
    for m, n in steps:
        total += n
        if total > FREQUENT:
            break
        least = m
    rows = values.filter((F.col("n") > 0) & (size >= least)).select("key", "value").toArrow()
    keys, found = rows["key"].to_numpy(), rows["value"].to_numpy()
    order = np.argsort(keys)
    return keys[order], found[order]


def look_up_texts(frequent: Broadcast, order: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that adds up the ``frequent`` values of each text and lists its other keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, value = frequent.value
        for batch in batches:
            batch_texts = batch.column("text").to_pylist()
            for a, b in slices(batch_texts, PART):
                keys, owner = text_keys(batch_texts[a:b], order)
                by_key = np.argsort(keys)
                keys, owner = keys[by_key], owner[by_key]
                at = np.searchsorted(known, keys)
                hit = at < len(known)
                hit[hit] = known[at[hit]] == keys[hit]
                found, word = value[at[hit]], keys[hit] < 0
                per_text = lambda who, what=None: np.bincount(who, what, minlength=b - a).astype(
                    np.int64 if what is None else np.float64)
                rest = np.argsort(owner[~hit], kind="stable")
                ends = np.concatenate([[0], np.cumsum(per_text(owner[~hit]))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(a, b - a) for c in ("doc_id", "learn")),
                    pa.array(per_text(owner[keys < 0])), pa.array(per_text(owner[hit][word])),
                    pa.array(per_text(owner[hit][word], found[word])), pa.array(per_text(owner[hit][~word], found[~word])),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[~hit][rest])),
                ], names=["doc_id", "learn", "n_tokens", "known", "words", "bytes", "rare"])

    return run


def score_texts(docs: DataFrame, learn: Column, order: int = 5, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Score every whole text by a model learnt from the rows where ``learn`` is true.

    Returns doc_id, learn, n_tokens (words and one end), n_known (those among the learnt tokens),
    train_tokens, base_score (log10 probability by smoothed word counts) and score (log10
    probability by the byte model, the end included).

    Null counts as an empty text, and a null ``learn`` as false. Repeated rows each count and give a
    row. Without texts to learn from, all bytes are equally likely.
    """
    shared_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    counts = count_keys(texts.select("text", "learn"), order).checkpoint()
    words = counts.filter("key < 0")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = predict_bytes(counts.filter("key >= 0"), order).unionByName(
        words.withColumn("value", F.log10(F.col("n") + 1.0))).checkpoint()
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_values(values))

    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = (texts.mapInArrow(look_up_texts(frequent, order), f"doc_id {kind}, learn boolean, n_tokens long, known long, words double, "
                                        "bytes double, rare array<long>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    word = F.col("key") < 0
    rare = (scored.select("row", F.explode("rare").alias("key")).join(values, "key").groupBy("row")
            .agg(F.count_if(word & (F.col("n") > 0)).alias("rare_known"),
                 F.sum(F.when(word, F.col("value")).otherwise(0.0)).alias("rare_words"),
                 F.sum(F.when(word, 0.0).otherwise(F.col("value"))).alias("rare_bytes")))
    both = lambda a, b, zero: F.col(a) + F.coalesce(F.col(b), F.lit(zero))
    return scored.join(rare, "row", "left").select(
        "doc_id", "learn", "n_tokens", both("known", "rare_known", 0).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (both("words", "rare_words", 0.0) - F.col("n_tokens") * F.log10(F.lit(total + distinct + 1.0))).alias("base_score"),
        both("bytes", "rare_bytes", 0.0).alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of all ``documents``, learnt from six sevenths of them by checksum of the id.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
