"""Spelling variants: words that one inserted, deleted or replaced letter turns into a more frequent word.

Near words are found with a bit-sliced index. For each position and letter, a bitset marks which words of the
vocabulary have that letter there. A word is compared with all others at once, letter by letter: one set keeps
the words without an error so far, others those with one, and for an inserted letter the positions are
shifted by one. Each step takes a few logical operations on whole machine words.

One error leaves the first or the last half of a word as it is, so only words that share a half are indexed
together. Halves are dealt into pages, and a page that grows too large is split into pairs of blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir, ship_package

#: Latin-1 bytes: letters as they are, A to Z in lower case, and a blank for all else. Nothing else is a letter here.
FLAT = bytes(c if c >= 0xC0 or c < 0x80 and chr(c).isalpha() else 32 for c in range(256)).lower()
#: Distinct words that a task counts before it hands them on.
WORDS_HELD = 200_000
#: Rows that a page of the index holds on average, and the most before it is split.
PAGE, LARGEST_PAGE = 4096, 16384
#: Words compared at a time within a page.
QUERIES = 1024


def flat_words(text: str) -> bytes:
    """The words of a text, one Latin-1 byte for each character of the text and blanks between them."""
    return text.encode("latin-1", "replace").translate(FLAT)


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every distinct word of all whole texts and how often it occurs: (word, n).

    A word is a run of the letters A to Z, with A to Z in lower case, and of the characters from À to ÿ.
    """
    def table(words: Counter) -> pa.RecordBatch:
        del words[b""]
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()),
                                           pa.array(words.values(), pa.int64())], names=["word", "n"])

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()
        for batch in batches:
            for text in batch.column(0):
                words.update(flat_words(text.as_py() or "").split(b" "))
                if len(words) > WORDS_HELD:
                    yield table(words)
                    words = Counter()
        yield table(words)

    return (docs.select(F.col(text_column).alias("text")).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def bitsets(codes: np.ndarray, letters: int) -> np.ndarray:
    """For each letter (0, 1, ...), a row of 64-bit numbers whose set bits are the places where ``codes`` has it."""
    padded = np.full(-(-len(codes) // 64) * 64, -1)
    padded[:len(codes)] = codes
    return np.packbits(padded == np.arange(letters)[:, None], axis=1, bitorder="little").view("<u8")


def near_pairs(words: list[str], length: int) -> np.ndarray:
    """Pairs (a, b) of places in ``words``: a has ``length`` letters, b as many with one replaced or one more.

    All words have ``length`` letters or one more. Pairs of equal length come once each way.
    """
    sizes = np.array([len(w) for w in words])
    text = "".join(w.ljust(length + 1, "\0") for w in words)
    letters, codes = np.unique(np.frombuffer(text.encode("utf-32-le"), "<u4"), return_inverse=True)
    codes = codes.reshape(len(words), length + 1)
    index = [bitsets(codes[:, place], len(letters)) for place in range(length + 1)]
    shorter, longer = bitsets(np.where(sizes == length, 0, 1), 2)
    found = []
    queries = np.flatnonzero(sizes == length)
    for start in range(0, len(queries), QUERIES):
        chosen = queries[start:start + QUERIES]
        exact = np.full((len(chosen), len(shorter)), ~np.uint64(0))
        replaced, inserted = np.zeros_like(exact), np.zeros_like(exact)
        for place in range(length):
            same, shifted = (index[p][codes[chosen, place]] for p in (place, place + 1))
            inserted = (inserted | exact) & shifted
            replaced = replaced & same | exact & ~same
            exact &= same
        near = replaced & shorter | (inserted | exact) & longer
        one, other = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
        found.append(np.stack([chosen[one], other], axis=1))
    return np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)


def near_words_in_page(page: pd.DataFrame) -> pd.DataFrame:
    """For each word of a page with near words there: their number, the most frequent one and its count.

    A pair counts in one page only: where it shares the first half, or else the last. A pair of blocks gives
    the pairs between its blocks, and a block with itself those inside it.
    """
    results = []
    for (length, first_half), group in page.groupby(["length", "first_half"]):
        group = group.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
        words = group["word"].tolist()
        a, b = near_pairs(words, length).T
        half = length // 2
        starts = pd.factorize(group["word"].str[:half])[0]
        ends = pd.factorize(group["word"].str[-half:])[0]
        mine = starts[a] == starts[b] if first_half else (starts[a] != starts[b]) & (ends[a] == ends[b])
        blocks = group["block"].to_numpy()
        mine &= (blocks[a] != blocks[b]) | (group["low"] == group["high"]).to_numpy()[a]
        a, b = a[mine], b[mine]
        one_more = group["word"].str.len().to_numpy()[b] > length
        a, b = np.concatenate([a, b[one_more]]), np.concatenate([b, a[one_more]])
        best = np.full(len(words), len(words))
        np.minimum.at(best, a, b)
        count = np.bincount(a, minlength=len(words))
        has = np.flatnonzero(count)
        results.append(pd.DataFrame({"word": group["word"].to_numpy()[has], "n_near": count[has],
                                     "near": group["word"].to_numpy()[best[has]], "near_n": group["n"].to_numpy()[best[has]]}))
    return pd.concat(results)


def near_words(words: DataFrame) -> DataFrame:
    """Words with others one letter away: (word, n_near, near, near_n).

    ``words`` has distinct words of two or more letters with their counts n. ``near`` is the most frequent
    near word, ties going to the first in code-point order, and near_n its count.
    """
    ship_package(words.sparkSession)
    shared_dir(words.sparkSession)
    size = F.length("word")
    # A word meets words of its own length and one more, and, as the longer one, words of one letter less.
    classes = F.array(*[F.struct((size - less).cast("int").alias("length"), F.lit(side).alias("first_half"))
                        for less in (0, 1) for side in (True, False)])
    keyed = words.select("word", "n", F.explode(classes).alias("c")).select("word", "n", "c.*").filter("length > 1")
    half = F.expr("if(first_half, left(word, length div 2), right(word, length div 2))")
    pages = max(1, 4 * words.count() // PAGE)
    paged = keyed.withColumn("page", F.pmod(F.xxhash64("length", "first_half", half), F.lit(pages)))
    blocks = F.when(F.col("rows") > LARGEST_PAGE, F.ceil(F.col("rows") / PAGE)).otherwise(1)
    split = (paged.join(paged.groupBy("page").agg(F.count("*").alias("rows")), "page").withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "word"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    found = (split.groupBy("page", "low", "high").applyInPandas(
        near_words_in_page, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct(-F.col("near_n"), F.col("near").alias("near"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.near", (-F.col("best.col1")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word ends up by following ``forms`` (word, form), which must not run in circles.

    Every round doubles the steps taken, so chains of any length need few rounds.
    """
    shared_dir(forms.sparkSession)
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if steps.filter("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def group_spellings(docs: DataFrame, text_column: str = "text", min_letters: int = 5, min_count: int = 3,
                    times: int = 2) -> DataFrame:
    """The vocabulary of ``docs`` with the more frequent spelling that each word is a variant of.

    Words are runs of Latin letters with at least ``min_letters`` letters that occur ``min_count`` times or more
    in all whole texts together. Near words differ by one inserted, deleted or replaced letter. A word's form
    is its most frequent near word, if that occurs at least ``times`` as often (ties: first in code-point order).

    Returns word, form (or null), root (the last of the forms' forms, the word itself if none), n, n_near and
    form_n. Null and empty texts have no words, and an empty table gives no rows.
    """
    if times < 2 or min_letters < 2:
        raise ValueError("times and min_letters must be at least 2")
    shared_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    words = count_words(docs, text_column).filter(
        (F.length("word") >= min_letters) & (F.col("n") >= min_count)).checkpoint()
    found = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= times * F.col("n")
    formed = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                          F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")).checkpoint()
    roots = last_forms(formed.filter(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
