"""Near-duplicate texts by SimHash fingerprints, with pigeonring filtering of the candidates."""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import shared_dir, ship_package
from tillroll.sources.tables import read_table

#: A fingerprint's 64 bits are a ring of 8 segments of 8 bits.
SEGMENTS, WIDTH = 8, 8
#: Consecutive segments whose differences take part in the candidate keys.
CHAIN = 5
#: Shingles hashed at a time, so that a text of any length needs bounded memory beside itself.
SLICE = 1 << 16
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles)
    total, ones = 0, np.zeros(64, dtype=np.int64)
    while len(part := np.fromiter(islice(hashes, SLICE), dtype="<u8")):
        total += len(part)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def candidate_masks(max_distance: int) -> list[int]:
    """Bit masks such that two fingerprints within ``max_distance`` bits agree under at least one.

    By the pigeonring principle, some chain of consecutive segments on the ring keeps its running
    number of differing bits within its share of ``max_distance`` at every length. Each mask keeps
    the segments of one chain that then have to be equal, for one way to place the differences.
    """
    budget = [max_distance * (k + 1) // SEGMENTS for k in range(CHAIN)]
    spoilt = [set(e) for e in combinations(range(CHAIN), budget[-1])
              if all(sum(p <= k for p in e) <= budget[k] for k in range(CHAIN))]
    masks = []
    for start in range(SEGMENTS):
        for places in spoilt:
            kept = [(start + p) % SEGMENTS for p in range(CHAIN) if p not in places]
            masks.append(sum(((1 << WIDTH) - 1) << (WIDTH * k) for k in kept))
    return masks


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def spanning_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links within ``max_distance`` bits that connect all that such links connect in ``prints``.

    Each fingerprint leaves the search when first reached, so a dense group costs little more
    than one pass, and there are fewer links than fingerprints.
    """
    links, reached, left = [], [], np.asarray(prints, dtype=np.int64)
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        one = reached.pop()
        near = np.bitwise_count((left ^ one).view(np.uint64)) <= max_distance
        found = left[near]
        links += [(int(one), int(x)) for x in found]
        reached += list(found)
        left = left[~near]
    return links


def similar_prints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``print`` lying within ``max_distance``."""
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(signed(mask))))
                     for k, mask in enumerate(candidate_masks(max_distance))])

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def check(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(g, max_distance)] for g in groups])

    together = (prints.select("print", F.explode(keys).alias("key"))
                .groupBy("key").agg(F.collect_list("print").alias("prints")).filter(F.size("prints") > 1))
    return together.select(F.explode(check("prints")).alias("link")).select("link.*")


def group_similar_texts(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, print (its fingerprint as a long) and component_id.

    Texts are lower-cased (A to Z), cut into words and hashed by shingles of ``shingle_words``
    words; a shorter text is one shingle, and a text without words, null included, has print 0.
    Documents whose prints differ in at most ``max_distance`` bits are linked; ``component_id`` is
    the smallest doc_id that links reach. Equal prints are compared once, so copies cost nothing.
    Repeated rows each give a row; rows without an id take part, but never name a component.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")
    shared_dir(docs.sparkSession)
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def print_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    rows = docs.select(F.col(id_column).alias("doc_id"), print_of(text_column).alias("print")).checkpoint()
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(similar_prints(distinct.select("print"), max_distance), "a", "b")
    rooted = (distinct.join(found.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("component", F.coalesce("component", "print")))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(smallest, "component").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def hex_digits(print_column: str) -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(print_column)), 16, "0")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal ``documents``: prints over 3-word shingles that differ in 3 bits or fewer.

    Returns doc_id, fingerprint (16 hex digits) and component_id.
    """
    groups = group_similar_texts(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", hex_digits("print").alias("fingerprint"), "component_id")
