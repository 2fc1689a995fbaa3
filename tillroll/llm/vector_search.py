"""Exact top-k inner products from an impact-ordered index.

A vector's components, as whole numbers, are its impacts. The index cuts the vectors into blocks and
keeps each block's non-zero impacts in segments of falling size. A search adds up one segment after
another for all queries at once and bounds what the rest can still change. A query leaves only when
that proves which few vectors can be among its best; their scores are then computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir, ship_package
from tillroll.sources.tables import read_table

#: Vectors in a block of the index, and queries searched together in it.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 512
#: A query is done when at most this many vectors can still be among its best.
FEW = 64


def impacts(table: DataFrame, scale: float, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, impacts): floor(scale * x) of each component x, computed in double precision.

    Rows without an id and vectors that are null or hold null or non-finite components are left out.
    """
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return (table.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
            .filter(F.col("vec_id").isNotNull() & F.forall("vector", finite))
            .select("vec_id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("impacts")))


def blocks_of(rows: DataFrame, size: int) -> int:
    return max(1, -(-rows.count() // size))


def build_index(vectors: DataFrame) -> DataFrame:
    """The index of (vec_id, impacts), one row per block, for ``search_index``.

    ``ids`` and ``vectors`` hold the block's rows, ``postings`` the places of the non-zero impacts by
    falling power of two, ``ends`` where each of these segments ends and ``rest`` the largest impact
    after it.
    """
    ship_package(vectors.sparkSession)
    blocks = blocks_of(vectors, BLOCK_VECTORS)
    width = vectors.agg(F.max(F.size("impacts"))).first()[0] or 0

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id", kind="stable")
        rows = np.zeros((len(frame), width))
        for row, vector in zip(rows, frame["impacts"]):
            row[:len(vector)] = vector
        size = np.abs(rows).ravel()
        postings = np.flatnonzero(size)
        level = np.frexp(size[postings])[1]
        by_level = np.argsort(-level, kind="stable")
        postings, level = postings[by_level], level[by_level]
        ends = np.append(np.flatnonzero(np.diff(level)) + 1, len(postings)).astype(np.int64)
        rest = [size[postings[a:b]].max() for a, b in zip(ends, ends[1:])] + [0.0]
        return pd.DataFrame({"block": frame["block"].iloc[:1], "ids": frame["vec_id"].to_numpy().tobytes(),
                             "vectors": rows.tobytes(), "postings": postings.astype(np.int32).tobytes(),
                             "ends": ends.tobytes(), "rest": np.array(rest).tobytes()})

    return (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
            .groupBy("block").applyInPandas(build, "block int, ids binary, vectors binary, postings binary, "
                                                   "ends binary, rest binary"))


def best_in_block(block: dict, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query_id, vec_id, score) of each query's ``k`` best vectors in one block of the index."""
    ids = np.frombuffer(block["ids"], dtype=np.int64)
    vectors = np.frombuffer(block["vectors"]).reshape(len(ids), -1)
    postings = np.frombuffer(block["postings"], dtype=np.int32)
    ends, rest = np.frombuffer(block["ends"], dtype=np.int64), np.frombuffer(block["rest"])
    width = vectors.shape[1]
    queries = np.pad(queries, ((0, 0), (0, max(0, width - queries.shape[1]))))[:, :width]
    own = query_ids[:, None] == ids[None, :]
    scores, unseen, out, start = np.zeros((len(queries), len(ids))), np.ones(vectors.shape), [], 0
    for end, most in zip(ends, rest):
        segment = np.zeros(vectors.size)
        segment[postings[start:end]] = vectors.ravel()[postings[start:end]]
        unseen.ravel()[postings[start:end]] = 0
        scores += queries @ segment.reshape(vectors.shape).T
        slack = most * (np.abs(queries) @ unseen.T)
        at_least = np.where(own, -np.inf, scores - slack)
        bar = np.partition(at_least, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(queries), -np.inf)
        possible = (scores + slack >= bar[:, None]) & ~own
        done = (possible.sum(axis=1) <= max(FEW, k)) | (end == len(postings))
        for i in np.flatnonzero(done):
            members = np.flatnonzero(possible[i])
            exact = vectors[members] @ queries[i]
            best = np.lexsort((ids[members], -exact))[:k]
            out += [(query_ids[i], ids[members[j]], int(exact[j])) for j in best]
        query_ids, queries, own, scores = query_ids[~done], queries[~done], own[~done], scores[~done]
        start = end
        if not len(queries):
            break
    return out


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query (vec_id, impacts) over the whole ``index``.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. A query does
    not find its own id, and finds fewer than ``k`` rows where there are no more. Vectors of unequal
    length count as filled up with zeros. Scores are exact below 2^53.
    """
    query_blocks = blocks_of(queries, BLOCK_QUERIES)
    last_block = index.agg(F.max("block")).first()[0] or 0
    # Every part of the queries goes to every block of the index.
    asked = (queries.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(query_blocks)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last_block)))))
    stored = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def search(blocks: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(blocks) and len(part):
            rows = np.zeros((len(part), max(map(len, part["impacts"]))))
            for row, vector in zip(rows, part["impacts"]):
                row[:len(vector)] = vector
            found = best_in_block(blocks.iloc[0].to_dict(), part["vec_id"].to_numpy(), rows, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = (stored.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The 5 best matches, by whole-number inner product, of every ``embeddings`` row whose id is
    divisible by 50, among all other rows."""
    shared_dir(spark)
    vectors = impacts(read_table(spark, data_dir, "embeddings"), 256.0, "vec_id", "embedding")
    index = build_index(vectors).checkpoint()
    return search_index(index, vectors.filter(F.col("vec_id") % 50 == 0), k)
