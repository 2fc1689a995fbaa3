"""From raw documents to training tokens: filter by quality, drop near-copies, mix sources, tokenize.

``STAGES`` names the steps in order. Each takes ``(spark, docs, data_dir)`` and returns a DataFrame;
``run`` writes each result as Parquet and hands it to the next step. All steps but the last return
rows with the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import decode_documents, encode_documents, tokenizer_file
from tillroll.llm.columns import spare
from tillroll.llm.mixing import mix_sources
from tillroll.llm.quality import fit_quality, text_statistics
from tillroll.llm.simhash import group_similar_texts
from tillroll.session import run_dir, ship_package
from tillroll.sources.tables import read_table


def row_key() -> Column:
    """What tells documents apart: the id and the text. It is never null, and known ids come first."""
    return F.struct(F.col("doc_id").isNull().alias("unknown"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                    F.xxhash64("text").alias("text"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from ``labels``, finds likelier good than bad."""
    ship_package(spark)
    measured = docs.select("doc_id", text_statistics("text").alias("statistics"))
    model = fit_quality(measured, read_table(spark, data_dir, "labels"))
    statistics, = spare(docs, "statistics")
    return (docs.withColumn(statistics, text_statistics("text"))
            .filter(model.score(statistics) >= 0.5).select(*docs.columns))


def drop_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies: that of the smallest id. Repeated rows are copies."""
    key, = spare(docs, "row_key")
    keyed = docs.withColumn(key, row_key())
    groups = group_similar_texts(keyed, shingle_words=3, max_distance=3, id_column=key)
    first = groups.select(F.col("component_id").alias(key)).distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, from not at all to three times.

    The sources weigh 1, 2, 3, 1, ... in order of their names. Only one document of a source is taken
    in part; it is rounded. Texts without words are not taken.
    """
    key, copy = spare(docs, "row_key", "copy")
    keyed = docs.withColumn(key, row_key())
    taken = mix_sources(keyed, F.col("place") % 3 + 1, id_column=key).documents
    copies = (taken.groupBy(F.col("doc_id").alias(key)).agg(
        F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias(copy)).filter(F.col(copy) > 0))
    return (keyed.join(copies, key).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
            .select(*docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids and text_sha256, the digest of the text that the ids decode to."""
    decoded = decode_documents(encode_documents(docs, tokenizer_file()), tokenizer_file())
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          F.sha2("text", 256).alias("text_sha256"))


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", drop_similar_texts),
    ("mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the results lie in a new folder of the shared work folder."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
