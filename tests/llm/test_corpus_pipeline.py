import hashlib
import re
from collections import Counter

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents
from tillroll.llm.simhash import fingerprint


def test_stages_take_effect(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near copies", "mix", "tokens"]
    assert out.columns == ["doc_id", "n_tokens", "ids", "text_sha256"] and out.count() > 0
    assert max(Counter(r.doc_id for r in out.collect()).values()) <= 3


def test_stages_on_odd_rows(spark, sf0001):
    docs = spark.createDataFrame(documents(), SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:3]:
        assert stage(spark, docs, sf0001).columns == docs.columns
        assert stage(spark, docs.limit(0), sf0001).count() == 0
    kept = corpus_pipeline.drop_similar_texts(spark, docs, sf0001).collect()
    assert len({fingerprint(r.text, 3) for r in kept}) == len(kept)
    assert all(r.doc_id == 1 for r in kept if r.text == "the same old text, again and again")
    mixed = corpus_pipeline.mix_by_source(spark, docs, sf0001).collect()
    assert all(re.search(r"[^\x20\x09-\x0D]", r.text) for r in mixed)
    tokens = corpus_pipeline.tokenize(spark, docs, sf0001).collect()
    digests = [(r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in docs.collect()]
    assert Counter((r.doc_id, r.text_sha256) for r in tokens) == Counter(digests)
    assert all(r.n_tokens == len(r.ids) for r in tokens)
    assert corpus_pipeline.tokenize(spark, docs.limit(0), sf0001).count() == 0
    plan = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{sf0001}/documents.parquet"), sf0001)._jdf.queryExecution().toString()
    assert "Exchange" not in plan
