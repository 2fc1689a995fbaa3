import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents
from tillroll.llm.mixing import mix_documents, mix_sources, source_targets
from tillroll.llm.running import running_total
from tillroll.llm.sharding import assign_shards, shard_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_running_total_in_spans(spark):
    rows = [(i % 2, i // 10, i, i * i) for i in range(50)]
    df = spark.createDataFrame(rows, "g int, span int, i int, v long")
    got = {(r.g, r.i): r.before for r in running_total(df, "g", "span", ["i"], "v", "before").collect()}
    assert got == {(g, i): sum(j * j for j in range(i) if j % 2 == g) for g, _, i, _ in rows}


def test_shards_are_even_and_slots_gapless(spark, sf001):
    rows = shard_documents(spark, sf001).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(size) == list(range(24))
    assert max(size.values()) < 1.1 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 2


def test_shards_of_odd_rows(spark):
    docs = spark.createDataFrame(documents(400), SCHEMA)
    out = assign_shards(docs, 4)
    rows = out.collect()
    assert out.columns == ["doc_id", "text", "source", "row_key", "statistics", "place", "shard", "slot"]
    assert Counter(r.text for r in rows) == Counter(r[1] for r in documents(400))
    places = defaultdict(set)
    for r in rows:
        places[r.text].add(r.shard)
    # Only the text that a third of all rows share is larger than a quarter of a shard, besides the long one.
    assert {t for t, s in places.items() if len(s) > 1} <= {"the same old text, again and again", "long text " * 20000}
    assert len(places["the same old text, again and again"]) > 1
    assert sorted(r.slot for r in rows if r.shard == 0) == list(range(sum(r.shard == 0 for r in rows)))
    assert assign_shards(docs.limit(0), 4).count() == 0


def targets_by_hand(sizes, weights, repeats):
    """Fill all sources by weight; fix those above their limit; share the rest again."""
    left, open_, out = float(sum(sizes)), set(range(len(sizes))), {}
    while True:
        level = left / sum(weights[i] for i in open_) if open_ else 0
        full = {i for i in open_ if level * weights[i] > repeats * sizes[i]}
        if not full:
            return [out.get(i, level * weights[i]) for i in range(len(sizes))]
        for i in full:
            out[i] = repeats * sizes[i]
            left -= out[i]
        open_ -= full


@pytest.mark.parametrize("sizes", [[10, 1000, 3, 500, 7], [5], [0, 8, 0], [1, 1, 10000, 1], [100, 100, 100]])
def test_targets(spark, sizes):
    df = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = [r.target for r in source_targets(df, F.col("place") % 3 + 1, 3).orderBy("place").collect()]
    assert got == pytest.approx(targets_by_hand(sizes, [i % 3 + 1 for i in range(len(sizes))], 3))


def test_mix_meets_targets(spark, sf001):
    rows = mix_documents(spark, sf001).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.target, r.source_size] += r.taken
        target[r.target, r.source_size] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert all(abs(taken[k] - target[k]) <= 1 for k in target)
    assert sorted(rows) == sorted(mix_documents(spark, sf001).collect())


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    mix = mix_sources(docs, F.col("place") % 3 + 1, block_words=16)
    rows = mix.documents.collect()
    assert len(rows) == len(documents())
    assert Counter(r["size"] for r in rows) == Counter(len(WORD.findall(t or "")) for _, t, *_ in documents())
    by_source = Counter()
    for r in rows:
        by_source[r.source] += r.taken
    targets = {r.source: r.target for r in rows}
    assert all(abs(by_source[s] - t) <= 1 for s, t in targets.items())
    pieces = mix.pieces.orderBy("position").collect()
    assert sum(p.words for p in pieces) == sum(by_source.values())
    # The schedule keeps every stretch near the weights: after half the mix each source has given half.
    half = Counter()
    for p in pieces[:len(pieces) // 2]:
        half[p.source] += p.words
    assert all(abs(half[s] - t / 2) <= 0.15 * t + 64 for s, t in targets.items())
    assert mix_sources(docs.limit(0), F.lit(1)).documents.count() == 0


def test_text_digest(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in shard_documents(spark, sf0001).collect():
        raw = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "bytes", None)
