"""The ready-made jobs over whole tables, against a plain computation of every column."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from tillroll.llm.ppm import document_likelihood
from tillroll.llm.simhash import similar_documents
from tillroll.llm.urls import judge_pages
from tillroll.llm.vector_search import nearest_embeddings


def test_nearest_embeddings(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()
    whole = [(r.vec_id, np.floor(256 * np.array(r.embedding, dtype=float)).astype(int)) for r in rows
             if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    want = set()
    for query, vector in whole:
        if query % 50 == 0:
            scores = sorted((-int(vector @ other), vec_id) for vec_id, other in whole if vec_id != query)
            want |= {(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:5], 1)}
    got = nearest_embeddings(spark, sf0001).select("query_id", "rank", "vec_id", "score").collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def print_by_hand(text):
    """More than half of the shingles' hashes have a bit: the fingerprint has it."""
    words = words_of(text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_similar_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    prints = {r.doc_id: print_by_hand(r.text) for r in rows}
    component = {}
    for start in sorted(prints):
        reached = [start] if start not in component else []
        while reached:
            one = reached.pop()
            component[one] = start
            reached += [x for x in prints if x not in component and x not in reached
                        and (prints[x] ^ prints[one]).bit_count() <= 3]
    got = similar_documents(spark, sf0001).select("doc_id", "fingerprint", "component_id").collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == {(i, f"{p:016x}", component[i]) for i, p in prints.items()}


def test_judged_pages(spark, sf0001):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block",
             ("org", "/fr/"): "allow"}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url").collect()}
    got = judge_pages(spark, sf0001).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(r.page_id for r in got) == sorted(urls)
    for r in got:
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(h, p) for h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule = max(fits, key=lambda hp: len("".join(hp)), default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule and "".join(rule))
        assert r.verdict == rules[rule] if rule else r.verdict in ("allow", "block")


def test_document_likelihood(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    tokens = {r.doc_id: [*words_of(r.text), None] for r in rows}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    total = counts.total()
    got = document_likelihood(spark, sf0001).collect()
    assert sorted(r.doc_id for r in got) == sorted(tokens)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[r.doc_id], len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert r.score < 0
