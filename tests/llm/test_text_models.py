"""Quality, licences, tokens, likelihood and URLs, against the plain definition of each."""

import hashlib
import math
import random
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, documents
from tillroll.llm.bpe import (OTHER_SCRIPTS, WORDS, Splitter, WordTable, decode_documents, encode_documents, read_vocabulary,
                              tokenize_documents, tokenizer_file)
from tillroll.llm.licenses import (HEADERS, TEMPLATES, Search, Templates, all_templates, find_notices, full_texts,
                                   normal_words, scan_licenses)
from tillroll.llm.ppm import EDGE, count_texts, look_up_texts, score_texts
from tillroll.llm.quality import Discriminant, document_quality, fit
from tillroll.llm.urls import RULES, judge_urls, train


def test_quality_on_held_out_labels(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = document_quality(spark, sf001).collect()
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.97 * len(held)


def test_discriminant_is_the_density_ratio(spark):
    rng = np.random.RandomState(0)
    x = [(rng.standard_normal(4) * (1 + 2 * (i % 3 == 0)) + (i % 3 == 0), int(i % 3 != 0)) for i in range(300)]
    rows = spark.createDataFrame([(v.tolist(), k) for v, k in x] + [([9.0] * 4, None)], "s array<double>, k int")
    model = fit(rows, "s", "k", shrinkage=0.0, floor=0.0)

    def log_density(v, k):
        own = np.array([a for a, b in x if b == k])
        c, d = np.cov(own.T, bias=True), v - own.mean(axis=0)
        return math.log(len(own)) - np.linalg.slogdet(c)[1] / 2 - d @ np.linalg.solve(c, d) / 2

    probe = rng.standard_normal((20, 4)) * 2
    want = [1 / (1 + math.exp(log_density(v, 0) - log_density(v, 1))) for v in probe]
    assert model.probability(probe) == pytest.approx(want)
    assert fit(rows.limit(0), "s", "k").probability(probe) == pytest.approx([0.5] * 20)
    assert isinstance(model, Discriminant) and (fit(rows.filter("k = 1"), "s", "k").probability(probe) == 1).all()


def test_license_notices(spark):
    known = Templates(TEMPLATES, 0.8)
    text = "Some words.\nreleased under the MIT licence\n\nLicensed under the Apache License,\nVersion 2.0\nend of it all"
    assert [(m["license"], m["notice"]) for m in find_notices(text, known)] == [
        ("MIT", "released under the MIT licence"), ("Apache-2.0", "Licensed under the Apache License,\nVersion 2.0")]
    inside = "Photos are from our site. Licensed under the MIT License. Please send remarks by post."
    assert [(m["license"], m["notice"]) for m in find_notices(inside, known)] == [("MIT", "Licensed under the MIT License")]
    short = text.removesuffix("\nend of it all")
    assert [m["license"] for m in find_notices(short, known)] == ["MIT", "Apache-2.0"]
    rows = documents() + [(900, short, "a", 9, "k", "s", 7)] * 2
    got = scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in got] == [900] * 4 and all(short[r.start:r.end] == r.notice for r in got)


def test_full_texts_and_headers_inside_documents():
    known = Templates(all_templates(), 0.8)
    texts = [*full_texts().items(), *((name, t) for name, headers in HEADERS.items() for t in headers)]
    assert {name for name, _ in texts} >= TEMPLATES.keys() - {"all rights reserved"}
    for name, text in texts:
        found = find_notices(f"A program for the garden, by its owner.\n{text}\nThe end of the page.", known)
        assert [m["license"] for m in found] == [name] and len(found[0]["notice"]) > 0.95 * len(text.strip())


@pytest.mark.parametrize("text, names", [
    ("This work is not licensed under the MIT License.", []), ("This work is licensed under the terms of its authors.", []),
    ("It is no longer licensed under the MIT License. But why not? Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", ["CC-BY-ND-4.0"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", ["CC-BY-NC-SA-4.0"]),
    ("This work is licensed under CC BY 4.0. Other parts: licensed under CC BY-NC-ND 4.0", ["CC-BY-4.0", "CC-BY-NC-ND-4.0"]),
    ("licensed under the GNU Affero General Public License, version 3", ["AGPL-3.0"]),
    (HEADERS["AGPL-3.0"][0], ["AGPL-3.0"]), (HEADERS["GPL-3.0"][0], ["GPL-3.0"]),
])
def test_similar_licenses_keep_their_names(text, names):
    known = Templates(all_templates(), 0.8)
    assert [m["license"] for m in find_notices(f"Words before it.\n{text}\nWords after it.", known)] == names


@pytest.mark.parametrize("name", ["AGPL-3.0", "LGPL-3.0", "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0"])
def test_unknown_licenses_get_no_other_name(name):
    others = Templates({k: t for k, t in all_templates().items() if k != name}, 0.8)
    assert not any(find_notices(text, others) for text in [*TEMPLATES[name], *HEADERS[name]])


def test_size_bounds_lose_no_template(monkeypatch):
    """Every text has a notice exactly if a comparison of all its passages with all templates finds one."""
    monkeypatch.setattr(Search, "same_kind", lambda *_: True)  # bounds alone, whatever licence the words name
    known, rng = Templates(TEMPLATES, 0.8), random.Random(3)
    for text in (text for texts in TEMPLATES.values() for text in texts if len(text) < 150):
        for changes in range(5):
            words = ["some", "of", "the"] + normal_words(text) + ["under", "the", "more"]
            for _ in range(changes):
                words[rng.randrange(3, len(words) - 3)] = rng.choice(["the", "license", "odd"])
            best = 0
            for a in range(len(words) - 1):
                for b in range(a + 2, len(words) + 1):
                    own = Counter(zip(words[a:b], words[a + 1:b]))
                    best = max(best, *(2 * (own & pairs).total() / (b - a - 1 + size) for _, size, pairs in known.known
                                       if size < 60))
            found = find_notices(" ".join(words), known)
            assert bool(found) == (best >= 0.8) and all(0.8 <= m["similarity"] <= best + 1e-9 for m in found)


def test_tokens_equal_the_library(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = documents() + [(800 + i, t, "a", 9, "k", "s", 7) for i, t in enumerate([
        "I'll  don't\n\n go '' 's <|endoftext|>there<|endoftext|>", "日本語 テスト 123 ½ ²", "😀😀 b́ \u0558x \u085f",
        "\x00\x1c a\x85b\u2003c", "<|endoftext", "\ufffd\u200d"])]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t, *_ in rows]
    want = Counter((r[0], tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)) for r, ids in zip(rows, want))
    for block_chars in (1, 500, 1 << 21):
        encoded = encode_documents(docs, tokenizer_file(), block_chars=block_chars)
        got = decode_documents(encoded, tokenizer_file()).collect()
        assert Counter((r.doc_id, tuple(r.ids), r.text) for r in got) == want
    assert encode_documents(docs.limit(0), tokenizer_file()).count() == 0
    assert encode_documents(docs.filter("text = ''"), tokenizer_file()).first().ids == []


def test_encoding_moves_no_text_between_tasks(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert "Exchange" not in encode_documents(docs, tokenizer_file())._jdf.queryExecution().toString()


def test_word_table_starts_anew_when_full():
    table, tokenizer = WordTable(read_vocabulary(tokenizer_file()), most=5), Tokenizer.from_file(tokenizer_file())
    for texts in [["one two three four", "", "one"], ["five six seven", "two"], ["one six"]]:
        assert table.encode(texts).to_pylist() == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(table.ids) <= 5 + 3


def test_digests_of_all_documents(spark, sf0001):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: r[1:] for r in tokenize_documents(spark, sf0001).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert got[doc_id] == (len(ids), digest(",".join(map(str, ids))),
                               digest(tokenizer.decode(ids, skip_special_tokens=False)))


def test_long_texts_are_split_in_pieces():
    splitter = Splitter(read_vocabulary(tokenizer_file()))
    for text in ["it's  we'll 've  \n\n  x''re <|endoftext|>'s 12½ \t end  ", "a" * 50 + "   " * 9 + "b", "'l" * 9, "ʼn 'll ՘'s"]:
        want = [w for words in splitter.words(text) for w in words]
        assert "".join(want) == text
        for chars in range(1, 30):
            assert [w for words in splitter.words(text, chars) for w in words] == want


def test_word_borders_of_known_scripts():
    split = Tokenizer.from_file(tokenizer_file()).pre_tokenizer.pre_tokenize_str
    for code in range(0x10000):
        c = chr(code)
        if not OTHER_SCRIPTS.match(c) and not 0xD800 <= code < 0xE000:
            text = f"a{c}{c}1 {c} "
            assert WORDS.findall(text) == [text[a:b] for _, (a, b) in split(text)]


def log10_by_hand(texts, learn, order):
    """The same model with dictionaries: longest context first, seen bytes excluded after an escape."""
    counts = defaultdict(Counter)
    spread = lambda t: bytes([EDGE]) * order + t.encode() + bytes([EDGE])
    for t in learn:
        raw = spread(t)
        for i in range(order, len(raw)):
            for k in range(order + 1):
                counts[raw[i - k:i]][raw[i]] += 1

    def p(context, byte):
        shorter = p(context[1:], byte) if context else 1 / 256
        seen = counts.get(context)
        if not seen:
            return shorter
        if byte in seen:
            return (seen[byte] - 0.5) / seen.total()
        rest = 1 - sum(p(context[1:], b) if context else 1 / 256 for b in seen)
        return len(seen) / (2 * seen.total()) * shorter / rest

    assert sum(p(b"th", b) for b in range(256)) == pytest.approx(1)
    return [sum(math.log10(p(raw[i - order:i], raw[i])) for i in range(order, len(raw))) for raw in map(spread, texts)]


def test_likelihood(spark, monkeypatch):
    rows = [r for r in documents(30) if r[1] is None or len(r[1]) < 5000]
    known = [r for r in rows if r[0] is not None and r[0] % 3]
    want = log10_by_hand([r[1] or "" for r in rows], [r[1] or "" for r in known], 2)
    words = Counter(w for r in known for w in (r[1] or "").encode().lower().split())
    total, distinct = words.total() + len(known), len(words) + 1
    c = lambda w: math.log10((words[w] + 1) / (total + distinct + 1))
    base = [sum(map(c, (r[1] or "").encode().lower().split())) + math.log10((len(known) + 1) / (total + distinct + 1))
            for r in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    for frequent in (1 << 21, 50):  # with few frequent keys, most come by the join
        monkeypatch.setattr("tillroll.llm.ppm.FREQUENT", frequent)
        got = score_texts(docs, F.col("doc_id") % 3 > 0, order=2).collect()
        assert all(r.train_tokens == total for r in got)
        assert sorted((r.base_score, r.score) for r in got) == [pytest.approx(x) for x in sorted(zip(base, want))]
    nothing = score_texts(docs.filter("text = 'word'"), F.lit(None).cast("boolean")).first()
    assert nothing.score == pytest.approx(-5 * math.log10(256)) and nothing.n_known == 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_likelihood_of_many_texts_in_bounded_memory():
    texts = [bytes(row) for row in np.random.default_rng(3).integers(32, 40, (4000, 1000), dtype=np.uint8)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(4000), "learn": [i % 7 != 2 for i in range(4000)], "text": texts})
    none = SimpleNamespace(value=(np.zeros(0, dtype=np.int64), np.zeros(0)))
    for run, column in ((count_texts(5), "n"), (look_up_texts(none, 5), "n_tokens")):
        tracemalloc.start()
        assert sum(sum(out.column(column).to_pylist()) for out in run(iter([batch]))) > 4000
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 50 * 4_000_000


def test_urls(spark):
    rows = [(1, "https://www.Shop.NET/en/1?x=/fr/"), (2, "http://a.example.net/en/9"), (3, "http://example.com/de/#a"),
            (4, "http://a.org/fr/x"), (5, "http://notexample.com/de/"), (6, None), (7, "no scheme"), (8, "x://net"),
            (9, "http://org/frx/"), (10, "http://b.net/?q"), (10, "http://b.net/?q")]
    out = judge_urls(spark.createDataFrame(rows, "page_id int, url string").withColumn("Rule", F.lit(1)), RULES)
    assert out.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    got = {r.page_id: (r.host, r.path, r.rule) for r in out.collect()}
    assert got == {1: ("www.shop.net", "/en/1", "net/"), 2: ("a.example.net", "/en/9", "example.net/en/"),
                   3: ("example.com", "/de/", "example.com/de/"), 4: ("a.org", "/fr/x", "org/fr/"),
                   5: ("notexample.com", "/de/", None), 6: ("", "", None), 7: ("", "", None), 8: ("net", "", None),
                   9: ("org", "/frx/", None), 10: ("b.net", "/", "net/")}
    assert all(r.verdict == RULES[r.rule] for r in out.collect() if r.rule)
    assert {r.verdict for r in out.collect()} == {"allow", "block"} and judge_urls(out.limit(0), RULES).count() == 0


def test_url_model_learns():
    from tillroll.llm.urls import margins
    urls = [f"host{i}.example/{'casino' if i % 2 else 'garden'}/{i * 7919}" for i in range(300)]
    label = np.arange(300) % 2
    weights = train(urls[:200], label[:200].astype(float))
    assert ((margins(urls[200:], weights) > 0) == label[200:]).mean() > 0.95
