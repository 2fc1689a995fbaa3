"""Spelling variants against a comparison of all words with each other. The misspelt words are made up for the test."""

import random
import re
from collections import Counter

import pytest

from tests.llm.rows import SCHEMA, documents
from tillroll.llm import spelling
from tillroll.llm.spelling import count_words, group_spellings, last_forms, near_words

WORDS = ["garden", "gardens", "gardn", "gardin", "harden", "wardens", "niño", "niña", "straße", "strasse", "aaaaa",
         "aaaaaa", "aaaaaaa", "aabaaa", "élève", "élèves", "eleve", "thing", "think", "tthing", "hting", "ab", "ac", "abc"]


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_definition(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_error(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        out[word] = (form, n, len(near), counts.get(form))
    def root(word):
        return root(out[word][0]) if out[word][0] else word
    return {w: (form, root(w), *rest) for w, (form, *rest) in out.items()}


def invented(seed, size):
    rng = random.Random(seed)
    return list({"".join(rng.choices("abcé", k=rng.randint(2, 8))) for _ in range(size)})


@pytest.mark.parametrize("largest", [1 << 20, 40])
def test_near_words_equal_all_comparisons(spark, monkeypatch, largest):
    """Also where pages are so small that all of them are split into pairs of blocks."""
    monkeypatch.setattr(spelling, "LARGEST_PAGE", largest)
    monkeypatch.setattr(spelling, "PAGE", min(largest, 4096))
    monkeypatch.setattr(spelling, "QUERIES", 50)
    rng = random.Random(4)
    counts = {w: rng.randint(1, 30) for w in [*WORDS, *invented(3, 700), "long" * 300, "long" * 300 + "x"]}
    got = near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    want = {w: v for w, v in by_definition(counts).items() if v[3]}
    assert {r.word: r.n_near for r in got} == {w: v[3] for w, v in want.items()}
    for r in got:
        near = [w for w in counts if one_error(r.word, w)]
        assert (r.near, r.near_n) == min(((w, counts[w]) for w in near), key=lambda x: (-x[1], x[0]))


def test_words_of_odd_documents(spark):
    rows = documents() + [(900, "Élan ÉLAN élan ×÷ naïve-NAÏVE x1y Łódź 日本garden\x00Garden", "a", 9, "k", "s", 7)]
    got = {r.word: r.n for r in count_words(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", r[1] or ""))
    assert got == want


def test_groups_by_definition(spark):
    rng = random.Random(8)
    texts = [" ".join(w for w in WORDS for _ in range(rng.choice([0, 1, 1, 2, 5, 12]))) for _ in range(12)]
    rows = [(i, t, "a", 9, "k", "s", 7) for i, t in enumerate([*texts, None, ""])]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(spark.createDataFrame(rows, SCHEMA)).collect()}
    counts = {w: n for w, n in Counter(" ".join(texts).split()).items() if n >= 3 and len(w) >= 5}
    assert got == by_definition(counts)
    assert group_spellings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chains_of_forms(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(37)]
    roots = last_forms(spark.createDataFrame(chain, "word string, form string")).collect()
    assert {(r.word, r.root) for r in roots} == {(f"w{i}", "w37") for i in range(37)}
