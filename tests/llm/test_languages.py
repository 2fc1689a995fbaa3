"""Language identification: held-out accuracy on the documents, and profiles by their plain definition."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import SCHEMA, documents
from tillroll.llm import languages
from tillroll.llm.languages import (NO_LANGUAGE, PLACES, count_grams, document_languages, identify_languages,
                                    learn_profiles, letters)


def plain_profile(texts):
    counts = Counter()
    for text in texts:
        words = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        counts.update(words[i:i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1) if words.strip())
    return [g for g, _ in sorted(counts.items(), key=lambda c: (-c[1], number(c[0])))][:PLACES]


def number(gram):
    out = 0
    for letter in gram:
        out = out << 21 | ord(letter)
    return out


def test_held_out_accuracy(spark, sf001):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, sf001).collect()
    held = [r for r in rows if r.held_out and lang[r.doc_id]]
    assert len(rows) == len(lang) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.98 * len(held)


def test_distances_by_definition(spark):
    texts = {"en": ["The cat and the dog, in the 3 houses.", "This is what they think of them."],
             "fr": ["Le chat et le chien dans les maisons.", "C'est ce que les gens pensent."], "el": ["Η γάτα και ο σκύλος"]}
    rows = [(i, lang, text) for i, (lang, text) in enumerate((k, t) for k, ts in texts.items() for t in ts)]
    rows += [(90, "xx", None), (91, None, "nobody knows"), (92, "yy", "... 12 _ !"), (93, "en", "")]
    profiles = learn_profiles(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert profiles.languages == ["el", "en", "fr"]
    learnt = {k: plain_profile(ts) for k, ts in texts.items()}
    for text in ["The thing they want.", "les chats", "Σκύλος", "a", "ß" * 50, "Ärger_mit\x00Straßen 42 İstanbul"]:
        own = plain_profile([text])
        away = {k: sum(abs(i - p.index(g)) if g in p else PLACES for i, g in enumerate(own)) for k, p in learnt.items()}
        best = min(away, key=lambda k: (away[k], k))
        assert profiles.nearest(text) == (best, pytest.approx(1 - away[best] / (PLACES * len(own))))
    for text in (None, "", "12 _ !", "\n"):
        assert profiles.nearest(text) == (NO_LANGUAGE, 0.0)


def test_slices_give_the_same_counts(monkeypatch):
    text = letters("One two, three four; five. " * 40)
    whole = count_grams(text)
    monkeypatch.setattr(languages, "SLICE", 7)
    assert all(np.array_equal(a, b) for a, b in zip(whole, count_grams(text)))


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    nothing = learn_profiles(docs.limit(0), "source")
    rows = identify_languages(docs.withColumnRenamed(docs.columns[-1], "Score"), nothing).collect()
    assert len(rows) == docs.count() and {(r.lang_pred, r.score) for r in rows} == {(NO_LANGUAGE, 0.0)}
    assert identify_languages(docs.limit(0), learn_profiles(docs, "source")).count() == 0
