"""Licence notices in texts, by the Dice coefficient of word bigrams with licence templates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from heapq import heapify, heappop, heappush
from importlib.resources import files
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ship_package
from tillroll.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")
#: Words that tell similar licences apart: a passage has them as often as its template.
TELLING = ("affero", "lesser", "nc", "noncommercial", "nd", "noderivatives", "noderivs", "sa", "sharealike")
#: Words that name a licence: a one-line notice, of up to so many word pairs, needs those of its template.
TITLES, ONE_LINE = ("apache", "bsd", "cc", "creative", "gnu", "mit"), 20
#: All words that are counted in passages.
WATCHED = (*TELLING, "not", *TITLES)
#: Words that turn the notice after them into its opposite.
DENIALS = ("not", "never", "longer")
#: Wordings by which texts state their licence.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        "This work is licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD 3-Clause License.",
        "This work is licensed under the BSD 3-Clause License.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-2.0": [
        "Licensed under the GNU General Public License, version 2.",
        "This work is licensed under the GNU General Public License, version 2.",
    ],
    "GPL-3.0": [
        "Licensed under the GNU General Public License, version 3.",
        "This work is licensed under the GNU General Public License, version 3.",
    ],
    "MIT": [
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "This work is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "all rights reserved": ["All rights reserved."],
    **{name: [f"Licensed under {title}.", f"This work is licensed under {title}."] for name, title in {
        "AGPL-3.0": "the GNU Affero General Public License, version 3",
        "LGPL-3.0": "the GNU Lesser General Public License, version 3",
        "CC-BY-ND-4.0": "CC BY-ND 4.0",
        "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
        "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    }.items()},
}


#: The notice that the GNU licences ask for at the top of each file.
GNU_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
    "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public "
    "License for more details. You should have received a copy of the GNU General Public License along with this "
    "program; if not, ")
#: The notices that Creative Commons offers for works.
CREATIVE_COMMONS = (
    "This work is licensed under the Creative Commons Attribution-{} 4.0 International License. To view a copy of this "
    "license, visit http://creativecommons.org/licenses/{}/4.0/ or send a letter to Creative Commons, PO Box 1866, "
    "Mountain View, CA 94042, USA.")
CREATIVE_COMMONS_SHORT = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
HEADERS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS "
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ],
    "GPL-2.0": [GNU_HEADER.format(2) + "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, "
                "Boston, MA 02110-1301 USA."],
    "GPL-3.0": [GNU_HEADER.format(3) + "see <https://www.gnu.org/licenses/>."],
    **{name: [GNU_HEADER.format(3).replace("GNU General", f"GNU {kind} General") + "see <https://www.gnu.org/licenses/>."]
       for name, kind in {"AGPL-3.0": "Affero", "LGPL-3.0": "Lesser"}.items()},
    **{f"CC-{code.upper()}-4.0": [CREATIVE_COMMONS.format(title, code), CREATIVE_COMMONS_SHORT.format(title)] for code, title in {
        "by-nd": "NoDerivatives", "by-nc-sa": "NonCommercial-ShareAlike", "by-nc-nd": "NonCommercial-NoDerivatives"}.items()},
}


def full_texts() -> dict[str, str]:
    """The whole text of each licence, from the package's folder ``license_texts``."""
    folder = files("tillroll.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir()}


def normal_words(text: str) -> list[str]:
    """Letters and digits in lower case, with one spelling of licence; as many words as ``WORD`` finds."""
    return " ".join(WORD.findall(text)).lower().replace("licence", "license").split()


def all_templates() -> dict[str, list[str]]:
    """One-line notices, file headers and full texts by licence."""
    texts = full_texts()
    return {name: TEMPLATES.get(name, []) + HEADERS.get(name, []) + ([texts[name]] if name in texts else [])
            for name in TEMPLATES | texts}


class Templates:
    """The word bigrams of templates, to find all passages that are similar enough to one.

    If a passage of n bigrams and a template of m share s, their Dice coefficient is 2 s / (n + m).
    As s is at most n, a similar passage holds a certain part of the template's bigrams (``needed``)
    and is not longer than ``longest``.
    """

    def __init__(self, templates: dict[str, list[str]], least: float):
        self.least = least
        self.known = [(name, len(words) - 1, Counter(pairwise(words)))
                      for name, texts in sorted(templates.items()) for words in map(normal_words, texts)]
        self.telling = [[words.count(w) for w in WATCHED] for _, texts in sorted(templates.items())
                        for words in map(normal_words, texts)]
        self.last = [words[-1] for _, texts in sorted(templates.items()) for words in map(normal_words, texts)]
        self.words = {w: i for i, w in enumerate(sorted({w for *_, pairs in self.known for p in pairs for w in p}))}
        coded = [{self.words[a] * len(self.words) + self.words[b]: n for (a, b), n in pairs.items()}
                 for *_, pairs in self.known]
        self.codes = np.array(sorted(set().union(*coded)), dtype=np.int64)
        self.counts = np.array([[pairs.get(c, 0) for pairs in coded] for c in self.codes.tolist()], dtype=np.int32)
        sizes = np.array([size for _, size, _ in self.known])
        self.needed = np.ceil(sizes * least / (2 - least) - 1e-9)
        self.longest = np.floor(sizes * (2 - least) / least + 1e-9).astype(int)

    def bigrams(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where templates' bigrams stand in a text, and which they are."""
        if len(words) < 2 or not len(self.codes):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        ids = np.array([self.words.get(w, -1) for w in words], dtype=np.int64)
        places = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        codes = ids[places] * len(self.words) + ids[places + 1]
        which = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[which] == codes
        return places[known], which[known]

    def passages(self, words: list[str]) -> list[tuple[int, float, int, int, str]]:
        """Passages that do not overlap: (bigrams shared, coefficient, first word, end, name).

        Of overlapping ones, that with the most shared bigrams stays, then the most similar one.
        """
        places, which = self.bigrams(words)
        if not len(places):
            return []
        searches, heap, kept = [], [], []
        telling = [[i for i, word in enumerate(words) if word == w] for w in WATCHED]
        for t in np.flatnonzero(self.counts[np.unique(which)].sum(axis=0) >= self.needed):
            search = Search(self, t, places, which, words, telling)
            heap += [(*found, len(searches), i) for i in search.starts() if (found := search.best(i, len(words)))]
            searches.append(search)
        heapify(heap)
        while heap:
            shared, score, first, end, name, search, i = heappop(heap)
            after = bisect_left(kept, (first,))
            if after and kept[after - 1][1] > first or after < len(kept) and kept[after][0] == first:
                continue
            if after < len(kept) and kept[after][0] < end:
                if found := searches[search].best(i, kept[after][0]):
                    heappush(heap, (*found, search, i))
                continue
            kept.insert(after, (first, end, -shared, -score, name))
        return [(shared, score, first, end, name) for first, end, shared, score, name in kept]


class Search:
    """The passages of one text that are similar to one template; they start and end with its bigrams."""

    def __init__(self, templates: Templates, t: int, places: np.ndarray, which: np.ndarray, words: list[str],
                 telling: list[list[int]]):
        self.text, self.last = words, templates.last[t]
        self.telling = list(zip(telling, templates.telling[t]))
        own = templates.counts[which, t] > 0
        self.places, which = places[own], which[own]
        self.name, self.size, _ = templates.known[t]
        self.least, self.needed = templates.least, templates.needed[t]
        self.ends = np.searchsorted(self.places, self.places + templates.longest[t])
        # A bigram counts as often as the template has it: not if so many more stand between it and the start.
        self.full, seen = np.full(len(which), -1), defaultdict(list)
        for i, (code, most) in enumerate(zip(which.tolist(), templates.counts[which, t].tolist())):
            if len(seen[code]) >= most:
                self.full[i] = seen[code][-most]
            seen[code].append(i)

    def starts(self) -> list[int]:
        return np.flatnonzero(self.ends - np.arange(len(self.ends)) >= self.needed).tolist()

    def same_kind(self, first: int, end: int) -> bool:
        """Whether a passage has the telling words of the template, give or take a fifth, its title and no more "not".

        If it breaks off before the template's last word, a telling word right after it counts too.
        """
        after = self.text[end - 1] != self.last
        inside = lambda at, telling: bisect_left(at, end + (telling and after)) - bisect_left(at, first)
        more = {w: (inside(at, w in TELLING) - own, own) for w, (at, own) in zip(WATCHED, self.telling)}
        return (more["not"][0] <= more["not"][1] / 5 and all(abs(more[w][0]) <= more[w][1] / 5 for w in TELLING)
                and (self.size > ONE_LINE or all(more[w][0] >= 0 for w in TITLES)))

    def best(self, i: int, limit: int) -> tuple[int, float, int, int, str] | None:
        """The most similar passage from bigram ``i`` that ends by word ``limit``, with negative figures for sorting."""
        places = self.places[i:self.ends[i]]
        places = places[:np.searchsorted(places, limit - 1)]
        if len(places) < self.needed:
            return None
        shared = np.cumsum(self.full[i:i + len(places)] < i)
        scores = 2 * shared / (places - places[0] + 1 + self.size)
        k = int(scores.argmax())
        if scores[k] < self.least or not self.same_kind(int(places[0]), int(places[k]) + 2):
            return None
        return -int(shared[k]), -float(scores[k]), int(places[0]), int(places[k]) + 2, self.name


def denied(text: str, spans: list[tuple[int, int]], first: int) -> bool:
    """Whether "not" or the like is one of the three words before a notice, in the same sentence."""
    for start, end in spans[max(first - 3, 0):first]:
        if text[start:end].lower() in DENIALS and not set(".!?;:") & set(text[end:spans[first][0]]):
            return True
    return False


def find_notices(text: str | None, templates: Templates) -> list[dict]:
    """The notices in a text, wherever they start and end, in order, but for those that a word before them denies."""
    found = templates.passages(normal_words(text)) if text else []
    if not found:
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    return [{"license": name, "similarity": score, "start": spans[first][0], "end": spans[end - 1][1],
             "notice": text[spans[first][0]:spans[end - 1][1]]} for _, score, first, end, name in found
            if not denied(text, spans, first)]


def scan_licenses(docs: DataFrame, least: float = 0.8, templates: dict[str, list[str]] | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per licence notice: doc_id, license, similarity, start, end and notice.

    A notice is a passage whose word bigrams have a Dice coefficient of ``least`` or more with a
    template. It may stand inside a line or run over several. ``start`` and ``end`` are character positions from 0, and
    ``notice`` is the text between them. Texts without a notice, null and empty ones give no row;
    repeated rows each give theirs. Without ``templates``, notices are compared with the one-line
    notices, file headers and full texts of the licences that this module knows.
    """
    ship_package(docs.sparkSession)
    known = Templates(all_templates() if templates is None else templates, least)

    @F.pandas_udf("array<struct<license: string, similarity: double, start: int, end: int, notice: string>>")
    def notices(texts: pd.Series) -> pd.Series:
        return pd.Series([find_notices(t, known) for t in texts])

    return (docs.select(F.col(id_column).alias("doc_id"), F.explode(notices(text_column)).alias("found"))
            .select("doc_id", "found.*"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all ``documents``."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
