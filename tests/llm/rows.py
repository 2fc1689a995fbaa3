"""Small invented documents and vectors for the corpus tests."""

import random

SCHEMA = "doc_id long, text string, source string, shard int, row_key string, statistics string, place int"


def documents(n=60, seed=1):
    """Made-up texts with copies, a hot text, null, empty, blank and very long ones, and repeated rows.

    The last columns have names that the operators use themselves.
    """
    rng = random.Random(seed)
    words = ["rain", "Falls", "on", "the", "Old", "roof.", "naïve", "42", "and", "so", "stays", "été", "wet!"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]
    texts[1::3] = ["the same old text, again and again"] * len(texts[1::3])
    texts += [None, None, "", "  \n\t ", "word", "a b", "x" * 5000, "long text " * 20000, "line\nline\r\nline\u2003end"]
    rows = [(i, t, rng.choice(["a", "b", "B", "é", None]), 9, "k", "s", 7) for i, t in enumerate(texts)]
    rows.append((None, "a row without an id", "a", 9, "k", "s", 7))
    return rows + rows[:2]
