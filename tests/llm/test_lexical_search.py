import math
import re
from collections import Counter

import numpy as np

from anemo.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, rank int", "item_id long, text string, score string"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, top):
    words = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(words), sum(c.total() for _, c in words)
    df = Counter(t for _, c in words for t in c)
    found = []
    for item_id, text in dict.fromkeys(items):
        scores = []
        for doc_id, c in words:
            m = 100 - 25 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            scores.append((-score, doc_id))
        found += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1)]
    return sorted(found)


def run(spark, docs, items, **options):
    tables = [spark.createDataFrame([(*r, None) for r in rows], schema) for rows, schema in ((docs, DOCS), (items, ITEMS))]
    return sorted(map(tuple, search(tables[0].repartition(3), tables[1], **options).select("item_id", "rank", "doc_id", "score").collect()))


def test_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "naïve"])
    text = lambda n: " ".join(rng.choice(words, n, p=(p := 1 / np.arange(1, len(words) + 1)) / p.sum()))
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(400)]
    # Repeats, ties, one very long text and texts without terms.
    docs += docs[:30] + [(1000 + i, docs[0][1]) for i in range(30)] + [(2000, text(30_000)), (2001, None), (2002, ""), (2003, "?! -\x00 _")]
    items = [(i, text(int(rng.integers(1, 40)))) for i in range(12)] + [(20, "w1 W1,w1 unseen"), (21, None), (22, "unseen"), (20, "w1 W1,w1 unseen")]
    items += [(30, " ".join(words[:150]))]  # more terms than one word of a mask has bits
    expected = brute_force(docs, items, 20)
    assert run(spark, docs, items) == expected
    assert run(spark, docs, items, block_terms=20) == expected


def test_empty_tables(spark):
    assert run(spark, [], [(1, "a")]) == [] and run(spark, [(1, "a")], []) == [] and run(spark, [(1, None)], [(1, "a")]) == []
