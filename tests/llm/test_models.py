"""The random field against an enumeration of all label sequences, and the URL
vocabulary against plain string search."""

import itertools
import random

import numpy as np

from flowtally.llm import urls
from flowtally.llm.crf import Crf


def test_random_field_equals_enumeration():
    draw = np.random.default_rng(5)
    for labels in (1, 2, 3):
        field = Crf(labels, 4)
        field.moves = draw.normal(0, 2, (labels, labels)).astype(np.float32)
        lengths = np.array([4, 1, 0, 5, 2])
        scores = draw.normal(0, 2, (lengths.sum(), labels)).astype(np.float32)
        marginals, best = field.marginals(scores, lengths), field.best(scores, lengths)
        for end, n in zip(np.cumsum(lengths), lengths):
            own = scores[end - n : end].astype(float)
            ways = list(itertools.product(range(labels), repeat=int(n)))
            values = np.array([
                sum(own[i, k] for i, k in enumerate(way)) + sum(field.moves[a, b] for a, b in zip(way, way[1:]))
                for way in ways
            ])
            chances = np.exp(values - values.max())
            chances /= chances.sum()
            want = np.zeros((n, labels))
            for way, chance in zip(ways, chances):
                want[np.arange(n), list(way)] += chance
            assert np.allclose(marginals[end - n : end], want, atol=1e-4)
            assert tuple(best[end - n : end]) == ways[values.argmax()]


def test_vocabulary_equals_string_search(spark):
    strict, soft = ("bad", "bad-site", "x1"), ("site", "free", "ee", "fré")
    draw = random.Random(3)
    pieces = [*strict, *soft, "BAD", "Free", "-", "/", ".", "a", "7", "é", "%20", "_"]
    addresses = ["https://" + "".join(draw.choices(pieces, k=draw.randrange(9))) for _ in range(600)] + [None, ""]

    def count(address, terms):
        text = (address or "").lower()
        found = 0
        for term in terms:
            spots = [i for i in range(len(text)) if text.startswith(term, i)]
            sides = [(text[i - 1 : i] if i else "", text[i + len(term) : i + len(term) + 1]) for i in spots]
            found += any(not before.isalnum() and not after.isalnum() for before, after in sides)
        return found

    df = spark.createDataFrame([(a,) for a in addresses], "url string")
    got = df.select("url", urls.vocabulary_hits(df.url, strict, soft).alias("hits")).collect()
    assert len(got) == len(addresses)
    for row in got:
        assert (row.hits.strict, row.hits.soft) == (count(row.url, strict), count(row.url, soft)), row.url
