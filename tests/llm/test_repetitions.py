"""Periodic runs of words against a search of every lag."""

import random
import re

import pytest

from flowtally.llm.repetitions import find_repetitions


def search(text, rounds, least):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = {}
    for period in range(1, len(words) // rounds + 1):
        start = 0
        for k in range(len(words) - period + 1):
            if k == len(words) - period or words[k] != words[k + period]:
                if k - start + period >= max(least, rounds * period) and k > start:
                    found.setdefault((start, k - start + period), period)
                start = k + 1
    runs = sorted((s, p, n) for (s, n), p in found.items())
    gone = {k for s, p, n in runs for k in range(s + p, s + n)}
    kept = " ".join(w for k, w in enumerate(words) if k not in gone)
    return len(words), [(s, n, p) for s, p, n in runs], kept


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few different words, some of which go round in circles."""
    dice = random.Random(3)
    out = [None, "", " \n\t", "a", "a a a a a", "a " * 6, "é é " * 6, "a b " * 9 + "a b", "x " * 30_000]
    for _ in range(300):
        words = [dice.choice("abcdefg"[: dice.randint(1, 7)]) for _ in range(dice.randint(1, 150))]
        for _ in range(dice.randint(0, 3)):
            start, period = dice.randrange(len(words)), dice.randint(1, 12)
            for k in range(start, dice.randint(start, len(words))):
                words[k] = words[start + (k - start) % period]
        out.append(dice.choice([" ", "\r\n", " \t "]).join(words))
    # One circle of many words.
    return out + [" ".join(str(k % 3001) for k in range(20_000)), out[-1]]


@pytest.mark.parametrize(("rounds", "least"), [(4, 6), (5, 1)])
def test_runs_match_a_search_of_every_lag(spark, texts, rounds, least):
    rows = spark.createDataFrame(list(enumerate(texts)), "key int, text string")
    found = rows.select("key", find_repetitions("text", rounds, least).alias("found")).select("key", "found.*")
    for r in found.collect():
        if len(texts[r.key] or "") < 50_000:
            assert (r.words, [tuple(x) for x in r.runs], r.collapsed) == search(texts[r.key], rounds, least)
        else:
            period = 3001 if "3000" in texts[r.key] else 1
            assert [tuple(x) for x in r.runs] == [(0, r.words, period)]
            assert len(r.collapsed.split()) == period


def test_no_rows_give_no_rows(spark):
    rows = spark.createDataFrame([], "text string, runs int")
    assert rows.select("runs", find_repetitions("text")).collect() == []
