"""Operators across documents, vectors, pages and conversations, against brute
force on small rows."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowtally.llm import chat, extraction, neighbours, pages, passages, simhash
from flowtally.llm.components import connected_components


def words(dice, n):
    return " ".join("".join(dice.choices("abcdefgh", k=dice.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def documents():
    """Made-up texts: copies, near copies, shared passages, short and null ones."""
    dice = random.Random(5)
    shared, base = words(dice, 30), words(dice, 300)
    texts = [None, "", " \n ", "one", "One ", base, base, base.replace(" a", " b", 1), base + " end"]
    texts += [words(dice, dice.randint(1, 80)) for _ in range(20)]
    texts += [f"{words(dice, 9)} {shared} {words(dice, 9)}" for _ in range(5)]
    texts += ["é" * 60, "é" * 61, "ab" * 100, "ab" * 40, shared[:49], shared[:50], words(dice, 20_000)]
    return list(enumerate(texts)) + [(5, base), (None, base)]


def table(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")


@pytest.mark.parametrize("task_runs", [0, 20, passages.TASK_RUNS])
def test_repeats_match_brute_force(spark, documents, task_runs):
    # A phrase shorter than a repeated string, before different and equal texts.
    dice, first = random.Random(8), {}
    documents = documents + [(100 + n, f"Posted by the editors on {n % 90} {words(dice, 20)}") for n in range(200)]
    documents += [(400 + n, f"{n} Posted by the editors on {n % 9} of the month, in the morning {n}") for n in range(99)]
    for doc, text in documents:
        data = (text or "").encode()
        for i in range(len(data) - 49) if doc is not None else ():
            string = data[i : i + 50]
            first[string] = min(doc, first.get(string, doc))
    want = []
    for doc, text in documents:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 49) if doc is not None else ():
            if first[data[i : i + 50]] < doc:
                gone[i : i + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((doc, len(data), len(data) - len(kept), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    found = passages.remove_repeats(table(spark, documents), task_runs=task_runs)
    got = [(r.doc_id, r.bytes, r.removed, r.spans, bytes(r.kept)) for r in found.collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=order) == sorted(want, key=order)


def test_repeats_of_an_empty_table(spark, documents):
    assert passages.remove_repeats(table(spark, documents).where("false")).count() == 0


def fingerprint(text):
    parts = (text or "").encode().lower().split()
    size = min(4, len(parts))
    hashes = [xxh64_intdigest(b" ".join(parts[i : i + size]), 42) for i in range(len(parts) - size + 1)] if parts else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tree_size", [2, 4096])
def test_links_connect_what_brute_force_connects(spark, tree_size):
    dice = random.Random(1)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = dice.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << b for b in dice.sample(range(64), dice.randint(1, 6)))
            values.add(value)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    df = spark.createDataFrame([(signed(v),) for v in values], "f long")
    links = simhash.fingerprint_links(df, "f", tree_size=tree_size)
    roots = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    group = {signed(v): signed(v) for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                x, y = signed(a), signed(b)
                if (a ^ b).bit_count() <= 4 and group[x] > group[y]:
                    group[x], changed = group[y], True
    assert all(roots.get(v, v) == g for v, g in group.items())


def test_near_duplicates(spark, documents):
    rows = simhash.near_duplicates(table(spark, documents)).collect()
    assert len(rows) == len(documents)
    prints = sorted(f"{r.fingerprint & 0xFFFFFFFFFFFFFFFF:016x}" for r in rows)
    assert prints == sorted(f"{fingerprint(t):016x}" for _, t in documents)
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups[1] == groups[2] == 0 and groups[4] == 3 and groups[6] == groups[None] == 5
    kept = simhash.one_of_each_group(table(spark, documents))
    assert kept.columns == ["doc_id", "text", "key"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_one_document_of_each_group_stays_whatever_its_id(spark, documents):
    base, other, third = documents[5][1], documents[10][1] + " x y z", documents[12][1] + " p q r"
    rows = [(1, base), (2, base), (2, other), (2, other), (None, base), (None, third), (None, third)]
    kept = simhash.one_of_each_group(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, base), (2, other), (0, third)])
    assert simhash.one_of_each_group(table(spark, rows).where("false")).count() == 0


def test_neighbours_against_brute_force(spark):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(12, 16))
    vectors = (centres[random_.integers(12, size=900)] + 0.3 * random_.normal(size=(900, 16))).astype(np.float32)
    vectors[100:400] = vectors[100]  # one vector with very many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [1.0]), (None, [1.0] * 16), (1080, [None] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).toPandas()
    assert len(found) == 45 * 20 and set(found["rank"]) == set(range(1, 21))
    exact, hits = vectors.astype(float), 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        assert np.allclose(own["score"], scores[own["vec_id"]])
        assert list(zip(-own["score"], own["vec_id"])) == sorted(zip(-own["score"], own["vec_id"]))
        hits += (own["score"] >= np.sort(scores)[-20] - 1e-9).sum()
    assert hits >= 0.9 * len(found)
    few = neighbours.nearest_neighbours(df.where("vec_id < 3"), F.lit(True))
    assert few.count() == 6
    assert neighbours.nearest_neighbours(df.where("false"), F.lit(True)).count() == 0


PAGE = """<!doctype html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>
 line.<br>Next.<p>Second.</p></article>
<div class="comments"><p>Nice text!</p></div><footer>&copy; me</footer></body></html>"""


def test_main_text(spark):
    model = extraction.learn_layout()
    df = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, PAGE.partition("</article>")[0] + "</arti")], "id long, html string")
    out = {r.id: r.t for r in df.select("id", extraction.main_text("html", model).alias("t")).collect()}
    assert out[1] == out[5] == "A & B\n\nFirst bold line. Next.\n\nSecond."
    assert out[2] == out[3] == out[4] == ""


@pytest.mark.parametrize(
    "html, texts",
    [
        ('<p class="x"">One.</p><p>Text "two".</p><p id="y">Three</p>', ["One.", 'Text "two".', "Three"]),
        ("<p title=it's>One</p><p>It's two</p>", ["One", "It's two"]),
        ("""<p a="x>y" b = '>' c=/d/>One</p>""", ["One"]),
        ('<p a=/b?c="d>One</p><p>"Two"</p>', ["One", '"Two"']),
    ],
)
def test_quotes_in_tags(html, texts):
    assert [b.text for b in pages.leaf_blocks(html)] == texts


def test_layout_model_on_unseen_pages():
    model = extraction.learn_layout()
    examples = pages.example_pages(200, seed=77)
    right = total = 0
    for blocks, labels in examples:
        scores = model.scores(extraction._features([blocks], {}), len(blocks))
        right += (model.best(scores, np.array([len(blocks)])) == labels).sum()
        total += len(labels)
    assert right / total > 0.98


# Made-up chat turns; some texts look like marks.
TURNS = [
    (1, 1, "assistant", r"\b </turn> \l<turn user>"),
    (1, 0, "user", "\\### <x>\n"),
    (2, 0, "assistant", None),
    (3, 0, "system", "s"), (3, 1, "user", "u"), (3, 2, "assistant", "a"), (3, 3, "user", "b"), (3, 4, "assistant", "c"),
    (None, None, None, "t"),
]


def test_conversations_round_trip(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(df)
    text = chat.formatted("segments")
    rows = done.select("conv_id", "valid", chat.parse_turns(text).alias("turns"), chat.loss_text("segments").alias("loss"))
    for r in rows.collect():
        own = sorted((t for t in TURNS if t[0] == r.conv_id), key=lambda t: t[1] or 0)
        assert [tuple(t) for t in r.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert r.loss == "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert r.valid == (r.conv_id in (1, 3))
    assert chat.format_conversations(df.where("false")).count() == 0
    assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()


def test_pages_laid_out_as_tables_keep_their_article(spark):
    # A made-up article.
    text = "The river rose again last night, and two roads were closed until noon. Nobody was hurt."
    menu = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul>"
    inner = [f"<h1>Flood in the valley</h1><p>{text}</p><p>{text}</p>", f"<article><h1>Flood in the valley</h1><p>{text}</p><p>{text}</p></article>"]
    rows = [(f"<table><tr><td>{menu}</td><td>{x}</td></tr></table>",) for x in inner]
    found = spark.createDataFrame(rows, "html string").select(extraction.main_text("html", extraction.learn_layout()).alias("t"))
    assert [r.t for r in found.collect()] == [f"Flood in the valley\n\n{text}\n\n{text}"] * 2


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<a " * 300_000, 1),
        ("<div>x" * 50_000, 50_000),
        ("<div>" * 50_000 + "</p>" * 50_000 + "x", 1),
        ("a<!-- <b> c", 1),
    ],
)
def test_broken_pages_take_time_in_proportion(html, texts):
    start = time.monotonic()
    assert len(pages.leaf_blocks(html)) == texts
    assert time.monotonic() - start < 20
