"""Token files: exact round trips, and ids that equal the tokenizer's own."""

import heapq
import os
import random

import numpy as np
import pytest

from flowtally.llm import token_files


@pytest.fixture(scope="module")
def tokenizer():
    return token_files.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def made_up():
    """Texts with all kinds of white space, marks and letters, some deliberately odd."""
    dice = random.Random(6)
    parts = ["word", "Wörter", "é", "中文", "、", "。", "'s", "'", "it's", "12", "½", "Ⅷ", "²", " ", "  ", "\n", "\r\n\n", "\t",
             " ", " ", "　", "\x85", "\x1c", "\x00", "!?", ".", "_", "-", "<|endoftext|>", "😀", "́", "İ"]
    out = [None, "", " ", " " * 5000, "a" * 5000, "x y " * 60_000, "\n" * 99 + "end"]
    return out + ["".join(dice.choices(parts, k=dice.randint(1, 60))) for _ in range(1500)]


def test_files_give_back_the_tokenizers_ids(spark, scratch, tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    texts = made_up()
    keys = list(range(len(texts)))
    random.Random(1).shuffle(keys)
    rows = spark.createDataFrame([(k, texts[k], 1) for k in keys], "doc_id long, text string, ids int").repartition(5)
    token_files.write_texts(rows, f"{scratch}/out", tokenizer, end=2)
    got = sorted(token_files.read_ids(spark, f"{scratch}/out").collect())
    start = 0
    for k, r in enumerate(got):
        want = whole.encode(texts[k] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(r.ids, "<u4").tolist() == want, texts[k]
        assert (r.doc_id, r.start, r.n_ids) == (k, start, len(want))
        start += len(want)
    assert len(got) == len(texts)
    # Files in name order hold the documents in ascending order.
    files = spark.read.parquet(f"{scratch}/out/documents").select("doc_id", "part", "before").collect()
    assert [r.doc_id for r in sorted(files, key=lambda r: (r.part, r.before))] == sorted(keys)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, []), (2, None)],
        [(7, [5] * 1000), (3, [5])],
        # Repeated and missing document ids, ids of more than two bytes.
        [(1, [1, 70_000]), (1, [2]), (None, [3, 3]), (1, [1, 70_000]), (0, list(range(3000)))],
    ],
)
def test_any_ids_come_back(spark, scratch, rows):
    data = [(d, None if ids is None else np.array(ids, "<u4").tobytes()) for d, ids in rows]
    token_files.write_ids(spark.createDataFrame(data, "doc_id long, ids binary"), f"{scratch}/out")
    got = token_files.read_ids(spark, f"{scratch}/out").orderBy("start").collect()
    order = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=order) == sorted(((d, i or b"") for d, i in data), key=order)
    sizes = [r.n_ids for r in got]
    assert [r.start for r in got] == [sum(sizes[:k]) for k in range(len(sizes))]


def test_code_lengths_are_the_best_ones():
    dice = random.Random(2)
    for n in (2, 3, 17, 400):
        counts = np.array([int(dice.expovariate(1) ** 3 * 50) + 1 for _ in range(n)])
        book = token_files.codebook(np.arange(n), counts, most=30)
        heap = sorted(counts.tolist())
        total = 0
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            total += both
            heapq.heappush(heap, both)
        assert int((book.bits * counts[book.ids]).sum()) == total
        # With a limit, codes stay complete and within it.
        short = token_files.codebook(np.arange(n), counts, most=1)
        assert short.longest <= (n - 1).bit_length() and sum(2.0 ** -short.bits) == 1
