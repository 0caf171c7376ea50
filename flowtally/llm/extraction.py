"""Main text of web pages.

A page's leaf blocks form a chain. A conditional random field, trained on
labelled pages, labels each as main text or not from its surrounding tags, their
class names, and the form of its text; the most probable labels of the whole
chain (Viterbi) decide. The main blocks are kept in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtally.llm.crf import Crf, Features
from flowtally.llm.pages import Block, example_pages, leaf_blocks

#: Example pages that the model learns from.
EXAMPLES = 1500

_BITS = 14

#: Pages that are labelled together.
_TOGETHER = 128


def _clues(block: Block) -> list[str]:
    """What the model knows of a block."""
    element, text = block.element, block.text
    size, share = len(text).bit_length(), round(4 * block.linked / len(text))
    out = ["any", f"size {size}", f"links {share}", f"end {text[-1] in '.!?…。'}", f"mark {'©' in text}"]
    out.append(f"tag {element.name if element else ''}")
    for name, words in element.around if element else ():
        out.append(f"in {name}")
        out += [f"class {w}" for w in words.split()]
    # The innermost tag that has a name of its own, or a meaning, counts most.
    if element and element.named:
        out += [f"inner {w}" for w in element.named.words.split() or [element.named.name]]
    return out


def _features(pages: list[list[Block]], known: dict[str, int]) -> Features:
    ids, owners, item = [], [], 0
    for blocks in pages:
        for block in blocks:
            for clue in _clues(block):
                if clue not in known:
                    known[clue] = crc32(clue.encode()) >> (32 - _BITS)
                ids.append(known[clue])
                owners.append(item)
            item += 1
    return [(np.array(ids, np.int64), np.array(owners, np.int64))]


def learn_layout(examples: list[tuple[list[Block], list[int]]] | None = None) -> Crf:
    """A model from pages' blocks and their labels (1: main text)."""
    examples = example_pages(EXAMPLES) if examples is None else examples
    batches = []
    for k in range(0, len(examples), 50):
        pages = [blocks for blocks, _ in examples[k : k + 50]]
        truth = np.concatenate([labels for _, labels in examples[k : k + 50]]).astype(np.int64)
        batches.append((_features(pages, {}), truth, np.array([len(p) for p in pages])))
    return Crf(2, 1 << _BITS).fit(batches, rounds=8)


def main_text(html: str | Column, model: Crf) -> Column:
    """The main text of a page: its blocks, joined by an empty line. A null or empty
    page, or one without main text, gives the empty text."""

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        for column in batches:
            out: list[str] = []
            for k in range(0, len(column), _TOGETHER):
                pages = [leaf_blocks(x.as_py()) for x in column[k : k + _TOGETHER]]
                lengths = np.array([len(p) for p in pages])
                labels = model.best(model.scores(_features(pages, known), lengths.sum()), lengths)
                for blocks, own in zip(pages, np.split(labels, np.cumsum(lengths)[:-1])):
                    out.append("\n\n".join(b.text for b, main in zip(blocks, own) if main))
                if len(known) > 100_000:
                    known.clear()
            yield pa.array(out, pa.string())

    return extracted(F.col(html) if isinstance(html, str) else html)
