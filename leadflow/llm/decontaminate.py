"""Find benchmark passages in documents, allowing for small edits.

An item of n characters may differ from its copy by a fixed share of edits, say k.
Cut into k + 1 pieces, at least one piece must then stand in the copy unchanged.
One automaton finds all pieces of all items in a single pass over a text, and
Myers' bit-parallel edit distance decides at each place that a piece points to.
Texts and items are compared in lower case with white space runs as one space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.storage import stored

#: Items are searched in blocks of about so many characters, which bounds the automaton and what each task is sent.
BLOCK_CHARS = 10_000_000


@dataclass(frozen=True)
class EditBudget:
    """Edits allowed per 100 characters of an item. Items of fewer than min_chars must stand unchanged, between word borders."""

    percent: int = 8
    min_chars: int = 40

    def edits(self, item: str) -> int:
        return len(item) * self.percent // 100 if len(item) >= self.min_chars else 0


def normal_form(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance between the pattern and any stretch of the text, and where the first such stretch ends."""
    masks: dict[str, int] = defaultdict(int)
    for k, char in enumerate(pattern):
        masks[char] |= 1 << k
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rises, falls, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | falls
        horizontal = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | (full & ~(horizontal | rises)), rises & horizontal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
            if distance < best[0]:
                best = (distance, end)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = down | (full & ~(vertical | up)), up & vertical
    return best


class PassageFinder:
    """Searches texts for a block of items, given as (id, normal form)."""

    def __init__(self, items: list[tuple[int, str]], budget: EditBudget):
        self.items, self.budget = items, budget
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, item) in enumerate(items):
            parts = budget.edits(item) + 1
            cuts = [len(item) * k // parts for k in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[item[start:end]].append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Each item found in a text in normal form: id, edits, and the first and last character (end exclusive) of its best copy."""
        places: dict[int, list[int]] = defaultdict(list)
        for last, (length, uses) in self.automaton.iter(text):
            for number, start in uses:
                begin = last + 1 - length - start
                if len(self.items[number][1]) >= self.budget.min_chars or not (text[begin - 1:begin].isalnum() or text[last + 1:last + 2].isalnum()):
                    places[number].append(begin)
        for number, begins in places.items():
            name, item = self.items[number]
            edits = self.budget.edits(item)
            best, checked = (edits + 1, 0, 0), -1
            for begin in sorted(begins):
                low, high = max(begin - edits, 0), begin + len(item) + edits
                if begin <= checked:
                    continue
                distance, end = best_match(item, text[low:high + edits])
                checked = begin + edits  # copies that begin up to here end inside the stretch just searched
                if distance < best[0]:
                    stretch = text[max(low + end - len(item) - distance, 0):low + end]
                    _, back = best_match(item[::-1], stretch[::-1])
                    best = (distance, low + end - back, low + end)
            if best[0] <= edits:
                yield name, *best


def _blocks(items: DataFrame, budget: EditBudget) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        item = normal_form(row.text)
        if item:
            block.append((row.item_id, item))
            size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, items: DataFrame, budget: EditBudget = EditBudget(), text: str = "text",
                  key: str = "doc_id", item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, edits, start, end.

    start and end (exclusive) are code points of the document in normal form, at the copy with the
    fewest edits. Null or empty texts and items match nothing; repeated rows give repeated results.
    """
    found = None
    schema = "doc_id long, item_id long, edits long, start long, end long"
    rows = docs.select(F.col(key).cast("long"), F.col(text))
    for block in _blocks(items.select(F.col(item_key).cast("long").alias("item_id"), F.col(item_text).alias("text")), budget):

        def search(batches: Iterator[pa.RecordBatch], block: list = block) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(block, budget)
            for batch in batches:
                hits = [(doc.as_py(), *hit) for doc, content in zip(batch.column(0), batch.column(1))
                        for hit in finder.find(normal_form(content.as_py()))]
                yield pa.RecordBatch.from_arrays([pa.array([h[k] for h in hits], pa.int64()) for k in range(5)],
                                                 ["doc_id", "item_id", "edits", "start", "end"])

        part = rows.mapInArrow(search, schema)
        found = part if found is None else stored(found).unionByName(part)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found
