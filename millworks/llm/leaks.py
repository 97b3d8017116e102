"""Find benchmark items that leaked into documents, edits included.

By the q-gram lemma, an item of m bytes with at most k edits keeps at least m - q + 1 - k q of its q-grams,
all on diagonals (place in the text minus place in the item) at most k apart. So shared q-grams are counted in
overlapping diagonal bands, and only bands that reach the count are aligned.
"""
from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Q, TABLE_BITS = 8, 22
MIX = np.uint64(0x9E3779B97F4A7C15)
FOLD = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def fold(text: str) -> bytes:
    """Text as bytes without difference of case, in any script, and with white space as blanks."""
    return text.casefold().encode().translate(FOLD)


def folded_ends(text: str) -> np.ndarray | None:
    """Where each letter of ``text`` ends once folded, and where in its own bytes; None if all places are equal."""
    if text.isascii():
        return None
    size = {c: (len(fold(c)), len(c.encode())) for c in set(text)}
    if all(folded == own for folded, own in size.values()):
        return None
    return np.cumsum([size[c] for c in text], axis=0)


def unfolded(ends: np.ndarray | None, place: int) -> int:
    """The place in the bytes of a text that ``place`` in its folded bytes stands for."""
    if ends is None or place <= 0:
        return place
    return int(ends[min(np.searchsorted(ends[:, 0], place), len(ends) - 1), 1])


def q_grams(data: bytes) -> np.ndarray:
    """Each run of eight bytes as one integer."""
    grams = np.empty(max(len(data) - Q + 1, 0), np.uint64)
    for i in range(min(Q, len(grams))):
        grams[i::Q] = np.frombuffer(data, "<u8", count=len(grams[i::Q]), offset=i)
    return grams


class Items:
    """Benchmark items with a table of their q-grams. ``edits`` is the share of an item that may differ."""

    def __init__(self, ids: list[int], texts: list[str], edits: float):
        self.ids, self.texts = np.array(ids, np.int64), [fold(t) for t in texts]
        self.length = np.array([len(t) for t in self.texts], np.int64)
        self.budget = (self.length * edits).astype(np.int64)
        self.least = self.length - Q + 1 - self.budget * Q
        grams = [q_grams(t) for t in self.texts]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        self.grams, inverse, self.count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        order = np.argsort(inverse, kind="stable")
        self.item, self.place = item[order], place[order]
        self.start = np.cumsum(self.count) - self.count
        self.met = np.zeros(1 << TABLE_BITS, bool)
        self.met[self.grams * MIX >> np.uint64(64 - TABLE_BITS)] = True

    def candidates(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Items and first diagonals of the bands that share enough q-grams with ``data``."""
        grams = q_grams(data)
        at = np.flatnonzero(self.met[grams * MIX >> np.uint64(64 - TABLE_BITS)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        n = self.count[found]
        entry = np.arange(n.sum()) + np.repeat(self.start[found] - (np.cumsum(n) - n), n)
        item = self.item[entry]
        width = self.budget[item] + 1
        half = (np.repeat(at, n) - self.place[entry] + (1 << 40)) // width
        key, count = np.unique(item << 42 | half, return_counts=True)
        together = count + np.append(np.where(np.diff(key) == 1, count[1:], 0), 0)[:len(key)]
        item, half = key >> 42, key & (1 << 42) - 1
        enough = np.flatnonzero(together >= self.least[item])
        return item[enough], half[enough] * (self.budget[item[enough]] + 1) - (1 << 40)

    def align(self, data: bytes, item: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn each item into a part of ``data`` within its band, and where that part ends."""
        budget = self.budget[item]
        width = int(4 * budget.max() + 3)
        size = int(self.length[item].max())
        pattern = np.zeros((len(item), size), np.uint8)
        for row, i in enumerate(item):
            pattern[row, :self.length[i]] = np.frombuffer(self.texts[i], np.uint8)
        first = diagonal - budget
        at = first[:, None] + np.arange(size + width)
        text = np.where((at >= 0) & (at < len(data)), np.frombuffer(data, np.uint8)[np.clip(at, 0, len(data) - 1)], 0)
        column = np.arange(width)
        cost = np.zeros((len(item), width), np.int64)
        best, end = np.full(len(item), 1 << 30), np.zeros(len(item), np.int64)
        for i in range(size):
            step = cost + (text[:, i:i + width] != pattern[:, i, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - column, axis=1) + column
            done = np.flatnonzero(self.length[item] == i + 1)
            if len(done):
                last = cost[done].argmin(axis=1)
                best[done], end[done] = cost[done, last], first[done] + i + 1 + last
        return best, end

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, item id, distance in edits of the part found, and its start and end in the text's bytes."""
        folded = [fold(t) for t in texts]
        # more zero bytes than any item may have edits keep a match from crossing from one text into the next
        gap = bytes(Q + int(self.budget.max(initial=0)))
        data, starts = gap.join(folded), np.cumsum([0] + [len(t) + len(gap) for t in folded[:-1]])
        if len(data) < Q:
            return
        item, diagonal = self.candidates(data)
        ends = {}
        for at in range(0, len(item), 512):
            i, d = item[at:at + 512], diagonal[at:at + 512]
            edits, end = self.align(data, i, d)
            for j in np.flatnonzero(edits <= self.budget[i]):
                text = int(np.searchsorted(starts, end[j] - 1, "right")) - 1
                if text not in ends:
                    ends[text] = folded_ends(texts[text])
                last = int(end[j] - starts[text])
                first = max(last - int(self.length[i[j]]), 0)
                yield text, int(self.ids[i[j]]), int(edits[j]), unfolded(ends[text], first), unfolded(ends[text], last)


class ShortItems:
    """Items too short for a count of q-grams, found word for word."""

    def __init__(self, ids: list[int], texts: list[str]):
        same, self.items = defaultdict(list), Automaton()
        for i, text in zip(ids, texts, strict=True):
            same[fold(text).decode().strip()].append(i)
        for text in filter(None, same):
            self.items.add_word(text, (text, same[text]))
        self.items.make_automaton()

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """As :meth:`Items.find`, for items that stand between word boundaries."""
        for number, text in enumerate(texts if len(self.items) else []):
            folded, ends = fold(text).decode(), None
            for last, (item, ids) in self.items.iter(folded):
                first = last + 1 - len(item)
                if not (folded[first - 1:first].isalnum() and item[0].isalnum() or folded[last + 1:last + 2].isalnum() and item[-1].isalnum()):
                    ends = ends or [folded_ends(text)]
                    start = len(folded[:first].encode())
                    places = [unfolded(ends[0], p) for p in (start, start + len(item.encode()))]
                    yield from ((number, i, 0, *places) for i in ids)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = 0.08, least_bytes: int = 32, items_per_pass: int = 5000) -> DataFrame:
    """One row for each document and benchmark item that it holds: ``doc_id``, ``item_id``, ``edits`` of the
    closest part, ``start`` (to within the edits) and ``end`` of that part in UTF-8 bytes, and ``short``.

    ``edits`` is the share of an item's bytes that may be changed, added or missing; case, in any script, and
    kind of white space don't count. Items shorter than ``least_bytes`` are found word for word only and marked as
    ``short``, as normal prose may hold them by chance. Null texts and blank items match nothing. The benchmark is sent
    to the tasks in passes of ``items_per_pass`` items. Rows that share an id, or have none, count as one document;
    other columns are not read.
    """
    spark = docs.sparkSession
    items = (benchmark.select("item_id", F.col("text").cast("string").alias("text"))
             .where("item_id is not null and text is not null"))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    passes = -(-items.count() // items_per_pass)
    schema = "doc_id long, item_id long, edits int, start int, end int, short boolean"
    result = spark.createDataFrame([], schema)
    for n in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).toPandas()
        if block.empty:
            continue
        known = spark.sparkContext.broadcast((block["item_id"].tolist(), block["text"].tolist()))

        def search(batches: Iterator[pd.DataFrame], known=known) -> Iterator[pd.DataFrame]:
            items = pd.DataFrame(zip(*known.value), columns=["id", "text"])
            short = items["text"].map(lambda t: len(t.encode()) < least_bytes).astype(bool)
            tables = [(kind(*(rows[c].tolist() for c in items), *more), kind is ShortItems)
                      for kind, rows, more in ((Items, items[~short], [edits]), (ShortItems, items[short], [])) if len(rows)]
            for batch in batches:
                ends = batch["text"].str.len().cumsum() // 2_000_000
                for _, part in batch.groupby(ends.to_numpy()):
                    ids = part["doc_id"].tolist()
                    texts = part["text"].tolist()
                    found = [(ids[t], *rest, short) for table, short in tables for t, *rest in table.find(texts)]
                    yield pd.DataFrame(found, columns=["doc_id", "item_id", "edits", "start", "end", "short"])

        result = result.union(rows.mapInPandas(search, schema))
    best = F.min(F.struct("edits", "start", "end", "short")).alias("best")
    return result.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents, so that no model is tested on what it was trained on."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
