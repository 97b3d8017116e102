"""Remove passages that an earlier document holds, found in a sorted sample of the corpus's suffixes.

Of all suffixes only anchors are sorted: those that start with the smallest hashed 16 bytes of some window of
``length`` bytes. Two equal windows have the same anchors, so none is missed. The work goes in four steps:

1. Find the anchors whose 16 bytes occur in more than one document.
2. Group the documents into runs. Each run sorts the strings at its anchors and front-codes them.
3. Merge the runs; strings with the same first 16 bytes meet in one task. The sorted order and its common
   prefixes show which windows around an anchor also stand in an earlier document.
4. Each run learns this for its strings and cuts the windows out of its documents.

A string that is frequent in a run travels once, with its earliest document.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millworks.llm.leaks import q_grams
from millworks.llm.loser_tree import merge
from millworks.sources.table_io import scratch_location

GRAM = 16
MESSAGE = "part int, kind string, a binary, b binary"


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest value (by ``pick``) of each window of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def find_anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows of ``length`` bytes."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    grams = q_grams(data)
    mixed = grams[:-8] * np.uint64(0x9E3779B97F4A7C15) + grams[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    order, width = (mixed >> np.uint64(32)).astype(np.uint32), length - GRAM + 1
    least = sliding(order, width, np.minimum)
    # a place is an anchor if it holds the least value of a window over it: if the greatest of these is its own
    edge = np.zeros(width - 1, np.uint32)
    at = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == order)
    return at, mixed[at].astype(np.uint32)


class Run:
    """The distinct strings at the anchors of some documents, sorted, and where each stands.

    A string is up to ``length`` bytes from the anchor on, then those before it backwards, then both counts.
    """

    def __init__(self, docs: pd.DataFrame, places: pd.DataFrame, length: int):
        texts = [(t or "").encode() for t in docs["text"]]
        order = sorted(range(len(texts)), key=lambda i: (docs["doc_id"].iloc[i], texts[i]))
        self.texts, self.ids = [texts[i] for i in order], docs["doc_id"].to_numpy()[order].astype(np.int64)
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        gap = bytes(length)  # so that no string reaches into the next document
        self.data = np.frombuffer(gap + gap.join(self.texts) + gap, np.uint8)
        self.starts = length + np.cumsum(self.sizes + length) - self.sizes - length
        doc = np.concatenate([np.frombuffer(a, np.int64) for a in places["a"]] or [np.empty(0, np.int64)])
        at = np.concatenate([np.frombuffer(b, np.uint32) for b in places["b"]] or [np.empty(0, np.uint32)]).astype(np.int64)
        first = np.searchsorted(self.ids, doc)
        n = np.searchsorted(self.ids, doc, "right") - first  # rows with one id share their anchors
        row = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
        at = np.repeat(at, n)
        inside = at + GRAM <= self.sizes[row]
        row, at = row[inside], at[inside]
        order = np.lexsort((at, row))
        self.row, self.at, back = row[order], at[order], length - GRAM
        self.before, self.after = np.minimum(self.at, back), np.minimum(self.sizes[self.row] - self.at, length)
        strings = np.empty((len(self.at), length + back + 2), np.uint8)
        spot = self.starts[self.row] + self.at
        for i in range(length):
            strings[:, i] = self.data[spot + i]
        for i in range(back):
            strings[:, length + i] = self.data[spot - 1 - i]
        strings[:, -2], strings[:, -1] = self.before, self.after
        self.strings, self.number = np.unique(strings.view(f"S{strings.shape[1]}").ravel(), return_inverse=True)
        self.first = np.full(len(self.strings), np.iinfo(np.int64).max)
        np.minimum.at(self.first, self.number, self.ids[self.row])

    def covered(self, flags: np.ndarray, length: int) -> np.ndarray:
        """Which bytes of ``data`` go, where bit i of a string's flag is for the window that starts i before it."""
        change = np.zeros(len(self.data) + 1, np.int32)
        later = self.ids[self.row] > self.first[self.number]
        for i in range(length - GRAM + 1):
            whole = (i <= self.before) & (length - i <= self.after)
            start = (self.starts[self.row] + self.at - i)[whole & (later | (flags[self.number] >> i & 1 > 0))]
            np.add.at(change, start, 1)
            np.add.at(change, start + length, -1)
        return np.cumsum(change[:-1]) > 0


def front_code(strings: np.ndarray, length: int) -> bytes:
    """Sorted strings, compressed, as the length of the prefix shared with the one before and the rest of each."""
    table = strings.view(np.uint8).reshape(len(strings), -1)
    same = np.zeros(len(table), np.int64)
    same[1:] = np.append(table[1:, :length] != table[:-1, :length], np.ones((len(table) - 1, 1), bool), axis=1).argmax(axis=1)
    rest = table[np.arange(table.shape[1]) >= same[:, None]]
    return zstandard.compress(same.astype(np.uint8).tobytes() + rest.tobytes())


def decode(coded: bytes, n: int, size: int) -> Iterator[tuple[int, bytes]]:
    coded, at, last = zstandard.decompress(coded), n, b""
    for same in coded[:n]:
        last = last[:same] + coded[at:at + size - same]
        at += size - same
        yield same, last


def repeated_windows(same: np.ndarray, strings: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """For merged strings, with the prefix each shares with the one before: bit i is set if the window that
    starts i bytes before the anchor also stands in a document earlier than the string's own."""
    flags, left = np.zeros(len(strings), np.int64), np.zeros(len(strings), np.uint64)
    before, after = strings[:, -2], strings[:, -1]
    for i in range(length - GRAM + 1):
        if i:
            left = (left + strings[:, length + i - 1] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            left ^= left >> np.uint64(29)
        whole = np.flatnonzero((before >= i) & (after >= length - i))
        if not len(whole):
            continue
        group = np.cumsum(same < length - i)[whole]
        order = np.lexsort((left[whole], group))
        g, h, at = group[order], left[whole][order], whole[order]
        new = np.flatnonzero(np.r_[True, (g[1:] != g[:-1]) | (h[1:] != h[:-1])])
        earliest = np.repeat(np.minimum.reduceat(first[at], new), np.diff(np.append(new, len(at))))
        flags[at[first[at] > earliest]] |= 1 << i
    return flags


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` from a table at ``path``. The disk of the shuffles that made it is free for what comes next."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(setting, before)
    return df.sparkSession.read.parquet(path)


def remove_repeated_passages(docs: DataFrame, length: int = 50, bytes_per_run: int = 12_000_000) -> DataFrame:
    """Per document what is left without the bytes of each ``length``-byte string that also starts in a document
    of smaller ``doc_id``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (bytes).

    Texts are UTF-8 bytes, null ones empty, and are judged as given, not by what is left of others. Rows that
    share an id don't count as earlier for each other. A row without an id is neither earlier nor later than
    any and stays whole. Other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spark, schema = docs.sparkSession, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(total // bytes_per_run, int(spark.conf.get("spark.sql.shuffle.partitions"))) | 1  # odd: ids with a stride spread too
    known = rows.where("doc_id is not null")
    parted = known.withColumn("part", F.pmod("doc_id", F.lit(n)).cast("int"))

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, some in batch.groupby((batch["text"].str.len().cumsum() // 2_000_000).to_numpy()):
                texts, ids = [t.encode() for t in some["text"]], some["doc_id"].to_numpy()
                starts = np.cumsum([0] + [len(t) for t in texts])
                at, key = find_anchors(b"".join(texts), length)
                doc = np.searchsorted(starts, at, "right") - 1
                inside = at + GRAM <= starts[doc + 1]
                at, key, doc = at[inside], key[inside], doc[inside]
                order = np.argsort(key % n, kind="stable")
                ends = np.searchsorted((key % n)[order], np.arange(n + 1))
                parts = np.flatnonzero(np.diff(ends))
                picks = [order[ends[p]:ends[p + 1]] for p in parts]
                yield pd.DataFrame({"part": parts, "a": [key[p].tobytes() for p in picks], "b": [ids[doc[p]].tobytes() for p in picks],
                                    "c": [(at[p] - starts[doc[p]]).astype(np.uint32).tobytes() for p in picks]})

    def shared(found: pd.DataFrame) -> pd.DataFrame:
        key, doc, at = (np.frombuffer(b"".join(found[c]), t) for c, t in (("a", np.uint32), ("b", np.int64), ("c", np.uint32)))
        if not len(key):
            return pd.DataFrame(columns=["part", "kind", "a", "b"])
        order = np.argsort(key, kind="stable")
        new = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
        several = np.minimum.reduceat(doc[order], new) != np.maximum.reduceat(doc[order], new)
        pick = order[np.repeat(several, np.diff(np.append(new, len(key))))]
        pick = pick[np.lexsort((at[pick], doc[pick], doc[pick] % n))]
        ends = np.searchsorted(doc[pick] % n, np.arange(n + 1))
        return pd.DataFrame([(p, "place", doc[pick[a:b]].tobytes(), at[pick[a:b]].tobytes())
                             for p, (a, b) in enumerate(zip(ends, ends[1:])) if a < b], columns=["part", "kind", "a", "b"])

    def send(docs: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(docs) and len(places):
            run = Run(docs, places, length)
            table = run.strings.view(np.uint8).reshape(len(run.strings), -1)
            start = np.ascontiguousarray(table[:, :GRAM]).view(np.uint64)
            to = ((start[:, 0] * np.uint64(0x9E3779B97F4A7C15) ^ start[:, 1]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(33)) % np.uint64(n)
            for p in np.unique(to):
                pick = np.flatnonzero(to == p)
                out.append((int(p), int(docs["part"].iloc[0]), front_code(run.strings[pick], length), run.first[pick].tobytes(), pick.astype(np.uint32).tobytes()))
        return pd.DataFrame(out, columns=["part", "run", "strings", "first", "number"])

    def judge(runs: pd.DataFrame) -> pd.DataFrame:
        first = [np.frombuffer(x, np.int64) for x in runs["first"]]
        size = 2 * length - GRAM + 2
        merged = list(merge([decode(s, len(f), size) for s, f in zip(runs["strings"], first, strict=True)]))
        source = np.array([r for _, r, _ in merged])
        strings = np.frombuffer(b"".join(s for _, _, s in merged), np.uint8).reshape(-1, size)
        order = np.argsort(source, kind="stable")  # a run's strings leave the merge in their own order
        own = np.empty(len(source), np.int64)
        own[order] = np.concatenate(first)
        flags = repeated_windows(np.array([same for same, _, _ in merged]), strings, own, length)[order]
        out, at = [], 0
        for run, number in zip(runs["run"], runs["number"], strict=True):
            number = np.frombuffer(number, np.uint32)
            mine = flags[at:at + len(number)]
            at += len(number)
            out.append((run, "flags", number[mine > 0].tobytes(), mine[mine > 0].tobytes()))
        return pd.DataFrame(out, columns=["part", "kind", "a", "b"])

    def cut(docs: pd.DataFrame, messages: pd.DataFrame) -> pd.DataFrame:
        run = Run(docs, messages[messages["kind"] == "place"], length)
        flags = np.zeros(len(run.strings), np.int64)
        for m in messages[messages["kind"] == "flags"].itertuples():
            flags[np.frombuffer(m.a, np.uint32)] = np.frombuffer(m.b, np.int64)
        gone, out = run.covered(flags, length), []
        for doc_id, text, start in zip(run.ids.tolist(), run.texts, run.starts, strict=True):
            mine = gone[start:start + len(text)]
            kept = np.frombuffer(text, np.uint8)[~mine].tobytes() if mine.any() else text
            spans = int(np.count_nonzero(np.diff(mine.astype(np.int8), prepend=0) == 1))
            out.append((doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    folder = scratch_location(spark, "passages")
    places = written(known.mapInPandas(anchors, "part int, a binary, b binary, c binary").groupBy("part").applyInPandas(shared, MESSAGE), f"{folder}/places")
    by_part = parted.groupBy("part")
    flags = written(by_part.cogroup(places.groupBy("part")).applyInPandas(send, "part int, run int, strings binary, first binary, number binary")
                    .groupBy("part").applyInPandas(judge, MESSAGE), f"{folder}/flags")
    messages = places.union(flags)
    unknown = rows.where("doc_id is null").select("doc_id", F.octet_length("text").cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"),
                                                  F.sha2("text", 256), F.col("text").cast("binary"))
    return by_part.cogroup(messages.groupBy("part")).applyInPandas(cut, schema).union(unknown)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document still says once passages of 50 bytes and more that an earlier one holds are gone."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
