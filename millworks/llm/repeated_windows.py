"""Remove runs of words that an earlier document holds, found through Rabin-Karp hashes of word windows.

Every window of ``width`` successive words is hashed. Spark deals the hashes to parts by a second hash and finds,
for each, the smallest document id; a window goes if a smaller id than its own has it. Documents next to each
other settle common windows among themselves first, so that a passage which very many documents share reaches
its part once for each block of documents, not once for each document.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millworks.llm.repeated_passages import written
from millworks.sources.table_io import scratch_location

#: Bases of the two hashes. With the part, which is chosen by the second, two different windows are told apart by
#: 64 bits and more, the more so the larger the corpus: even 100 TB hold less than one false match.
BASES = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
PAIRS = "part int, settled boolean, doc binary, hash binary"


def word_values(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, width: int, base: np.uint64) -> np.ndarray:
    """The polynomial in ``base``, modulo 2^64, of each window of ``width`` values."""
    n = max(len(values) - width + 1, 0)
    hashes = values[:n].copy()
    for i in range(1, width if n else 0):
        hashes *= base
        hashes += values[i:i + n]
    return hashes


def first_holders(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the distinct pairs of hash and id, sorted, and the smallest id with the hash of each."""
    order = np.lexsort((ids, hashes))
    h, d = hashes[order], ids[order]
    new = np.r_[True, h[1:] != h[:-1]][:len(h)]
    first = d[new][np.cumsum(new) - 1]
    distinct = new | np.r_[True, d[1:] != d[:-1]][:len(h)]
    return order[distinct], first[distinct]


def packed(to: np.ndarray, settled: bool, ids: np.ndarray, hashes: np.ndarray) -> Iterator[tuple]:
    """One row for each part in ``to``: the pairs of id and hash sent there, in order of the ids."""
    order = np.lexsort((ids, to))
    parts, starts = np.unique(to[order], return_index=True)
    for part, pick in zip(parts.tolist(), np.split(order, starts[1:]), strict=False):
        yield part, settled, ids[pick].tobytes(), hashes[pick].tobytes()


def unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(rows["doc"]), np.int64), np.frombuffer(b"".join(rows["hash"]), np.uint64)


def intervals(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Windows at sorted ``starts`` merged into maximal intervals, each from its first word to before its end."""
    if not len(starts):
        return []
    apart = np.flatnonzero(np.diff(starts) > width)
    return list(zip(starts[np.r_[0, apart + 1]].tolist(), (starts[np.r_[apart, -1]] + width).tolist(), strict=True))


def remove_repeated_windows(docs: DataFrame, width: int = 13, bytes_per_part: int = 6_000_000) -> DataFrame:
    """Per document what is left without the words of each window of ``width`` words that also starts in a document
    of smaller ``doc_id``: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (intervals of word numbers from 0,
    each with ``start`` and ``stop``) and ``kept`` (the other words, joined by one blank).

    Words are parted by ASCII white space and compare letter by letter. Texts are judged as given, not by what is
    left of others; null ones have no words. Rows that share an id don't count as earlier for each other. A row
    without an id is neither earlier nor later than any and stays whole. Other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spark = docs.sparkSession
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(total // bytes_per_part, int(spark.conf.get("spark.sql.shuffle.partitions"))) | 1  # odd: ids with a stride spread too

    def settle_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.groupby((batch["text"].str.len().cumsum() // 4_000_000).to_numpy()):
                values = [word_values(t.encode().split()) for t in block["text"]]
                row = np.repeat(np.arange(len(values)), [len(v) for v in values])
                one = (row[width - 1:] == row[:max(len(row) - width + 1, 0)]).nonzero()[0]
                ids, (hashes, spread) = block["doc_id"].to_numpy(np.int64)[row[one]], (window_hashes(np.concatenate(values), width, b)[one] for b in BASES)
                at, first = first_holders(hashes, ids)
                later = ids[at] > first
                known, new = at[later], at[~later]
                yield pd.DataFrame([*packed((spread[new] % np.uint64(n)).astype(np.int64), False, ids[new], hashes[new]),
                                    *packed(ids[known] % n, True, ids[known], hashes[known])], columns=["part", "settled", "doc", "hash"])

    def settle_part(found: pd.DataFrame) -> pd.DataFrame:
        ids, hashes = unpacked(found[~found["settled"]])
        at, first = first_holders(hashes, ids)
        at = at[ids[at] > first]
        return pd.DataFrame([*found[found["settled"]].itertuples(index=False, name=None), *packed(ids[at] % n, True, ids[at], hashes[at])],
                            columns=["part", "settled", "doc", "hash"])

    def cut(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        ids, hashes = unpacked(found)
        order, out = np.argsort(ids, kind="stable"), []
        ids, hashes = ids[order], hashes[order]
        for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True):
            words, gone = text.encode().split(), []
            known = not pd.isna(doc_id)
            mine = hashes[np.searchsorted(ids, int(doc_id)):np.searchsorted(ids, int(doc_id), "right")] if known else []
            if len(mine):
                gone = intervals(np.flatnonzero(np.isin(window_hashes(word_values(words), width, BASES[0]), mine)), width)
            ends = [0, *(x for pair in gone for x in pair), len(words)]
            kept = b" ".join(w for a, b in zip(ends[::2], ends[1::2], strict=True) for w in words[a:b]).decode()
            out.append((int(doc_id) if known else None, len(words), sum(b - a for a, b in gone), [{"start": a, "stop": b} for a, b in gone], kept))
        return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "removed", "kept"]).astype({"doc_id": "Int64"})

    sent = rows.where("doc_id is not null").mapInPandas(settle_blocks, PAIRS)
    repeated = written(sent.groupBy("part").applyInPandas(settle_part, PAIRS), f"{scratch_location(spark, 'repeated-windows')}/found")
    part = F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(n)).cast("int")
    return rows.groupBy(part.alias("part")).cogroup(repeated.groupBy("part")).applyInPandas(
        cut, "doc_id long, n_words long, n_removed long, removed array<struct<start: long, stop: long>>, kept string")


def documents_without_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document still says once runs of 13 words and more that an earlier one holds are gone."""
    left = remove_repeated_windows(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")
