"""Near-duplicate texts by SimHash fingerprints, linked through BK-trees.

Fingerprints within ``radius`` bits agree fully in at least one of ``radius + 1`` blocks of bits. So each
distinct fingerprint goes to one shard per block, each shard holds a BK-tree of its fingerprints, and a
search follows only edges whose distance lies within the radius of the distance to the parent.
"""
from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millworks.llm.components import connected_components
from millworks.session import cut_lineage

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: each bit is set if it is set in over half the hashes of its word shingles.

    A-Z count as lower case; words are parted by ASCII white space. A text shorter than a shingle is one
    shingle; one without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    n, ones = len(words) - k + 1, np.zeros(BITS, np.int64)
    for at in range(0, n, 50_000):
        block = words[at:min(n, at + 50_000) + k - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(k)), strict=False))
        hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


class BKForest:
    """BK-trees over fingerprints, one for each shard, built and searched level by level.

    ``edges`` holds, sorted, parent number times 65 plus distance, for each node but the roots, so the
    children of a node within a range of distances are one slice.
    """

    def __init__(self, shards: np.ndarray, prints: np.ndarray):
        self.prints = prints
        edges, children = [], []
        items, below = np.arange(len(prints)), np.unique(shards, return_inverse=True)[1]
        while len(items):
            order = np.argsort(below, kind="stable")
            items, below = items[order], below[order]
            first = np.r_[True, below[1:] != below[:-1]]
            parent = items[first][np.cumsum(first) - 1]
            if not edges:
                self.roots = parent[np.argsort(items)]
                edges.append(np.empty(0, np.int64))
                children.append(np.empty(0, np.int64))
            else:
                edges.append(below[first])
                children.append(items[first])
            items, parent = items[~first], parent[~first]
            below = parent * (BITS + 1) + np.bitwise_count(prints[items] ^ prints[parent])
        edge, child = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edge)
        self.edges, self.children = edge[order], child[order]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) of nodes at most ``radius`` bits apart in the query's own tree."""
        found, nodes = [], self.roots[queries]
        while len(queries):
            distance = np.bitwise_count(self.prints[queries] ^ self.prints[nodes]).astype(np.int64)
            near = distance <= radius
            found.append((queries[near], nodes[near]))
            start = np.searchsorted(self.edges, nodes * (BITS + 1) + np.maximum(distance - radius, 0))
            n = np.searchsorted(self.edges, nodes * (BITS + 1) + np.minimum(distance + radius, BITS), "right") - start
            queries = np.repeat(queries, n)
            nodes = self.children[np.arange(n.sum()) + np.repeat(start - (np.cumsum(n) - n), n)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def merge_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair ``a[i], b[i]``; a group is named by its smallest member."""
    while True:
        x, y = group[a], group[b]
        if (x == y).all():
            return group
        low = np.minimum(x, y)
        np.minimum.at(group, x, low)
        np.minimum.at(group, y, low)
        while (group != group[group]).any():
            group = group[group]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect ids whose distinct fingerprints are at most ``radius`` bits apart.

    Each shard gives one link for each member that is not the first of its local group: enough to connect
    the same ids as all pairs would.
    """
    edges = [round(i * BITS / (radius + 1)) for i in range(radius + 2)]
    blocks = [F.shiftrightunsigned(F.shiftleft("print", BITS - high), BITS - high + low) for low, high in zip(edges, edges[1:], strict=False)]
    shards = prints.select("id", "print", F.posexplode(F.array(*blocks)).alias("block", "value"))

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        ids, keys = shard["id"].to_numpy(), shard["shard"].to_numpy()
        forest = BKForest(keys, shard["print"].to_numpy().view(np.uint64))
        group = np.arange(len(ids))
        for at in range(0, len(ids), 2048):
            group = merge_groups(group, *forest.within(np.arange(at, min(at + 2048, len(ids))), radius))
        later = group != np.arange(len(ids))
        return pd.DataFrame({"a": ids[later], "b": ids[group[later]]})

    def link_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []  # rows of the last shard met, which may go on in the next batch
        for batch in batches:
            last = batch["shard"].to_numpy() == batch["shard"].iloc[-1]
            if not last.all() or held and held[-1]["shard"].iloc[-1] != batch["shard"].iloc[-1]:
                yield link(pd.concat([*held, batch[~last]]))
                held = []
            held.append(batch[last])
        if held:
            yield link(pd.concat(held))

    return (shards.select("id", "print", F.xxhash64("block", "value").alias("shard"))
            .repartition("shard").sortWithinPartitions("shard").mapInPandas(link_partition, "a long, b long"))


def near_duplicates(docs: DataFrame, radius: int = 3, shingle_words: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` that links of at most ``radius`` differing bits reach.

    Null and wordless texts share fingerprint zero. Copies are one node whatever their number. A row
    without an id gets the component of its fingerprint. Repeated rows stay; other columns are not read.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "print": values.view(np.int64)})

    prints = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                         .mapInPandas(digest, "doc_id long, print long"))
    nodes = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("id")))
    parts = connected_components(near_links(nodes.where("id is not null"), radius))
    named = nodes.join(parts.withColumnRenamed("node", "id"), "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-identical documents, so that a corpus can keep one of each."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
