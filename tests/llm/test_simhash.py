import random

import numpy as np
from pyspark.sql import functions as F

from millworks.llm.components import connected_components
from millworks.llm.simhash import BKForest, fingerprint, near_duplicates


def reachable(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] > group[b]:
                    group[a] = group[b]
                    changed = True
    return group


def test_fingerprint_follows_the_bit_majority(spark):
    text = "One two\tthree four two three FOUR five"
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = [r[0] % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == wanted
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("Lone words") == fingerprint("lone  WORDS") != 0


def test_trees_find_every_pair_within_the_radius():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 12), dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *(base ^ flips[:, i] ^ flips[:, i - 1] for i in range(12))]))
    shards = prints % np.uint64(3)
    q, n = BKForest(shards, prints).within(np.arange(len(prints)), 3)
    wanted = {(i, j) for i in range(len(prints)) for j in range(len(prints))
              if shards[i] == shards[j] and int(prints[i] ^ prints[j]).bit_count() <= 3}
    assert set(zip(q.tolist(), n.tolist(), strict=True)) == wanted


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "  ", "one", "ONE", "one two"]
    for _ in range(25):
        t = rng.choices(words, k=200)
        texts.append(" ".join(t))
        for _ in range(4):
            t = t.copy()
            t[rng.randrange(200)] = rng.choice(words)
            texts.append(" ".join(t))
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: fingerprint(t) for i, t, _ in rows}
    group = reachable(prints, 3)
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len(rows) - 30
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 300)}
