import hashlib
import random

from millworks.llm.loser_tree import merge
from millworks.llm.repeated_passages import remove_repeated_passages


def brute_force(texts: dict[int, bytes], length: int) -> dict[int, tuple]:
    first, out = {}, {}
    for i in sorted(texts):
        gone = bytearray(len(texts[i]))
        for at in range(len(texts[i]) - length + 1):
            if first.setdefault(texts[i][at:at + length], i) < i:
                gone[at:at + length] = b"\1" * length
        kept = bytes(b for b, g in zip(texts[i], gone) if not g)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out[i] = len(texts[i]), sum(gone), spans, hashlib.sha256(kept).hexdigest()
    return out


def test_merge_sorts_and_knows_the_shared_prefixes():
    rng = random.Random(4)
    runs = [sorted(bytes(rng.choices(b"ab", k=12)) for _ in range(rng.randrange(40))) for _ in range(7)]

    def coded(run):
        last = b""
        for s in run:
            yield next((i for i, (x, y) in enumerate(zip(s, last)) if x != y), len(last)), s
            last = s

    got = list(merge([coded(r) for r in runs]))
    assert [s for _, _, s in got] == sorted(s for r in runs for s in r)
    assert all(s in runs[r] for _, r, s in got)
    for (_, _, a), (same, _, b) in zip(got, got[1:]):
        assert same == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), 12)
    assert list(merge([])) == [] and [s for *_, s in merge([iter([(0, b"x")])])] == [b"x"]


def test_removed_bytes_equal_brute_force(spark):
    rng = random.Random(8)
    words = ["alpha", "beta", "gamma", "über", "x", "of", "the", "and", "zz\n", "\0"]
    passages = [" ".join(rng.choices(words, k=rng.randrange(8, 40))) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "a" * 300), (4, "b" + "a" * 120 + "c"), (5, "ab" * 90), (6, "ba" * 60), (7, "a" * 50), (8, "a" * 49)]
    for i in range(9, 120):
        parts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(rng.randrange(1, 5))]
        parts += rng.sample(passages, rng.randrange(3))
        if rng.random() < 0.3:
            p = rng.choice(passages)
            cut = rng.randrange(len(p))
            parts.append(p[cut:] + p[:cut])
        rng.shuffle(parts)
        rows.append((i * 2 - 60 if i > 40 else i, "".join(parts)))
    rows = list({i: (i, t) for i, t in rows}.values())
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, part int")
    wanted = brute_force({i: (t or "").encode() for i, t in rows}, 50)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_passages(docs).collect()}
    assert got == wanted
    assert sum(n[1] for n in wanted.values()) > 1000


def test_odd_rows(spark):
    text = "this sentence is long enough to count as a passage that repeats"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 0), (4, 0), (4, 0), (9, len(text))]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
