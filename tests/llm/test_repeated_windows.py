import random

import numpy as np

from millworks.llm.repeated_windows import BASES, intervals, remove_repeated_windows, window_hashes, word_values


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    first, out = {}, []
    split = {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(split):
        for at in range(len(split[i]) - width + 1):
            first.setdefault(tuple(split[i][at:at + width]), i)
    for i, words in split.items():
        gone = {k for at in range(len(words) - width + 1) if first[tuple(words[at:at + width])] < i for k in range(at, at + width)}
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out)


def test_what_is_left_equals_brute_force(spark):
    rng = random.Random(5)
    words = ["a", "b", "A", "ü", "c d", " ", "one,"]
    passages = [rng.choices(words, k=rng.randrange(3, 30)) for _ in range(10)]
    rows = [(-5, None), (-4, ""), (-3, " \t"), (-2, "a " * 4), (-1, "a " * 5), (0, "a " * 40), (1, "b " + "a\n" * 30)]
    for i in range(2, 150):
        parts = [rng.choices(words, k=rng.randrange(12)) for _ in range(3)] + rng.sample(passages, rng.randrange(3))
        rng.shuffle(parts)
        rows.append((i * 211, "".join(w + rng.choice([" ", "  ", "\r\n", "\x0b"]) for p in parts for w in p)))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, part string, hash int").repartition(7)
    got = remove_repeated_windows(docs, width=5).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == brute_force(rows, 5)
    assert all(sum(s.stop - s.start for s in r.removed) == r.n_removed for r in got) and sum(r.n_removed for r in got) > 500


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(13))
    long = " ".join(f"x{i}" for i in range(700_000))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (4, text + " more"), (9, text), (10, long), (11, long)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_windows(docs).collect())
    assert got == [(0, 13, 0), (4, 13, 0), (4, 13, 0), (4, 14, 0), (9, 13, 13), (10, 700_000, 0), (11, 700_000, 700_000)]
    assert remove_repeated_windows(docs.limit(0)).count() == 0


def test_intervals_are_maximal():
    assert intervals(np.array([], int), 3) == []
    assert intervals(np.array([0, 1, 4, 8, 20]), 3) == [(0, 7), (8, 11), (20, 23)]


def test_hashes_follow_the_words_of_the_window_alone():
    a, b = (word_values(t.encode().split()) for t in ("q r s t u", "x r s t y s r"))
    assert window_hashes(a, 3, BASES[0])[1] == window_hashes(b, 3, BASES[0])[1]
    assert len(np.unique(np.concatenate([window_hashes(v, 3, BASES[1]) for v in (a, b)]))) == 7
    assert len(window_hashes(a, 6, BASES[0])) == 0
