import random
from collections import Counter

import pytest

from millworks.llm.spellings import letter_runs, one_edit_apart, spelling_variants


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}) - {word}


def brute_force(counts: dict[str, int], letters: str, ratio: float) -> dict[str, tuple]:
    form, out = {}, {}
    for w, n in counts.items():
        near = sorted(edits(w, letters) & counts.keys(), key=lambda x: (-counts[x], x))
        form[w] = near[0] if near and counts[near[0]] >= ratio * n else None
        out[w] = n, len(near), form[w]
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = *out[w], root, counts.get(form[w])
    return out


@pytest.mark.parametrize("least_letters", [2, 6])
def test_variants_equal_brute_force(spark, least_letters):
    rng = random.Random(least_letters)
    words, letters = [], "abé"
    for _ in range(400):
        words += ["".join(rng.choices(letters, k=rng.randrange(1, 10)))] * rng.choice([1, 2, 3, 9, 30, 90, 300, 900])
    # a chain of forms, each more common than the one before
    words += ["kettle"] * 2 + ["kettles"] * 9 + ["kittles"] * 40 + ["kittlez"] * 200 + ["zkittlez"] * 1000
    counts = {w: n for w, n in Counter(words).items() if len(w) >= least_letters and n >= 2}
    runs = spark.createDataFrame([(w, 1) for w in words] + [(None, 1)], "word string, n int")
    got = {r.word: (r.n, r.n_near, r.form, r.root, r.form_n) for r in spelling_variants(runs, least_letters, 2, 2).collect()}
    wanted = brute_force(counts, letters + "ketlsiz", 2)
    assert got == wanted and wanted["kettle"][3] == "zkittlez"
    assert spelling_variants(runs.limit(0)).count() == 0


def test_pairs_differ_by_one_edit_at_any_place(spark):
    word = "ringspinnt"
    words = sorted({word} | edits(word, "x"))
    near = one_edit_apart(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).where(f"word = '{word}'")
    assert sorted(r.near for r in near.collect()) == sorted(set(words) - {word})


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÉCOLES and schools, x" + "Abc" * 4 + "9 semi-detached naïveté", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert [r.word for r in letter_runs(docs).collect()] == ["École".upper()[:1] + "coles", "schools", "x" + "abc" * 4, "detached", "naïveté"]


def test_a_ratio_that_lets_forms_go_in_circles_is_refused(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("a",)], "word string"), ratio=1)
