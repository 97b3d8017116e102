import hashlib
import random

import numpy as np
import pytest

from millworks.llm.fill_in_middle import MARGIN, LetterIndex, fill_in_middle, restored


def expected(doc_id, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_output_equals_plain_slicing_and_is_restored(spark):
    rng = random.Random(2)
    letters = ["a", "é", "ж", "漢", "😀", "<", ">", "P", "S", "\n", "\0"]
    rows = [(None, "no id"), (0, None), (1, ""), (2, "x"), (3, "a <P> b"), (4, "same"), (4, "same"), (5, "😀" * 300_000), (-6, "<S" * 50)]
    for i in range(10, 400):
        some = rng.sample(letters, rng.randrange(1, 9))
        rows.append((i, "".join(rng.choices(some, k=rng.randrange(400)))))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, output string")
    done = fill_in_middle(docs)
    got = done.withColumn("back", restored(done.output, done.form)).collect()
    key = repr
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) for r in got), key=key) == sorted(
        ((i, *expected(i, t or ""), t or "") for i, t in rows), key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_index_finds_every_letter_with_few_pieces():
    rng = random.Random(7)
    text = "plain " * 20_000 + "".join(rng.choices("aé", k=50_000)) + "漢字" * 20_000 + "".join(rng.choices("a😀", (9, 1), k=9000)) + "end"
    index = LetterIndex(text.encode())
    places = np.cumsum([0, *(len(c.encode()) for c in text)])
    assert (index[np.arange(len(text) + 1)] == places).all()
    assert np.abs(index.corrections.astype(int)).max() <= MARGIN + 1 and len(index.firsts) < 60
    assert LetterIndex(b"")[np.array([0])].tolist() == [0]


def test_markers_that_could_be_mistaken_are_refused(spark):
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([(1, "a")], "doc_id long, text string"), markers=("<P>", "<<", "<M>"))
