"""Missing ids, repeated rows, null, empty and very long texts, empty tables, and columns named like those made inside."""
import os

import pytest
from tokenizers import Tokenizer

from millworks.llm.leaks import find_leaks
from millworks.llm.licences import find_licences
from millworks.llm.nearest import nearest_vectors
from millworks.llm.repeated_lines import remove_repeated_lines
from millworks.llm.simhash import near_duplicates
from millworks.llm.token_counts import count_tokens

NOTICE = "Licensed under the Apache License, Version 2.0"
PASSAGE = f"The dyer keeps a book of every shade.\nEach page holds a tuft of yarn.\n{NOTICE}"
LONG = "\n".join(f"Bale {i} came in on day {i * 7 % 365} and weighed {i * 31 % 977} pounds." for i in range(12_000))
ROWS = [(None, PASSAGE), (1, PASSAGE), (1, PASSAGE), (2, None), (3, ""), (4, LONG), (5, f"{LONG}\n{PASSAGE}")]
CLASHING = ["row", "start", "size", "lines", "line", "words", "grams", "hash", "part", "n", "fingerprint", "component_id", "family",
            "short", "item_id", "n_tokens", "removed_lines"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string")
    return rows.selectExpr("*", *[f"'own' as {c}" for c in CLASHING])


def test_near_duplicates(odd):
    got = sorted(((r.doc_id or 0, r.component_id, r.fingerprint == "0" * 16) for r in near_duplicates(odd).collect()))
    assert got[:5] == [(0, 1, False), (1, 1, False), (1, 1, False), (2, 2, True), (3, 2, True)]
    assert got[5:] == [(4, 4, False), (5, 4, False)]
    assert near_duplicates(odd.limit(0)).count() == 0


def test_leaks(spark, odd):
    item = PASSAGE.split("\n")[0]
    benchmark = spark.createDataFrame([(7, item), (7, item), (None, item), (8, None), (9, "")], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.item_id, r.edits, r.start) for r in find_leaks(odd, benchmark).collect())
    assert got == [(0, 7, 0, 0), (1, 7, 0, 0), (5, 7, 0, len(LONG) + 1)]
    assert find_leaks(odd.limit(0), benchmark).count() == find_leaks(odd, benchmark.limit(0)).count() == 0


def test_repeated_lines(odd):
    left = remove_repeated_lines(odd)
    assert sorted(left.columns) == sorted(odd.columns)
    got = sorted((r.doc_id or 0, r.removed_lines, r.text, r.row) for r in left.where("doc_id is null or doc_id <> 2").collect())
    assert got == [(0, 0, PASSAGE, "own"), (1, 3, "", "own"), (1, 3, "", "own"), (3, 0, "", "own"), (4, 0, LONG, "own"), (5, 12_003, "", "own")]
    assert [r.text for r in left.where("doc_id = 2").collect()] == [None]
    assert remove_repeated_lines(odd.limit(0)).count() == 0


def test_licences(odd):
    got = sorted((r.doc_id or 0, r.paragraph, r.family) for r in find_licences(odd).where("confirmed").collect())
    assert got == [(0, 2, "apache-2.0"), (1, 2, "apache-2.0"), (1, 2, "apache-2.0"), (5, 12_002, "apache-2.0")]
    assert find_licences(odd.limit(0)).count() == 0


def test_token_counts(odd):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = Tokenizer.from_file(file).encode
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_tokens(odd, file).collect())
    assert got == sorted((i or 0, len(t or ""), len(encode(t or "", add_special_tokens=False).ids)) for i, t in ROWS)
    assert count_tokens(odd.limit(0), file).count() == 0


def test_nearest_vectors(spark):
    rows = [(None, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [2.0, 0.0])]
    vectors = spark.createDataFrame([(*r, "own", "own") for r in rows], "vec_id long, embedding array<double>, block string, rank string")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_vectors(vectors, vectors.where("vec_id = 1")).collect())
    assert got == [(1, 1, 2, 2.0), (1, 2, 7, 2.0)]
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0
