"""Nearest vectors, benchmark leaks, repeated lines, licences and toxicity against brute force or planted rows."""
import random

import numpy as np

from millworks.llm.leaks import Items, find_leaks
from millworks.llm.licences import find_licences, train
from millworks.llm.nearest import nearest_vectors
from millworks.llm.repeated_lines import remove_repeated_lines
from millworks.llm.toxicity import fit, learn, noisy_or, score_texts

WORDS = "the of and river stone walks under bright carpet loom yarn winter seven morning quiet table".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n)) + "."


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((900, 24)) + 0.5
    data[100:400] = data[100]  # a third of the rows are one vector
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(data)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0] * 3), (904, [None] + [1.0] * 23), (905, [float("inf")] * 24), (920, None)]
    vectors = spark.createDataFrame(rows + [(i, v, 1.0) for i, v in odd], "vec_id long, embedding array<double>, score double")
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=5, rows_per_block=300, queries_per_block=20).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    scores = data @ data.T
    wanted = {q: [(i, round(scores[q, i], 9)) for i in sorted(set(range(900)) - {q}, key=lambda i: (-round(scores[q, i], 9), i))[:5]] for q in range(0, 900, 20)}
    same = sum(len(set(got[q]) & set(wanted[q])) for q in wanted) / (5 * len(wanted))
    assert got.keys() == wanted.keys() and same >= 0.95
    assert got[100] == wanted[100]  # ties go to the smaller id
    twice = nearest_vectors(vectors.union(vectors), vectors.union(vectors).where("vec_id in (0, 100)"), k=5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in twice) == sorted((q, n, i) for q in (0, 100) for n, (i, _) in enumerate(wanted[q], 1))
    few = vectors.where("vec_id < 3")
    assert nearest_vectors(few, few, k=5).count() == 6
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def edits(a: bytes, b: bytes) -> int:
    """Fewest edits that turn ``a`` into some part of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def test_leaks_within_the_edit_budget_are_found(spark):
    rng = random.Random(5)
    letters = "abcdefghij klmnop"
    items = [(i, "".join(rng.choices(letters, k=rng.randrange(60, 200)))) for i in range(12)] + [(50, None), (51, "shortest"), (52, "")]
    docs, wanted = [(900, None, 1), (901, "", 1), (902, "clean " * 50, 1)], set()
    for i in range(80):
        item, text = items[rng.randrange(12)]
        changed = list(text)
        for _ in range(rng.randrange(int(len(text) * 0.12) + 1)):
            at = rng.randrange(len(changed))
            changed[at:at + 1] = rng.choice([[], ["x"], [changed[at], "y"]])
        doc = "".join(rng.choices(letters, k=rng.randrange(300))) + "".join(changed).upper() + "é" * rng.randrange(20)
        docs.append((i, doc, 1))
        wanted |= {(i, j) for j, t in items[:12] if edits(t.encode(), doc.lower().encode()) <= int(len(t) * 0.08)}
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == wanted and 20 < len(wanted) < 80
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark, items_per_pass=5).collect()} == wanted
    assert find_leaks(docs, benchmark.limit(0)).count() == find_leaks(docs.limit(0), benchmark).count() == 0
    assert not list(Items([1], ["x" * 40], 0.08).find([""]))


def test_halves_of_an_item_in_two_documents_are_no_leak(spark):
    rng = random.Random(4)
    item = prose(rng, 40)
    half = len(item) // 2
    docs = spark.createDataFrame([(1, item[:half]), (2, item[half:]), (3, "own " + item), (None, item), (3, item)], "doc_id long, text string").coalesce(1)
    got = find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.short) for r in got) == [(0, 7, False), (3, 7, False)]


def test_short_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "Who wove it?"), (2, "été"), (3, " "), (4, "who wove it?")], "item_id long, text string")
    docs = {1: "İ so: WHO\twove it? He did.", 2: "un étén", 3: "L'ÉTÉ 2", 4: "who wove it"}
    got = find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, docs[r.doc_id].encode()[r.start:r.end].decode(), r.short) for r in got} == {
        (1, 1, "WHO\twove it?", True), (1, 4, "WHO\twove it?", True), (3, 2, "ÉTÉ", True)}


def test_leaks_in_capitals_of_any_script_are_found(spark):
    items = {1: "где живёт старый мельник и сколько ковров он соткал за зиму", 2: "où l'été dernier le tisserand âgé a-t-il caché ses bobines dorées ?",
             3: "πόσες κλωστές χρειάζεται ο αργαλειός για ένα χαλί", 4: "wie groß ist die Straße am Fluß, und wer schließt die Tür"}
    # the dotted capital and the Kelvin sign change their length in bytes when case is folded
    docs = {i: f"İİ KK {'x' * i} {text.upper()} end" for i, text in items.items()}
    got = find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                     spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in got} == {(i, i, 0) for i in items}
    assert all(docs[r.doc_id].encode()[r.start:r.end].decode() == items[r.item_id].upper() for r in got)


def without_repeats(texts: dict[int, str | None], run: int, least_words: int = 50) -> dict[int, str | None]:
    first, out = {}, {}
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        filled = [n for n, line in enumerate(lines) if line.strip()]
        gone = set()
        for s, size in ((s, size) for size in range(1, run + 1) for s in range(len(filled) - size + 1)):
            window = tuple(lines[n].strip() for n in filled[s:s + size])
            if size < run and len(" ".join(window).split()) < least_words:
                continue
            if first.setdefault(window, (i, s)) < (i, s):
                gone |= set(filled[s:s + size])
        out[i] = None if texts[i] is None else "\n".join(line for n, line in enumerate(lines) if n not in gone)
    return out


def test_repeated_runs_of_lines_equal_brute_force(spark):
    rng = random.Random(6)
    texts = {0: None, 1: "", 2: "\n\n\n\n", 3: "a\na\na\na\na", 4: "only one line"}
    for i in range(5, 90):
        lines = rng.choices("abcd", k=rng.randrange(9)) + [""] * rng.randrange(2) + [f"own {i} {n}" for n in range(rng.randrange(4))]
        rng.shuffle(lines)
        texts[i] = "\n".join(rng.choice(["", "\t"]) + line + rng.choice(["", " ", "\r"]) for line in lines)
    docs = spark.createDataFrame([(i, t, 3, "s") for i, t in texts.items()], "doc_id long, text string, start int, window string")
    got = remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == without_repeats(texts, 3)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_long_passages_on_one_or_two_lines_are_removed(spark):
    rng = random.Random(8)
    long, half, other_half, short = prose(rng, 52), prose(rng, 30), prose(rng, 25), prose(rng, 49)
    unspaced = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(60))
    mixed = unspaced[:12] + " a mostly English line" * 10  # 52 words, in which few letters are unspaced
    texts = {1: f"own 1\n{long}\n{half}\n\n{other_half}\n{short}", 2: f"own 2\n{long}\nend 2", 3: long, 4: f"{half}\n{other_half}\nend 4",
             5: f"{half}\nown 5\n{other_half}", 6: f"own 6\n{short}", 7: unspaced, 8: f"own 8\n{unspaced}", 9: mixed, 10: f"own 10\n{mixed}"}
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == texts | {2: "own 2\nend 2", 3: "", 4: "end 4", 8: "own 8", 10: "own 10"}
    spaced = {i: t for i, t in texts.items() if i < 7}
    assert {i: t for i, t in got.items() if i < 7} == without_repeats(spaced, 3)


def test_licence_classifier_has_weights_only_for_its_notices(spark):
    model, _ = train(spark)
    assert model.stages[-1].numFeatures < 5_000


def test_licences_are_named_and_others_left_alone(spark):
    rng = random.Random(7)
    lines = {0: ("Released under the MIT License.", "mit"), 1: ("Licensed under the Apache License, Version 2.0.", "apache-2.0"),
             2: ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0"), 3: ("ALL RIGHTS RESERVED.", "all-rights-reserved"),
             4: ("Licensed under the Zebra Community License.", "unknown")}
    docs = [(i, "\n".join([prose(rng, 30), line, prose(rng, 10)]), "x") for i, (line, _) in lines.items()]
    docs += [(10, None, "x"), (11, "", "x"), (12, prose(rng, 5000), "x"), (13, "She lost her driver's license last year.", "x")]
    got = {r.doc_id: r for r in find_licences(spark.createDataFrame(docs, "doc_id long, text string, family string")).collect()}
    assert {i: r.family for i, r in got.items() if i != 13} == {i: family for i, (_, family) in lines.items()}
    assert all(r.paragraph == 1 and r.confirmed == (r.family != "unknown") for i, r in got.items() if i != 13)
    assert 13 not in got or not got[13].confirmed


def test_relatives_of_a_licence_are_told_apart(spark):
    lines = {"Licensed under the GNU General Public License, version 2.": "gpl-2.0", "Licensed under the GNU General Public License, version 3.": "gpl-3.0",
             "Licensed under the GNU Affero General Public License, version 3.": "agpl-3.0", "Released under the BSD 2-Clause License.": "bsd-2-clause",
             "Licensed under CC BY-ND 4.0.": "cc-by-nd-4.0", "Released under the MIT License": "mit", "Licensed under the Apache License, Version 1.1.": None,
             "Not licensed under the MIT license.": None, "Released under the Sleepycat License.": None}
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)] * 2, "doc_id long, text string")
    got = find_licences(docs).where("confirmed").collect()
    assert sorted((r.doc_id, r.family) for r in got) == sorted([(i, f) for i, f in enumerate(lines.values()) if f] * 2)
    assert find_licences(docs.limit(0)).count() == 0


def test_wrapped_licence_notices_are_found_at_their_first_line(spark):
    mpl = ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed "
           "with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */")
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.")
    docs = [(1, mpl), (2, f"A short line.\n{gpl}\n\nReleased under the MIT License.\nThe end."), (3, f"{mpl}\n{gpl}")]
    got = find_licences(spark.createDataFrame(docs, "doc_id long, text string")).where("confirmed").collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [
        (1, 0, "mpl-2.0"), (2, 1, "gpl-3.0"), (2, 6, "mit"), (3, 0, "mpl-2.0"), (3, 3, "gpl-3.0")]


def test_toxicity_is_learned_from_document_labels(spark):
    rng = random.Random(9)  # "grumblet" and "snarfing" are made-up insults
    rows = []
    for i in range(600):
        sentences, toxic = [prose(rng, 8) for _ in range(rng.randrange(1, 9))], i % 3 == 0
        if toxic:
            sentences[rng.randrange(len(sentences))] = f"{prose(rng, 3)[:-1]} {rng.choice(['grumblet', 'snarfing', 'snarfed'])} you."
        rows.append((i, " ".join(sentences), int(toxic)))
    docs = spark.createDataFrame([r[:2] + (0.5,) for r in rows] + [(1000, None, 0.5), (1001, "", 0.5), (1002, prose(rng, 20_000), 0.5)], "doc_id long, text string, score double")
    model = learn(docs, spark.createDataFrame([(i, y) for i, _, y in rows] + [(1000, None)], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in score_texts(docs, model).collect()}
    unseen = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert len(unseen) > 80 and sum(p == y for p, y in unseen) > 0.97 * len(unseen)
    assert all(got[i].predicted == 0 for i in (1000, 1001, 1002))
    for i, text, y in rows:
        for s in got[i].offending:
            assert any(w in text[s.start:s.end] for w in ("grumblet", "snarf"))
    turkish = spark.createDataFrame([(1, "İİİİ. You grumblet! Fine.")] * 2, "doc_id long, text string")
    assert [r.offending[0].start for r in score_texts(turkish, model).collect()] == [5, 5]
    assert score_texts(docs.limit(0), model).count() == 0
    assert noisy_or(fit([], []).logits("any text")) < 0.5
