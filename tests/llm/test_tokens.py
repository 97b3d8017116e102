import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from millworks.llm.packing import best_fit, cost, pack_sequences
from millworks.llm.token_counts import count_tokens
from millworks.llm.token_records import file_system, frame, read_frames, read_token_records, record_at, unpack, write_token_records

# Made up for the tests: odd white space, marks, scripts, special strings and broken sequences.
TEXTS = [None, "", " ", "  two  blanks ", "it's we'll they'VE 's", "a\n\nb \n c\t\td", "end.\x1c next\x85 x\xa0y", "naïve Ångström café.",
         "x<|endoftext|>y <|endoftext|> z", "漢字 かな ไทย 한국어 12³ ½ Ⅷ", "é ́a", "A.B,C;. ,, ...", "'", " 'd", "word," * 300, "a" * 5000,
         "emoji 👩‍👩‍👧 ok", "Hello, World. Hello, World.", "ΟΔΟΣ İstanbul", "<|startoftext|> x", "trailing "]


def random_texts(n: int) -> list[str]:
    rng = random.Random(1)
    alphabet = list("abcdeTHE  \n.,'0129-_é") + ["the ", "ing ", " ", "ß", "'s", " ,"]
    return ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(n)]


def tokenizer(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_counts_equal_the_tokenizer(spark):
    path, tk = tokenizer("byte_bpe_50k.json")
    texts = TEXTS + random_texts(400)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, path).collect()}
    for i, t in enumerate(texts):
        n = len(tk.encode(t or "", add_special_tokens=False).ids)
        assert got[i] == (len((t or "").encode()), n, n > 512), repr(t)
    assert count_tokens(docs.limit(0), path).count() == 0


def test_records_read_back_as_the_tokenizer_encodes(spark, scratch):
    path, tk = tokenizer("word_bpe_49k.json")
    texts = TEXTS + random_texts(200)
    docs = spark.createDataFrame([(i * 3, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    folder = f"file://{scratch}/records"
    files = write_token_records(docs, path, folder, docs_per_file=50)
    rows = sorted(read_token_records(files, folder).collect())
    assert files.count() == 5 and [r.doc_id for r in rows] == [i * 3 for i in range(len(texts))]
    system, at = file_system(folder)
    start, records = 0, []
    for number in range(5):
        with system.open_input_file(f"{at}/records-{number:06d}.bin") as f, system.open_input_file(f"{at}/records-{number:06d}.idx") as index:
            offsets = np.frombuffer(index.read(), "<u8")
            records += [unpack(record_at(f, offsets, i)) for i in range(len(offsets))]
    for row, (doc_id, ids), text in zip(rows, records, texts, strict=True):
        wanted = [*tk.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, ids.tolist()) == (doc_id, wanted), repr(text)
        assert (row.start, row.n_tokens) == (start, len(wanted))
        start += len(wanted)


def test_documents_without_an_id_come_first(spark, scratch):
    docs = spark.createDataFrame([(3, "a"), (None, "b c"), (-1, "a"), (3, "a"), (None, None)], "doc_id long, text string")
    folder = f"file://{scratch}/odd"
    rows = read_token_records(write_token_records(docs, tokenizer("word_bpe_49k.json")[0], folder), folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, -1, 3, 3] and {r.n_tokens for r in rows[2:]} == {rows[2].n_tokens}


def test_no_documents_give_no_records(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = f"file://{scratch}/none"
    assert read_token_records(write_token_records(docs, tokenizer("word_bpe_49k.json")[0], folder), folder).count() == 0


def test_damaged_records_are_refused():
    import io

    whole = frame(b"some ids")
    assert list(read_frames(io.BytesIO(whole * 2))) == [b"some ids"] * 2
    for bad in (whole[:-1], whole[:5], whole[:14] + b"?" + whole[15:], b"\x09" + whole[1:]):  # corrupted for the test
        with pytest.raises(ValueError):
            list(read_frames(io.BytesIO(bad)))


def total(lengths: list[int], sizes: list[int]) -> float:
    return sum(map(cost, best_fit(sorted(lengths, reverse=True), sizes)[2]))


def least(lengths: list[int], sizes: list[int]) -> float:
    """Cost of the best of all packings."""
    if not lengths:
        return 0.0
    first, *rest = lengths
    found = []
    for chosen in range(1 << len(rest)):
        together = [n for i, n in enumerate(rest) if chosen >> i & 1]
        size = next((s for s in sizes if s >= first + sum(together)), None)
        if size:
            found.append(cost(size) + least([n for i, n in enumerate(rest) if not chosen >> i & 1], sizes))
    return min(found)


def test_several_sizes_cost_less_than_one():
    assert best_fit([800, 500, 300, 300, 100], [400, 800]) == ([0, 1, 1, 2, 2], [0, 0, 500, 0, 300], [800, 800, 400])
    rng, sizes = random.Random(5), [1024, 2048, 4096, 8192]
    lengths = [min(8192, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(5000)]
    opened = Counter(best_fit(sorted(lengths, reverse=True), sizes)[2])
    assert min(opened[s] for s in sizes) > 5 and total(lengths, sizes) < 0.93 * total(lengths, [8192])
    small = [[rng.randrange(1, 5000) for _ in range(7)] for _ in range(60)]
    ratios = [total(x, sizes) / least(x, sizes) for x in small]
    assert max(ratios) < 1.5 and sum(ratios) < 1.1 * len(ratios)


def test_packing_places_every_token_once(spark):
    rng = random.Random(2)
    lengths = [None, 0, 1, 64, 65, 1000, 128] + [rng.randrange(1, 200) for _ in range(500)]
    rows = [(i, n, 7) for i, n in enumerate(lengths)] + [(5, 1000, 7)]
    got = pack_sequences(spark.createDataFrame(rows, "doc_id long, n_tokens long, offset int"), (32, 64, 128), rows_per_group=200).toPandas()
    held = got.groupby("doc_id").piece_tokens.sum()
    assert all(held[i] == (n or 0) * (2 if i == 5 else 1) for i, n in enumerate(lengths))
    for _, bin_ in got.groupby("sequence_id"):
        size = bin_.sequence_size.iloc[0]
        taken = sorted((o, o + n) for o, n in zip(bin_.offset, bin_.piece_tokens))
        assert all(a[1] <= b[0] for a, b in zip(taken, taken[1:])) and taken[-1][1] <= size
        assert size == min(s for s in (32, 64, 128) if s >= bin_.piece_tokens.sum())
    assert got.piece_tokens.sum() > 0.97 * got.drop_duplicates("sequence_id").sequence_size.sum()
    assert pack_sequences(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
