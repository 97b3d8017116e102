"""Exact token counts of whole texts under a byte-level BPE tokenizer.

Vocabulary strings that the tokenizer provably encodes as one token are counted by lookup. Only the other
words go through the merges, and a word that was met before is not merged again.
"""
from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a byte-level tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_START, ODD_SPACE = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"\s\s")
#: Characters whose class (letter, digit or other) no version of Unicode disputes.
PLAIN = re.compile("[!-~\u00a1-\u024f]*")


def whole_tokens(tokenizer) -> set[str]:
    """The vocabulary strings that, standing alone, encode to exactly their own token."""
    ids = sorted(tokenizer.get_vocab().values())
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in ids]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {t for i, t, e in zip(ids, texts, encoded, strict=True) if t and e.ids == [i]}


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 characters stand for
    themselves, those from 256 on for the other bytes in order."""
    printed = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printed)))}


def merges_in_order(definition: str) -> bool:
    """Whether the ids of merged tokens follow the order of the merges."""
    model = json.loads(definition)["model"]
    ids = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    return ids == sorted(ids)


def fast_merges(definition: str):
    """The tokenizer's merges in a quicker library, which takes the rank of a merge from its token's id.

    None if the ids of the merged tokens don't follow the order of the merges.
    """
    import tiktoken

    if not merges_in_order(definition):
        return None
    byte, special = byte_characters(), {t["content"] for t in json.loads(definition)["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in json.loads(definition)["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class WordCounts(dict):
    """Tokens of a word after a blank; known ones from the start, others merged when first met."""

    def __init__(self, tokenizer, merges, whole: set[str], limit: int = 500_000):
        super().__init__()
        self.tokenizer, self.merges, self.limit = tokenizer, merges, limit
        self.whole = {t[1:]: 1 for t in whole if t[0] == " "}
        self.update(self.whole)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.whole)
        if self.merges and PLAIN.fullmatch(word):
            n = len(self.merges.encode_ordinary(" " + word))
        else:
            n = len(self.tokenizer.encode(" " + word, add_special_tokens=False))
        self[word] = n
        return n


class TokenCounter:
    """Counts a text's tokens exactly as the tokenizer does, special strings included."""

    def __init__(self, definition: str, whole: set[str]):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.words = WordCounts(self.tokenizer, fast_merges(definition), whole)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special)) if special else None

    def count(self, text: str) -> int:
        if self.special and (found := len(self.special.findall(text))):
            return found + sum(map(self.count_plain, self.special.split(text)))
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        """No token reaches over a blank between two words, so the words after the first count apart."""
        first, *rest = WORD_START.split(text) if ODD_SPACE.search(text) else text.split(" ")
        return len(self.tokenizer.encode(first, add_special_tokens=False)) + sum(map(self.words.__getitem__, rest))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: id, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    Null texts count as empty: no bytes, no tokens. Repeated rows are counted each; other columns are
    not read. Texts of any length are counted whole.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    proven = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = TokenCounter(*proven.value)
        for batch in batches:
            texts = batch["text"].fillna("")
            yield pd.DataFrame({"id": batch["id"], "n_bytes": [len(t.encode()) for t in texts], "n_tokens": map(counter.count, texts)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInPandas(count, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, to size a training run and find texts over the context length."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
