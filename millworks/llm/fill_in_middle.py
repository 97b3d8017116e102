"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two letters into prefix, middle and suffix, which are put in a new order behind markers. Where the
UTF-8 bytes of a given letter start is looked up in a learned index: straight pieces foretell the place of each letter
to within ``MARGIN`` bytes, and one stored byte for each letter corrects them.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How far a foretold place may be off, so that a correction fits into one signed byte.
MARGIN = 120


class LetterIndex:
    """Where each letter starts in UTF-8 bytes, and, as one more letter, where the last one ends."""

    def __init__(self, data: bytes):
        begins = np.append((np.frombuffer(data, np.int8) >= -64).nonzero()[0], len(data))  # -128 to -65 go on with a letter
        firsts, slopes, at = [], [], 0
        while at < len(begins):
            slope, end = self._piece(begins, at)
            firsts.append(at)
            slopes.append(slope)
            at = end
        self.firsts, self.slopes, self.starts = np.array(firsts), np.array(slopes), begins[firsts]
        sizes = np.diff(np.append(self.firsts, len(begins)))
        self.corrections = (begins - self._foretell(np.arange(len(begins)), np.repeat(np.arange(len(firsts)), sizes))).astype(np.int8)

    @staticmethod
    def _piece(begins: np.ndarray, at: int) -> tuple[float, int]:
        """Slope and end of the longest straight piece from letter ``at`` on that is nowhere off by over ``MARGIN``."""
        low, high, end, step = 0.0, np.inf, at + 1, 4096
        while end < len(begins):
            run = np.arange(end, min(end + step, len(begins))) - at
            rise = begins[end:end + step] - begins[at]
            lows = np.maximum(np.maximum.accumulate((rise - MARGIN) / run), low)
            highs = np.minimum(np.minimum.accumulate((rise + MARGIN) / run), high)
            fits = len(run) if lows[-1] <= highs[-1] else int(np.argmax(lows > highs))
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            end += fits
            if fits < len(run):
                break
            step *= 2
        return (low + high) / 2 if end > at + 1 else 1.0, end

    def _foretell(self, letters: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self.starts[pieces] + np.rint((letters - self.firsts[pieces]) * self.slopes[pieces]).astype(np.int64)

    def __getitem__(self, letters: np.ndarray) -> np.ndarray:
        return self._foretell(letters, np.searchsorted(self.firsts, letters, "right") - 1) + self.corrections[letters]


def rearrange(texts: list[str], lows: np.ndarray, highs: np.ndarray, forms: list[str], markers: tuple[str, str, str]) -> Iterator[str]:
    """The texts, cut before letters ``lows`` and ``highs``, in the order of their forms."""
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in markers)
    data = "".join(texts).encode()
    index, ends = LetterIndex(data), np.cumsum([0, *map(len, texts)])
    for a, b, c, d, form in zip(*(index[x].tolist() for x in (ends[:-1], ends[:-1] + lows, ends[:-1] + highs, ends[1:])), forms, strict=True):
        prefix, middle, suffix = prefix_mark + data[a:b], middle_mark + data[b:c], suffix_mark + data[c:d]
        yield (data[a:d] if form == "plain" else (prefix + suffix if form == "psm" else suffix + prefix) + middle).decode()


def fill_in_middle(docs: DataFrame, share: float = 0.9, suffix_first: float = 0.2, seed: int = 1,
                   markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> DataFrame:
    """Per document ``doc_id``, ``n`` (letters, that is code points), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``share`` of the texts are rearranged, ``suffix_first`` of these as "spm": suffix, prefix, middle; the others as "psm".
    The rest, empty texts and those that hold a marker stay "plain", with null counts. Form and cuts follow from ``seed``
    and ``doc_id`` alone, so repeated rows and runs agree; a row without an id counts as one with an empty id. Null texts
    are empty. Other columns are not read. ``markers`` stand before prefix, suffix and middle.
    """
    if len(set(markers)) < 3 or any(a[:1] in b[1:] or not a for a in markers for b in markers):
        raise ValueError("markers must differ, and their first letters may not come again in any of them")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select("doc_id", text.alias("text"), F.length(text).cast("long").alias("n"), *[
        F.conv(F.substring(digest, i * 8 + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)])
    one, other = (F.col(c) % (F.col("n") + 1) for c in ("draw0", "draw1"))
    plain = (F.col("n") == 0) | (F.col("draw2") % 100 >= round(share * 100))
    for m in markers:
        plain |= F.contains("text", F.lit(m))
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < round(suffix_first * 100), "spm").otherwise("psm")
    planned = drawn.select("doc_id", "text", "n", form.alias("form"), F.least(one, other).alias("low"), F.greatest(one, other).alias("high"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.groupby((batch["n"].cumsum() // 2_000_000).to_numpy()):
                output = list(rearrange(block["text"].tolist(), block["low"].to_numpy(), block["high"].to_numpy(), block["form"].tolist(), markers))
                yield block.drop(columns="text").assign(output=output)

    kind = docs.schema["doc_id"].dataType.simpleString()
    done = planned.mapInPandas(write, f"doc_id {kind}, n long, form string, low long, high long, output string")
    moved = F.col("form") != "plain"
    return done.select("doc_id", "n", "form", F.when(moved, F.col("low")).alias("prefix_chars"),
                       F.when(moved, F.col("high") - F.col("low")).alias("middle_chars"), "output")


def restored(output: Column, form: Column, markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    prefix_mark, suffix_mark, middle_mark = markers

    def before(part: Column, mark: str) -> Column:
        return F.substring_index(part, mark, 1)

    def after(part: Column, mark: str) -> Column:
        return F.substr(part, F.length(before(part, mark)) + len(mark) + 1)

    psm = F.concat(before(after(output, prefix_mark), suffix_mark), after(output, middle_mark), before(after(output, suffix_mark), middle_mark))
    spm = F.concat(before(after(output, prefix_mark), middle_mark), after(output, middle_mark), before(after(output, suffix_mark), prefix_mark))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents prepared for learning to fill in a middle, as digests of the new and of the restored texts."""
    done = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
