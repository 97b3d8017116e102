"""Pack documents into training sequences of several permitted lengths at little cost.

Attention makes a token of a long sequence dearer than one of a short sequence, while short sequences leave more
padding. Best fit: longest piece first, into the open sequence that it fills most. If none has room, the length that
costs least for each token it is likely to hold is opened. At the end each sequence shrinks to the smallest
permitted length that holds its contents.
"""
from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millworks.llm.token_counts import count_tokens
from millworks.session import cut_lineage


#: Sequence length at which attention costs as much as all else, and what each sequence costs besides, in tokens.
ATTENTION, OVERHEAD = 32_768, 64


def cost(size: int) -> float:
    """What training on a sequence costs, in tokens of a very short one."""
    return size * (1 + size / ATTENTION) + OVERHEAD


def best_fit(lengths: list[int], sizes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """For each piece its bin and offset there, and the final size of each bin.

    Pieces come longest first and none is above the largest size.
    """
    sizes = sorted(sizes)
    price = {s: cost(s) for s in sizes}
    room = [[] for _ in range(sizes[-1] + 1)]  # open bins by the space they have left
    some = 0  # bit r is set if a bin has r left
    bins, offsets, used, capacity, rest = [], [], [], [], sum(lengths)
    for n in lengths:
        fitting = some >> n
        if fitting:
            space = n + (fitting & -fitting).bit_length() - 1
            b = room[space].pop()
            if not room[space]:
                some ^= 1 << space
        else:
            size = min((s for s in sizes if s >= n), key=lambda s: (price[s] / min(s, rest), s)) if rest else sizes[0]
            b, space = len(used), size
            used.append(0)
            capacity.append(size)
        bins.append(b)
        offsets.append(used[b])
        used[b] += n
        rest -= n
        room[space - n].append(b)
        some |= 1 << space - n
    return bins, offsets, [next(s for s in sizes if s >= u) for u in used]


def pack_sequences(lengths: DataFrame, sizes: tuple[int, ...] = (1024, 2048, 4096, 8192),
                   rows_per_group: int = 20_000) -> DataFrame:
    """Place rows ``(doc_id, n_tokens)`` into sequences of the permitted ``sizes``.

    Returns one row for each piece: ``doc_id``, ``piece_start`` and ``piece_tokens`` (the part of the
    document, whole unless it is longer than the largest size), ``sequence_id``, ``sequence_size`` and
    ``offset`` in the sequence. Every token is placed once. Rows are dealt by hash to groups of about
    ``rows_per_group`` that are packed apart. Documents of null or no length give one piece of no tokens;
    repeated rows are placed each.
    """
    groups = -(-lengths.count() // rows_per_group) or 1
    largest = max(sizes)
    tokens = F.coalesce(F.greatest(F.col("n_tokens").cast("long"), F.lit(0)), F.lit(0)).cast("long")
    pieces = (lengths.select("doc_id", tokens.alias("n"))
              .select("doc_id", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n") - 1, F.lit(0)), F.lit(largest).cast("long"))).alias("piece_start"))
              .select("doc_id", "piece_start", F.least(F.col("n") - F.col("piece_start"), F.lit(largest)).cast("int").alias("piece_tokens"),
                      F.pmod(F.xxhash64("doc_id", "piece_start"), F.lit(groups)).alias("part")))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["piece_tokens", "doc_id", "piece_start"], ascending=[False, True, True])
        bins, offsets, final = best_fit(part["piece_tokens"].tolist(), list(sizes))
        number = int(part["part"].iloc[0]) << 32
        return part.assign(sequence_id=[number + b for b in bins], sequence_size=[final[b] for b in bins], offset=offsets).drop(columns="part")

    return pieces.groupBy("part").applyInPandas(
        pack, "doc_id long, piece_start long, piece_tokens int, sequence_id long, sequence_size int, offset int")


def pack_documents(docs: DataFrame, tokenizer_file: str, sizes: tuple[int, ...] = (1024, 2048, 4096, 8192)) -> DataFrame:
    """Pack whole documents by their token counts, each with one token more to end it."""
    counts = count_tokens(docs, tokenizer_file).select("doc_id", (F.col("n_tokens") + 1).alias("n_tokens"))
    return pack_sequences(cut_lineage(counts), sizes)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences that hold every document, with the place of each piece."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
