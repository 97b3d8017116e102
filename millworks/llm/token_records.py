"""Tokenized documents as length-delimited binary records with an offset index.

One record: payload length (u64), masked checksum of the length (u32), payload, masked checksum of the
payload (u32), all little-endian. The payload is the document id (i64), the width of an id in bytes
(u8), then the token ids. Beside each data file stands an index file of the records' offsets (u64
each), so that a loader can read records in any order.
"""
from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millworks.llm.token_counts import byte_characters, merges_in_order
from millworks.sources.table_io import file_system, scratch_location

#: Layouts of a record's length, of a checksum, and of what stands before the ids in a payload.
LENGTH, CHECK, HEAD = "<Q", "<I", "<qB"
#: Stands for the id of a document that has none.
NO_ID = -2**63


LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def latin_merges(definition: str):
    """A quicker encoder for lower-case Latin words under a vocabulary whose words end in ``</w>``.

    The quick library merges single bytes only, but here a word's last letter has tokens of its own. So each of
    the 60 bytes in such words gets one ASCII character for use inside a word and one for use at its end.
    Returns None if the tokenizer isn't of this kind.
    """
    import tiktoken

    model = json.loads(definition)["model"]
    if model.get("end_of_word_suffix") != "</w>" or not merges_in_order(definition):
        return None
    used = sorted(set("".join(map(chr, [*range(97, 123), *range(223, 247), *range(248, 256)])).encode()))
    inside, at_end = (bytes.maketrans(bytes(used), bytes(range(i, i + len(used)))) for i in (0, len(used)))
    byte, ranks = byte_characters(), {}
    for token, i in model["vocab"].items():
        word = token.removesuffix("</w>")
        data = bytes(byte.get(c, 0) for c in word)
        if word and set(data) <= set(used):
            ranks[data.translate(inside) if word == token else data[:-1].translate(inside) + data[-1:].translate(at_end)] = i
    merges = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(word: str) -> list[int]:
        data = word.encode()
        return merges.encode_ordinary((data[:-1].translate(inside) + data[-1:].translate(at_end)).decode())

    return encode


class PieceIds(dict):
    """Packed ids of a piece of text between blanks. Each piece is encoded when first met.

    The tokenizer drops white space and never builds a token over it, so a text's ids are those of its pieces.
    """

    def __init__(self, definition: str, width: int, limit: int = 700_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.latin, self.kind, self.limit = Tokenizer.from_str(definition), latin_merges(definition), "HI"[width // 4], limit

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.kind}", *ids)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if len(piece) > 1 and piece[-1] in ".," and LATIN_WORD.fullmatch(piece, 0, len(piece) - 1):
            ids = self[piece[:-1]] + self[piece[-1]]  # a mark after a letter is a token of its own
        elif self.latin and LATIN_WORD.fullmatch(piece):
            ids = self.pack(self.latin(piece.lower()))
        else:
            ids = self.pack(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        self[piece] = ids
        return ids


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and offset so that checksums of data that holds checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack(LENGTH, len(payload))
    return b"".join((length, struct.pack(CHECK, masked_crc(length)), payload, struct.pack(CHECK, masked_crc(payload))))


def read_frames(stream) -> Iterator[bytes]:
    """The payloads of a data file in order; raises on a record that is cut off or damaged."""
    while head := stream.read(12):
        if len(head) < 12 or struct.unpack(CHECK, head[8:])[0] != masked_crc(head[:8]):
            raise ValueError("damaged record length")
        n = struct.unpack(LENGTH, head[:8])[0]
        body = stream.read(n + 4)
        if len(body) < n + 4 or struct.unpack(CHECK, body[n:])[0] != masked_crc(body[:n]):
            raise ValueError("damaged record")
        yield body[:n]


def record_at(stream, offsets: np.ndarray, i: int) -> bytes:
    """Payload number ``i`` of a data file, found through its offset index."""
    stream.seek(int(offsets[i]))
    return next(read_frames(stream))


def unpack(payload: bytes) -> tuple[int, np.ndarray]:
    """Document id and token ids (u32) of a payload."""
    doc_id, width = struct.unpack(HEAD, payload[:struct.calcsize(HEAD)])
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(HEAD)).astype("<u4")


def write_token_records(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2,
                        docs_per_file: int = 22_000) -> DataFrame:
    """Encode every text, append ``end_id`` and write the records in ascending ``doc_id`` order.

    Returns one row per data file: file number, documents and ids in it. Null texts are written as
    empty ones, so each document has a record; repeated rows are written each, those without an id first, under ``NO_ID``. Other columns are not
    read. A task writes under a name of its own and renames at its end, so a repeated task leaves one
    whole file. An empty table gives no files.
    """
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) <= 65536 else 4
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        end = end_id.to_bytes(width, "little")
        ids_of = PieceIds(definition.value, width).__getitem__
        number = TaskContext.get().partitionId()
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        name, own = f"{path}/records-{number:06d}", f"{path}/_{uuid.uuid4().hex}"
        offsets, at, n_ids = [], 0, 0
        with system.open_output_stream(own + ".bin") as out:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].fillna(""), strict=True):
                    ids = b"".join(map(ids_of, text.replace("\n", " ").split(" "))) + end
                    record = frame(struct.pack(HEAD, doc_id, width) + ids)
                    out.write(record)
                    offsets.append(at)
                    at += len(record)
                    n_ids += len(ids) // width
        with system.open_output_stream(own + ".idx") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        for end_of_name in (".idx", ".bin"):
            system.move(own + end_of_name, name + end_of_name)
        yield pd.DataFrame({"file": [number], "n_docs": [len(offsets)], "n_ids": [n_ids]})

    files = max(1, -(-docs.count() // docs_per_file))
    written = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
               .mapInPandas(write, "file int, n_docs long, n_ids long"))
    written.write.parquet(f"{folder}/files.parquet")
    return docs.sparkSession.read.parquet(f"{folder}/files.parquet")


def read_token_records(files: DataFrame, folder: str) -> DataFrame:
    """Read the data files back: per document its id, position in the corpus, ids and their checksum."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.where("n_docs > 0").select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = file_system(folder)
        for number, start in (row for b in batches for row in zip(b["file"], b["start"], strict=True)):
            rows = []
            with system.open_input_stream(f"{path}/records-{number:06d}.bin", buffer_size=1 << 20) as stream:
                for payload in read_frames(stream):
                    doc_id, ids = unpack(payload)
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                        rows = []
            yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    n = max(1, files.count())
    return (placed.repartitionByRange(n, "file")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def document_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records in the shared scratch folder and digest them from the files."""
    folder = scratch_location(spark, "token-records")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    files = write_token_records(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return read_token_records(files, folder)
