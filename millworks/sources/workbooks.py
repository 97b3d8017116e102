"""Workbook folders: every ``.xlsx`` file of a folder decoded on the executors.

Files are read with Spark's ``binaryFile`` source and decoded by ``mapInPandas`` with the standard
library (an ``.xlsx`` file is a zip of XML parts), so the files are spread over tasks and never pass
through the driver. An unreadable file yields one row carrying its error instead of failing the job.
"""
from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
ROW_SCHEMA = "path string, sheet string, row_number int, cells array<string>, error string"
PARSE_FAILED = "<PARSE FAILED>"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def decode_xlsx(data: bytes, sheet: str | None = None) -> tuple[str, list[tuple[int, list[str | None]]]]:
    """(sheet name, numbered rows of cell text) of one sheet of an ``.xlsx`` file (by default the first that isn't
    hidden). Blank rows may be absent, so each row keeps the number it has in the sheet."""
    z = zipfile.ZipFile(io.BytesIO(data))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = [(s.get("name"), s.get(f"{{{_NS['r']}}}id")) for s in wb.find("m:sheets", _NS)
              if sheet is not None or s.get("state", "visible") == "visible"]
    name, rid = next((s for s in sheets if sheet is None or s[0] == sheet), (None, None))
    if name is None:
        raise ValueError(f"no sheet {sheet!r}")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels if r.get("Id") == rid).lstrip("/")
    target = target if target.startswith("xl/") else f"xl/{target}"
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    rows: list[tuple[int, list[str | None]]] = []
    for row in ET.fromstring(z.read(target)).iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind, v = c.get("t"), c.find("m:v", _NS)
            if kind == "s" and v is not None:
                val = shared[int(v.text)]
            elif kind == "inlineStr":
                val = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                val = v.text if v is not None else None
            cells[_col_index(c.get("r"))] = val
        width = max(cells) + 1 if cells else 0
        number = int(row.get("r") or (rows[-1][0] + 1 if rows else 1))
        rows.append((number, [cells.get(i) for i in range(width)]))
    return name, rows


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx", sheet: str | None = None) -> DataFrame:
    """One row per worksheet row of every matching workbook: path, sheet, row number, cell texts.

    Hidden files (names starting with '.' or '~$') are skipped.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
             .where(~F.regexp_extract("path", r"([^/]+)$", 1).rlike(r"^(\.|~\$)")).select("path", "content"))

    def decode(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    name, rows = decode_xlsx(bytes(content), sheet)
                    out += [(path, name, number, cells, None) for number, cells in rows]
                except Exception as exc:
                    out.append((path, None, 0, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "sheet", "row_number", "cells", "error"])

    return files.mapInPandas(decode, ROW_SCHEMA)


def ingest_folder(spark: SparkSession, folder: str, key: str, skip: int = 0, glob: str = "*.xlsx",
                  sheet: str | None = None) -> DataFrame:
    """Union of a folder's workbooks as (file, row_number, fields map) rows.

    Per file, ``skip`` banner rows are dropped and the next row is the header (a repeated name
    gets a numeric suffix, a column without a name its number). Rows with a blank ``key`` field are dropped; an unreadable file gives
    one row whose key field is ``<PARSE FAILED> <file name>``.
    """
    rows = read_workbooks(spark, folder, glob, sheet).withColumn("file", F.regexp_extract("path", r"([^/]+)$", 1))
    failed = rows.where(F.col("error").isNotNull()).select(
        "file", F.lit(0).alias("row_number"),
        F.create_map(F.lit(key), F.concat(F.lit(PARSE_FAILED + " "), F.col("file")), F.lit("error"), F.col("error")).alias("fields"))
    ok = rows.where(F.col("error").isNull())
    widest = ok.groupBy("path").agg(F.max(F.size("cells")).alias("width"))
    first = ok.where(F.col("row_number") == skip + 1).join(widest, "path").select(
        "path", F.concat("cells", F.array_repeat(F.lit(None).cast("string"), F.col("width") - F.size("cells"))).alias("cells"))
    header = first.select(
        "path", F.transform("cells", lambda c, i: F.coalesce(F.trim(c), F.concat(F.lit("column"), (i + 1).cast("string")))).alias("h"))
    # a repeated header name gets a numeric suffix
    header = header.select("path", F.transform("h", lambda c, i: F.when(
        F.size(F.filter(F.slice("h", 1, i), lambda x: x == c)) > 0,
        F.concat(c, F.lit("_"), (F.size(F.filter(F.slice("h", 1, i), lambda x: x == c)) + 1).cast("string"))).otherwise(c)).alias("header"))
    body = ok.where(F.col("row_number") > skip + 1).join(header, "path", "inner")
    n = F.least(F.size("header"), F.size("cells"))
    fields = F.map_from_arrays(F.slice("header", 1, n), F.slice("cells", 1, n))
    body = body.select("file", "row_number", fields.alias("fields")).where(F.trim(F.col("fields")[key]) != "")
    return body.unionByName(failed)
