"""Line deduplication over range-partitioned line hashes.

Every line becomes one row of hashes with its document and place.  The rows are
cut into ranges of (line, document) and sorted, so equal lines stand together
and a very common line covers several ranges instead of one task.  Each range
is then streamed once: a run of equal lines shows in how many documents the
line stands and where it stood first.  Only the first and last run of a range
can reach into another one; their counts are added up beforehand, two rows a
range.

The result names no text: each document with lines to lose gets a compressed
bitmap of the lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from temporal_marts.llm.common import checkpointed, stored_tables

LINE = ["high", "low"]
PLACE = ["document", "text_hash", "line"]
ROWS = "high long, low long, document long, text_hash long, line int"
NO_ID = 2**63 - 1


def document_key(id_column: str, text: str) -> list[Column]:
    """``document`` and ``text_hash``, which tell apart different texts under one id.

    Rows without an id come after all others.
    """
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("document"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"),
    ]


def _hashed_lines(min_length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests, places = [], []
            for document, text_hash, body in batch.itertuples(index=False):
                # On bytes, lower() and strip() touch ASCII letters and white space only.
                for line, key in enumerate(body.lower().split(b"\n")):
                    key = key.strip()
                    if len(key.decode("utf-8", "replace")) >= min_length:
                        digests.append(xxhash.xxh3_128_digest(key))
                        places.append((document, text_hash, line))
            hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pd.concat([pd.DataFrame(hashes, columns=LINE), pd.DataFrame(places, columns=PLACE)], axis=1)

    return run


def _starts(rows: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before."""
    return np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)]


def _border_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first and the last line of a range: its documents there, and its first place."""
    runs, before = [], None
    for batch in batches:
        rows = batch.to_numpy()
        if not len(rows):
            continue
        # Two rows are one document's if they agree in all but the line number.
        new = _starts(rows[:, :4])
        new[0] = before is None or (rows[0, :4] != before).any()
        heads = np.flatnonzero(_starts(rows[:, :2]))
        counts = np.add.reduceat(new.astype(np.int64), heads)
        found = [[*rows[at], n] for at, n in ((heads[0], counts[0]), (heads[-1], counts[-1]))][: min(len(heads), 2)]
        if runs and runs[-1][:2] == found[0][:2]:
            runs[-1][5] += found.pop(0)[5]
        runs = (runs + found)[:1] + (runs + found)[1:][-1:]
        before = rows[-1, :4]
    if runs:
        yield pd.DataFrame(runs, columns=[*LINE, *PLACE, "documents"])


def _lines_to_drop(min_documents: int, keep_first: bool, across: dict[tuple[int, int], tuple]):
    """Streams a sorted range and returns the places of lines that stand in ``min_documents`` or more.

    ``across`` holds the documents and the first place of lines that reach over
    a border.  A line not yet found often enough waits for the next batch, at
    most the lines of ``min_documents`` documents.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = np.empty((0, 5), np.int64)
        common: tuple[int, int] | None = None
        first: tuple = ()
        for batch in batches:
            rows = np.concatenate([waiting, batch.to_numpy()])
            if not len(rows):
                continue
            heads = np.flatnonzero(_starts(rows[:, :2]))
            often = np.add.reduceat(_starts(rows[:, :4]).astype(np.int64), heads) >= min_documents
            places = rows[heads, 2:]
            for at in {0, len(heads) - 1}:
                line = tuple(rows[heads[at], :2].tolist())
                if line in across:
                    documents, *places[at] = across[line]
                    often[at] = documents >= min_documents
                elif line == common:
                    often[at], places[at] = True, first
            sizes = np.diff(np.r_[heads, len(rows)])
            gone = np.repeat(often, sizes)
            if keep_first:
                gone &= (rows[:, 2:] != np.repeat(places, sizes, axis=0)).any(axis=1)
            yield pd.DataFrame(rows[gone, 2:], columns=PLACE)
            last = tuple(rows[-1, :2].tolist())
            common, first = (last, tuple(places[-1])) if often[-1] else (None, ())
            waiting = rows[:0] if often[-1] or last in across else rows[heads[-1] :]

    return run


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def packed(lines: np.ndarray) -> bytes:
        keep = np.ones(int(max(lines)) // 8 * 8 + 8, bool)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(packed)


@F.pandas_udf(StringType())
def kept_lines(texts: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines that a bitmap keeps, joined by line breaks.  Without a bitmap all stay."""

    def cut(body: str | None, bitmap: bytes | None) -> str | None:
        if body is None or bitmap is None:
            return body
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        lines = body.split("\n")
        bits = np.r_[bits[: len(lines)], np.ones(max(len(lines) - len(bits), 0), np.uint8)]
        return "\n".join([line for line, bit in zip(lines, bits.tolist()) if bit])

    return pd.Series([cut(*x) for x in zip(texts, keep)], dtype=object)


def keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``document``, ``text_hash``, ``n_dropped`` and ``keep`` for each text that loses lines.

    Lines are equal if they agree without the white space around them and
    without regard to the case of A to Z.  Lines of ``min_length`` characters
    or more that stand in ``min_documents`` documents are dropped everywhere,
    or everywhere but at their first place, in the order of ids.

    ``keep`` is a compressed bitmap with the highest bit first; lines past its
    end stay.  A NULL text is one empty line.  A repeated row counts as one
    document.
    """
    source = docs.select(*document_key(id_column, text), F.coalesce(text, F.lit("")).cast("binary").alias("body"))
    with stored_tables(docs.sparkSession) as store:
        lines = store(source.mapInPandas(_hashed_lines(min_length), ROWS), "lines")
        ordered = checkpointed(
            lines.repartitionByRange("high", "low", "document", "text_hash").sortWithinPartitions(*LINE, *PLACE)
        )
        across = (
            ordered.mapInPandas(_border_runs, f"{ROWS}, documents long")
            .groupBy(*LINE)
            .agg(F.count("*").alias("ranges"), F.sum("documents").alias("documents"), F.min(F.struct(*PLACE)).alias("first"))
            .filter("ranges > 1")
            .collect()
        )
        known = {(r["high"], r["low"]): (r["documents"], *r["first"]) for r in across}
        dropped = ordered.mapInPandas(
            _lines_to_drop(min_documents, keep_first, known), "document long, text_hash long, line int"
        )
        return checkpointed(
            dropped.groupBy("document", "text_hash")
            .agg(F.collect_set("line").alias("lines"))
            .select("document", "text_hash", F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("keep"))
        )


def without_common_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **rules) -> DataFrame:
    """``docs`` with the lines dropped that ``keep_bitmaps`` finds; all rows and columns stay."""
    bitmaps = keep_bitmaps(docs, id_column=id_column, text=text, **rules)
    document, text_hash = document_key(id_column, text)
    rows = docs.select(F.struct("*").alias("row"), document, text_hash).join(bitmaps, ["document", "text_hash"], "left")
    changed = kept_lines(F.when(F.col("keep").isNotNull(), F.col(f"row.`{text}`")), F.col("keep"))
    return rows.withColumn("changed", changed).select(
        *(
            F.coalesce("changed", f"row.`{c}`").alias(c) if c == text else F.col(f"row.`{c}`").alias(c)
            for c in docs.columns
        )
    )
