"""Token counts of whole texts.

Texts are encoded in batches of about equal bytes inside Arrow functions that
return lengths only. A long text is cut at single spaces between two other
characters: this vocabulary family has no piece that reaches over such a space,
so the parts' counts add up to the text's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20
PART_CHARS = 20_000
# The model reads ▁ as a space too.
SAFE_CUT = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


def safe_parts(text: str, size: int = PART_CHARS) -> list[str]:
    """``text`` cut at the first safe space after every ``size`` characters; the spaces cut at are left out."""
    parts, start = [], 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        parts.append(text[start:cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


def check_vocabulary(processor) -> None:
    """Raise unless a single space always starts a new piece, as cutting there needs."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if any("▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError("the vocabulary has pieces that span a space; texts can't be cut there")


def batches(sized: list[tuple[int, str]], most: int = BATCH_BYTES) -> Iterator[list[tuple[int, str]]]:
    """Consecutive runs of (row, text) that hold about ``most`` characters each."""
    batch, held = [], 0
    for row, text in sized:
        if batch and held + len(text) > most:
            yield batch
            batch, held = [], 0
        batch.append((row, text))
        held += len(text)
    if batch:
        yield batch


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's id with ``n_bytes`` (UTF-8) and ``n_tokens`` of its text.

    ``model`` is the content of a sentencepiece model file. No begin, end or
    other special token is added and nothing is truncated. Null and empty texts
    have no tokens; repeated rows are counted each.
    """
    def lengths(batch_rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        check_vocabulary(processor)
        for rows in batch_rows:
            texts = rows.column(1).to_pylist()
            counts = [0] * len(texts)
            parts = [(row, part) for row, body in enumerate(texts) if body for part in safe_parts(body)]
            for batch in batches(parts):
                encoded = processor.encode([part for _, part in batch], num_threads=1)
                for (row, _), ids in zip(batch, encoded):
                    counts[row] += len(ids)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(counts, pa.int64())],
                                             names=["id", "n_bytes", "n_tokens"])

    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), body.alias("body"), F.octet_length(body).cast("long").alias("n_bytes"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lengths, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
