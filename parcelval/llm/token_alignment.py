"""Aligning the tokens that two tokenizers make of the same text.

A dictionary per tokenizer leads from the byte offset where a token ends to its
place. Offsets in both dictionaries cut the two id lists into groups that cover
the same bytes; the two tokens that end a group together are linked. Counted
over the corpus, links tell which token of one vocabulary stands for which of
the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelval.llm.packing import load_encoding

BATCH_ROWS = 200
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class ByteTokenizer:
    """Byte-level ids of ordinary text: special tokens' strings mean nothing."""

    def __init__(self, model: bytes):
        self.model, self.encoding = model, load_encoding(model)
        self.bytes = [self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)]

    def encode(self, text: str) -> list[int]:
        try:
            return self.encoding.encode_ordinary(text)
        except ValueError:
            # Its word pattern gives up on about a million white-space characters in a row.
            from tokenizers import Tokenizer

            exact = Tokenizer.from_buffer(self.model)
            exact.encode_special_tokens = True
            return exact.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """Ids of a sentencepiece model that puts a space before every text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.bytes = [self._spelt(self.processor.id_to_piece(i)) for i in range(self.processor.get_piece_size())]

    @staticmethod
    def _spelt(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


def ends_to_places(ids: list[int], sizes: list[int]) -> dict[int, int]:
    """For every byte offset where a token ends, how many tokens end there or before; ``sizes`` are those of all tokens."""
    return dict(zip(accumulate(map(sizes.__getitem__, ids)), range(1, len(ids) + 1)))


def align(a: list[int], b: list[int], sizes_a: list[int], sizes_b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where the groups end: places in ``a`` and in ``b`` of the offsets that both lists of tokens share."""
    ends_a, ends_b = ends_to_places(a, sizes_a), ends_to_places(b, sizes_b)
    # Dictionaries keep the order of their keys, so the shared ones come out sorted. Places start at 1.
    places = list(map(ends_b.get, ends_a))
    return np.array(list(compress(ends_a.values(), places)), np.int64), np.array(list(filter(None, places)), np.int64)


def spelt_ids(size: int) -> pa.StringArray:
    """All ids below ``size`` as text, first followed by a comma, then by a bar, then by a semicolon."""
    return pa.array([f"{i}{sign}" for sign in ",|;" for i in range(size)])


def spell_groups(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, names: pa.StringArray) -> str:
    """The groups as text, from both lists of ids, where the groups end and ``spelt_ids``."""
    if not len(cuts_a):
        return ""
    held_a, held_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    row_a, row_b = a.copy(), b.copy()
    row_a[cuts_a - 1] += len(names) // 3
    row_b[cuts_b - 1] += len(names) // 3 * 2
    # A token stands behind those of its own list before it and those of the other list's earlier groups.
    rows = np.empty(len(a) + len(b), np.int64)
    rows[np.arange(len(a)) + np.repeat(cuts_b - held_b, held_a)] = row_a
    rows[np.arange(len(b)) + np.repeat(cuts_a, held_b)] = row_b
    # Arrow lays the chosen texts end to end.
    _, ends, letters = names.take(pa.array(rows)).buffers()
    return letters[:int(np.frombuffer(ends, np.int32)[len(rows)]) - 1].to_pybytes().decode()


def align_texts(docs: DataFrame, byte_model: bytes, piece_model: bytes, id_col: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Every row's id with the alignment of its whole text.

    ``byte_model`` is the content of a byte-level ``tokenizers`` JSON file (A),
    ``piece_model`` of a sentencepiece file (B). Adds the numbers of tokens
    ``n_a`` and ``n_b``, ``groups`` as text (``a1,a2|b1;a3|b2,b3``) and
    ``links``, the pair of ids that ends each group: A's in the upper 32 bits,
    B's in the lower. Null and empty texts, and those that a tokenizer doesn't
    give back byte for byte, have no tokens. Repeated rows are aligned each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteTokenizer(byte_model), PieceTokenizer(piece_model)
        sizes_a, sizes_b = list(map(len, first.bytes)), list(map(len, second.bytes))
        names = spelt_ids(max(len(sizes_a), len(sizes_b)))
        for rows in batches:
            for at in range(0, rows.num_rows, BATCH_ROWS):
                some = rows.slice(at, BATCH_ROWS)
                n_a, n_b, groups, links, ends = [], [], [], [np.empty(0, np.int64)], [0]
                bodies = [body or "" for body in some.column(1).to_pylist()]
                for body, b in zip(bodies, second.encode_all(bodies)):
                    a = first.encode(" " + body) if body else []
                    want = (" " + body).encode() if body else b""
                    if first.encoding.decode_bytes(a) != want or b"".join(map(second.bytes.__getitem__, b)) != want:
                        a, b = [], []
                    cuts_a, cuts_b = align(a, b, sizes_a, sizes_b)
                    ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
                    groups.append(spell_groups(ids_a, ids_b, cuts_a, cuts_b, names))
                    n_a.append(len(a))
                    n_b.append(len(b))
                    links.append((ids_a[cuts_a - 1] << 32) + ids_b[cuts_b - 1])
                    ends.append(ends[-1] + len(cuts_a))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(links)))],
                    names=["id", "n_a", "n_b", "groups", "links"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("body"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, n_a long, n_b long, groups string, links array<long>").withColumnRenamed("id", id_col)


def count_links(aligned: DataFrame) -> DataFrame:
    """Every ``link`` that occurs, how often (``n``), and whether it is the ``best`` of its token of B, ties included."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    same = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    return counts.withColumn("best", F.col("n") == F.max("n").over(same))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    ``counts`` is sent to every task. It is small whatever the corpus: of two
    tokens that end together one is the other's ending, so the vocabularies'
    tokens have no more such pairs than about twice as many as they have bytes.
    """
    table = counts.select("link", "n", "best").toArrow().sort_by("link")
    known, n, best = (table.column(c).to_numpy() for c in table.column_names)
    others = [c for c in aligned.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            links = rows.column("links")
            ends = links.offsets.to_numpy()
            found = np.searchsorted(known, links.values.to_numpy(zero_copy_only=False))
            totals = [np.concatenate(([0], np.cumsum(values)))[ends] for values in (best[found], n[found])]
            added = [np.diff(x).astype(np.int64) for x in (ends, *totals)]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), *map(pa.array, added)],
                                             names=[*others, "n_links", "n_best", "count_sum"])

    fields = T.StructType([*aligned.select(*others).schema.fields,
                           *(T.StructField(c, T.LongType()) for c in ("n_links", "n_best", "count_sum"))])
    return aligned.select(*others, "links").mapInArrow(run, fields)

