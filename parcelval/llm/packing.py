"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two
that add up to n, the largest one repeated. Pieces of equal length share a
bucket and each is a sequence of its own, so no sequence crosses documents and
none needs padding; a batch is filled from one bucket.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelval.session import cut_lineage

LONGEST = 1024
END_OF_TEXT = 0
# How byte-level vocabularies of this family split a text into words before they merge.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two up to ``longest``, in falling order, that add up to ``tokens``."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in range(longest.bit_length() - 2, -1, -1) if rest >> bit & 1]


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes."""
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(model: bytes):
    """A ``tiktoken`` encoding that gives the ids of a byte-level ``tokenizers`` JSON file.

    Both libraries agree where merges are ranked by id, words are split alike
    and texts aren't normalised; anything else is an error.
    """
    import tiktoken

    parsed = json.loads(model)
    vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    splitter = parsed["pre_tokenizer"] or {}
    if (merged != sorted(merged) or parsed["normalizer"] or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space") or not splitter.get("use_regex", True)):
        raise ValueError("not a byte-level vocabulary with merges ranked by id")
    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(map(letters.__getitem__, piece)): i for piece, i in vocabulary.items() if piece not in special}
    return tiktoken.Encoding("documents", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids, as ``tokenizers`` does but faster."""

    def __init__(self, model: bytes):
        self.model = model
        self.encoding = load_encoding(model)

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_buffer(self.model)

    def encode(self, text: str) -> bytes:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            # About a million whitespace characters in a row are too many for its word pattern.
            return b"".join(i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids)


def cut_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text: str = "text",
                  longest: int = LONGEST) -> DataFrame:
    """One row per piece: the id, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    ``model`` is the content of a ``tokenizers`` JSON file. Every text is
    encoded whole and followed by the end-of-text id; null counts as empty, so
    every row of ``docs`` gives at least one piece. ``ids`` holds the piece's
    ids as little-endian unsigned 32-bit integers.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest piece must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(model)
        end = END_OF_TEXT.to_bytes(4, "little")
        for rows in batches:
            for at in range(0, rows.num_rows, 500):
                some = rows.slice(at, 500)
                row, starts, lengths, totals, ids = [], [], [], [], []
                for i, body in enumerate(some.column(1).to_pylist()):
                    encoded = encoder.encode(body or "") + end
                    start = 0
                    for length in piece_lengths(len(encoded) // 4, longest):
                        row.append(i)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(len(encoded) // 4)
                        ids.append(encoded[4 * start:4 * (start + length)])
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(row, pa.int32())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("body"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start long, length long, doc_tokens long, ids binary"
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def bucket_by_length(pieces: DataFrame) -> DataFrame:
    """Number the sequences bucket by bucket, each piece being one sequence.

    Adds ``sequence_id`` and ``offset`` (always 0). Rows are range-sorted by
    length; a bucket that holds most pieces is spread over many tasks.
    """
    written = cut_lineage(pieces.withColumn("_spread", F.monotonically_increasing_id()))
    return (written.repartitionByRange("length", "_spread").sortWithinPartitions("length", "_spread")
            .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
            .drop("_spread"))


def store_by_length(pieces: DataFrame) -> DataFrame:
    """Write the pieces once, each length in its own folder, and read them back as sequences.

    Adds ``sequence_id`` and ``offset`` as ``bucket_by_length`` does, but moves
    no ids between tasks.
    """
    numbered = pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return cut_lineage(numbered, "length")
