"""Byte-pair encoding as a stream: ids leave as soon as no later text can change them.

What follows a token can change it only through a chain of merges that reach to
the left, each applied after the one before it. The longest such chain of a
merge list is its sufficient lookahead: tokens that end so many bytes before
the end of what has been read are final. However long a word is, no more than
a window and the lookahead of it are merged at a time. Decoding feeds the ids'
bytes to a state machine that holds back unfinished characters.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelval.llm.packing import byte_letters

WINDOW_BYTES = 1024
SCANNED_BYTES = 48
NEVER = (1 << 62, -1)
MEMO_WORDS = 1 << 18
LONGEST_MEMO = 64
DECODED_IDS = 1 << 16
BATCH_ROWS = 500
ASTRAL = re.compile("[\U00010000-\U0010ffff]")


@lru_cache(maxsize=1)
def word_patterns() -> tuple[str, str]:
    """How this vocabulary family splits texts into words, for texts without and with characters beyond U+FFFF.

    Letters, numbers and white space are those of the ``tokenizers`` library,
    whose Unicode tables are newer or older than Python's.
    """
    from tokenizers import Regex
    from tokenizers.normalizers import Replace

    points = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)

    def members(kind: str, last: int) -> str:
        ranges = []
        for c in map(ord, Replace(Regex(f"[^{kind}]+"), "").normalize_str(points)):
            if ranges and ranges[-1][1] == c - 1:
                ranges[-1][1] = c
            elif c <= last:
                ranges.append([c, c])
        return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in ranges)

    def pattern(last: int) -> str:
        letter, number, space = (members(kind, last) for kind in (r"\p{L}", r"\p{N}", r"\s"))
        return (rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                rf"|[{space}]+(?![^{space}])|[{space}]+")

    return pattern(0xFFFF), pattern(0x10FFFF)


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many bytes before the end of the text read so far a token has to end to be final.

    ``merges`` are in the order they are applied, a letter per byte. Where a
    merge of (u, v) happens with one continuation and not with another, the
    texts' tokens differ from the start of u on. Only a later merge whose right
    side begins with u carries that further left. ``reach`` holds, for every
    token, the longest way that such later merges go from its start.
    """
    first = {}
    for left, right in merges:
        if left + right in first:
            raise ValueError(f"two merges make {left + right!r}")
        first[left + right] = left
    reach, longest = {}, 0
    for left, right in reversed(merges):
        way = len(left) + reach.get(left, 0)
        longest = max(longest, way)
        while right is not None:
            reach[right] = max(way, reach.get(right, 0))
            right = first.get(right)
    return longest


class Vocabulary:
    """Tokens and merges of a byte-level ``tokenizers`` JSON file."""

    def __init__(self, model: bytes):
        parsed = json.loads(model)
        ids, splitter = parsed["model"]["vocab"], parsed["pre_tokenizer"] or {}
        added = parsed["added_tokens"]
        if (parsed["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space")
                or not splitter.get("use_regex", True) or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("not a byte-level vocabulary that splits texts into words")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parsed["model"]["merges"]]
        letters = byte_letters()
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.byte_ids = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda pair: pair[1])]
        self.special = {token["content"]: token["id"] for token in added}
        self.bytes = {i: bytes(map(letters.__getitem__, token)) for token, i in ids.items() if token not in self.special}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}

    def merge(self, data: bytes) -> list[int]:
        """The ids of ``data``: the earliest merge of the list is applied first, the leftmost of equals."""
        ids = [self.byte_ids[b] for b in data]
        return self._merge_by_scans(ids) if len(ids) <= SCANNED_BYTES else self._merge_by_queue(ids)

    def _merge_by_scans(self, ids: list[int]) -> list[int]:
        """Looks through all pairs for every merge: faster for a few bytes."""
        find = self.merges.get
        found = [find(pair, NEVER) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) is not NEVER:
            i = found.index(best)
            ids[i:i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = find((ids[i - 1], ids[i]), NEVER)
            if i < len(found):
                found[i] = find((ids[i], ids[i + 1]), NEVER)
        return ids

    def _merge_by_queue(self, ids: list[int]) -> list[int]:
        """Keeps the possible merges in a queue: time grows little faster than the text."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges = self.merges
        queue = [(*found, i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if (found := merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            _, new, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                if found := merges.get((new, ids[after[i]])):
                    heapq.heappush(queue, (*found, i, (new, ids[after[i]])))
            if before[i] >= 0 and (found := merges.get((ids[before[i]], new))):
                heapq.heappush(queue, (*found, before[i], (ids[before[i]], new)))
        return [i for i in ids if i >= 0]

    def stream(self, word: bytes, window: int = WINDOW_BYTES) -> Iterator[int]:
        """The ids of one word, each given once it is final."""
        held, at = b"", 0
        while at < len(word):
            held += word[at:at + window]
            at += window
            final = len(held) - self.lookahead if at < len(word) else len(held)
            done = 0
            for i in self.merge(held):
                if done + len(self.bytes[i]) > final:
                    break
                done += len(self.bytes[i])
                yield i
            held = held[done:]


class Encoder(dict):
    """Encodes whole texts; remembers the ids of the short words met last, a bounded number of them."""

    def __init__(self, vocabulary: Vocabulary, patterns: tuple[str, str]):
        super().__init__()
        self.vocabulary, self.earlier = vocabulary, {}
        self.near, self.far = map(re.compile, patterns)
        contents = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, contents))})" if contents else "(?!)")

    def __missing__(self, word: str):
        ids = self.earlier.get(word)
        if ids is None:
            data = word.encode()
            if len(data) > LONGEST_MEMO:
                return self.vocabulary.stream(data)
            ids = tuple(self.vocabulary.merge(data))
        if len(self) >= MEMO_WORDS:
            self.earlier = self.copy()
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> Iterator[int]:
        """The ids of ``text`` in order; special tokens' strings give their ids."""
        pattern = self.far if ASTRAL.search(text) else self.near
        for part in self.special.split(text) if self.special.search(text) else [text]:
            if part in self.vocabulary.special:
                yield self.vocabulary.special[part]
            else:
                yield from chain.from_iterable(map(self.__getitem__, map(re.Match.group, pattern.finditer(part))))


def decode(ids: Iterator[int], token_bytes: dict[int, bytes]) -> Iterator[str]:
    """The text of ``ids`` in parts; ids without a token are skipped, broken characters read as U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    ids = iter(ids)
    while some := list(islice(ids, DECODED_IDS)):
        yield machine.decode(b"".join([token_bytes.get(i, b"") for i in some]))
    yield machine.decode(b"", True)


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's id with ``ids``, the tokens of its whole text.

    ``model`` is the content of a ``tokenizers`` JSON file with a byte-level
    vocabulary; ids are those that the library gives without added special
    tokens. Null and empty texts have no tokens; repeated rows are encoded each.
    """
    patterns = word_patterns()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(model), patterns)
        for rows in batches:
            for at in range(0, rows.num_rows, BATCH_ROWS):
                some = rows.slice(at, BATCH_ROWS)
                ids, ends = array("i"), [0]
                for body in some.column(1):
                    ids.extend(encoder.encode(body.as_py() or ""))
                    ends.append(len(ids))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
                yield pa.RecordBatch.from_arrays([some.column(0), lists], names=["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("body"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode_tokens(tokens: DataFrame, model: bytes, id_col: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``id_col`` and ``ids`` of every row with ``text``, what the ids spell; null ids spell nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = Vocabulary(model).bytes
        for rows in batches:
            for at in range(0, rows.num_rows, BATCH_ROWS):
                some = rows.slice(at, BATCH_ROWS)
                texts = ["".join(decode(row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else [], token_bytes))
                         for row in some.column(1)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], names=["id", "ids", "text"])

    rows = tokens.select(F.col(id_col).alias("id"), F.col(ids).alias("ids"))
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {id_type}, ids array<int>, text string")
            .select(F.col("id").alias(id_col), F.col("ids").alias(ids), "text"))
