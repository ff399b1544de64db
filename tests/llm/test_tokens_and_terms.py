"""Token alignment, source divergence and streamed encoding against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from parcelval.llm import source_divergence, streaming_bpe, token_alignment

SCHEMA = "doc_id long, text string, lang string, source string, n long, p long"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def model(name):
    with open(os.path.join(TOKENIZERS, name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def rows():
    """Null, empty, repeated and very long texts, broken words and signs that a tokenizer changes."""
    rng = random.Random(3)
    words = ["the", "Éa", "naïve", "x2y", "don't", "日本", "𠮷", "ÀB", "  ", "\n", "a\tb", "--", "<s>", "<|endoftext|>", "ﬁ", "42", "\x00"]
    texts = [None, "", " ", "a▁b", "<0x41>", "word", "Word word WORD"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40)]
    texts += [texts[10]] * 4 + ["ab" * 5_000, " ".join(rng.choices(words[:5], k=30_000))]
    return [(i, t, (None, "", "en", "fr")[i % 4 if i % 3 else 2], (None, "s1", "s2")[i % 3], i, i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows + rows[10:12], SCHEMA)


def test_alignment_equals_byte_by_byte_search(docs, rows):
    from sentencepiece import SentencePieceProcessor

    first, second = Tokenizer.from_buffer(model("byte_bpe_50k.json")), SentencePieceProcessor(model_proto=model("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    letters = streaming_bpe.byte_letters()

    def ends(tokens):
        return [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))] if len(tokens) < 500 else None

    def piece(i):
        byte = re.fullmatch("<0x(..)>", second.id_to_piece(i))
        return bytes.fromhex(byte[1]) if byte else second.id_to_piece(i).replace("▁", " ").encode()

    want, linked = {}, Counter()
    for i, text, *_ in rows + rows[10:12]:
        if text and len(text) > 5_000:
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelt_a = [bytes(letters[c] for c in first.id_to_token(x)) for x in a]
        spelt_b = [piece(x) for x in b]
        if b"".join(spelt_a) != b"".join(spelt_b):
            a = b = []
        groups, links, own_a, own_b = [], [], [], []
        ends_a, ends_b = ends(spelt_a), ends(spelt_b)
        for at in range(1, 1 + (ends_a[-1] if a else 0)):
            own_a += [a[k] for k, end in enumerate(ends_a) if end == at]
            own_b += [b[k] for k, end in enumerate(ends_b) if end == at]
            if at in ends_a and at in ends_b:
                groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
                links.append((own_a[-1], own_b[-1]))
                own_a, own_b = [], []
        want[i] = (len(a), len(b), ";".join(groups), links)
        linked.update(links)
    short = docs.where("text IS NULL OR length(text) <= 5000")
    aligned = token_alignment.align_texts(short, model("byte_bpe_50k.json"), model("piece_bpe_32k.model"))
    assert {r["doc_id"]: (r["n_a"], r["n_b"], r["groups"], [(x >> 32, x & 0xFFFFFFFF) for x in r["links"]]) for r in aligned.collect()} == want
    best = Counter()
    for (_, b), n in linked.items():
        best[b] = max(best[b], n)
    rated = token_alignment.rate_links(aligned, token_alignment.count_links(aligned)).collect()
    assert len(rated) == short.count() and "links" not in rated[0]
    for r in rated:
        links = want[r["doc_id"]][3]
        assert (r["n_links"], r["n_best"], r["count_sum"]) == (
            len(links), sum(linked[x] == best[x[1]] for x in links), sum(linked[x] for x in links))


def test_long_texts_are_aligned_whole(docs):
    aligned = token_alignment.align_texts(docs.where("length(text) > 5000"), model("byte_bpe_50k.json"), model("piece_bpe_32k.model"))
    for r in aligned.collect():
        groups = [g.split("|") for g in r["groups"].split(";")]
        assert [sum(g[side].count(",") + 1 for g in groups) for side in (0, 1)] == [r["n_a"], r["n_b"]]
        assert len(groups) == len(r["links"]) > 100


@pytest.mark.parametrize("sizes", [(32, 20_000), (1, 3)])
def test_divergence_equals_exact_arithmetic(docs, rows, monkeypatch, sizes):
    """Also with cells of single groups and three terms, and texts read in small parts."""
    monkeypatch.setattr(source_divergence, "BLOCK_GROUPS", sizes[0])
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", sizes[1])
    counts, found, groups = {}, {}, set()
    for _, text, lang, source, *_ in rows + rows[10:12]:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        groups.add((lang, source))
        counts.setdefault((lang, source), Counter()).update(terms)
        found.setdefault(lang, Counter()).update(set(terms))
    want = set()
    for lang, source in groups:
        kept = [t for t, n in found[lang].items() if n >= 3]
        whole = sum((c for (other, _), c in counts.items() if other == lang), Counter())

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 1) // (sum(c[t] for t in kept) + len(kept)) for t in kept}

        own, of_lang = shares(counts[lang, source]), shares(whole)
        pairs = [(-sum((own[t] - q) ** 2 // q for t, q in shares(counts[lang, other]).items()), other)
                 for other_lang, other in groups if other_lang == lang and other != source]
        terms = [(-((own[t] - of_lang[t]) ** 2 // of_lang[t]), t) for t in kept if counts[lang, source][t] and own[t] > of_lang[t]]
        for part, items in (("pair", pairs), ("term", terms)):
            ordered = sorted(items, key=lambda x: (x[0], x[1].encode()))
            want |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(ordered[:4 if part == "term" else None])}
    got = source_divergence.audit(docs, top=4).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_terms_of_long_texts(monkeypatch):
    monkeypatch.setattr(source_divergence, "PART_CHARS", 7)
    text = "Some made-up TEXT, with añadidos and averyverylongword at its end"
    assert sum(source_divergence.terms_of(text), []) == source_divergence.TERM.findall(text.lower())


@pytest.fixture(scope="module")
def vocabulary():
    return streaming_bpe.Vocabulary(model("byte_bpe_50k.json"))


def test_words_of_any_length_are_final_when_given(vocabulary):
    """Words put together from tokens, so that merges compete; read a few bytes at a time."""
    rng, exact = random.Random(1), Tokenizer.from_buffer(model("byte_bpe_50k.json"))
    tokens = [t for t in (b.decode("utf-8", "ignore") for b in vocabulary.bytes.values()) if t.isalpha()]
    assert 128 < vocabulary.lookahead < 1000
    for i in range(300):
        word = "".join(rng.choices(tokens, k=(3, 60, 400)[i % 3])) if i % 4 else rng.choice(["a", "ab", "é", "the"]) * rng.randrange(1, 900)
        assert list(vocabulary.stream(word.encode(), (1024, 50)[i % 2])) == exact.encode(word, add_special_tokens=False).ids


def test_lookahead_of_a_small_merge_list():
    # "b c" only merges where no d follows; then "a b" and "x a" do, which changes tokens up to three letters back.
    assert streaming_bpe.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b"), ("x", "a")]) == 4
    assert streaming_bpe.sufficient_lookahead([("a", "b")]) == 1 and streaming_bpe.sufficient_lookahead([]) == 0


def test_any_ids_decode_like_the_library(vocabulary):
    rng, exact = random.Random(2), Tokenizer.from_buffer(model("byte_bpe_50k.json"))
    for _ in range(500):
        ids = rng.choices(range(50_300), k=rng.randrange(12))
        assert "".join(streaming_bpe.decode(ids, vocabulary.bytes)) == exact.decode(ids, skip_special_tokens=False)


def test_every_character_is_encoded_like_the_library(vocabulary):
    exact = Tokenizer.from_buffer(model("byte_bpe_50k.json"))
    encoder = streaming_bpe.Encoder(vocabulary, streaming_bpe.word_patterns())
    points = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    for i in range(0, len(points), 1000):
        text = "".join(f"a{x}1 {x}b" for x in points[i:i + 1000])
        assert list(encoder.encode(text)) == exact.encode(text, add_special_tokens=False).ids


def test_texts_come_back(docs, rows):
    file = model("byte_bpe_50k.json")
    exact = Tokenizer.from_buffer(file)
    back = streaming_bpe.decode_tokens(streaming_bpe.encode_texts(docs, file), file).collect()
    assert len(back) == len(rows) + 2
    for r in back:
        text = rows[r["doc_id"]][1] or ""
        assert r["text"] == text and r["ids"] == exact.encode(text, add_special_tokens=False).ids


def test_digests_of_the_jobs(spark, sf0001):
    from parcelval.llm import jobs

    texts = {r["doc_id"]: r["text"] or "" for r in jobs.documents(spark, sf0001).collect()}
    exact = Tokenizer.from_buffer(model("byte_bpe_50k.json"))
    for r in jobs.round_trip_tokens(spark, sf0001).collect():
        ids = exact.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), texts[r["doc_id"]])]
        assert [r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]] == [len(ids), *digests]
    aligned = jobs.align_tokenizers(spark, sf0001).collect()
    assert {r["doc_id"] for r in aligned} == set(texts)
    assert all((r["groups_sha256"] == "") == (r["n_groups"] == 0) for r in aligned)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    aligned = token_alignment.align_texts(nothing, model("byte_bpe_50k.json"), model("piece_bpe_32k.model"))
    assert token_alignment.rate_links(aligned, token_alignment.count_links(aligned)).isEmpty()
    assert source_divergence.audit(nothing).isEmpty()
    assert streaming_bpe.decode_tokens(streaming_bpe.encode_texts(nothing, model("byte_bpe_50k.json")), model("byte_bpe_50k.json")).isEmpty()
