"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelval.llm import (
    curriculum,
    exact_dedup,
    host_rules,
    jaccard_join,
    jobs,
    line_dedup,
    packing,
    sharding,
    surrogates,
    token_counts,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row long, `_key` string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Plain, null, empty, blank, repeated, near-equal and very long texts."""
    rng = random.Random(5)
    out = [None, "", " \t\n ", "one two", "OneÉ two  three", "a b c a b c a b c\nline\nline\n\n"]
    out += [sentence(rng, rng.randrange(20, 120)) for _ in range(40)]
    base = sentence(rng, 100).split()
    for i in range(12):
        words = list(base)
        words[rng.randrange(100)] = f"changed{i}"
        out.append(" ".join(words))
    out += [out[10]] * 6 + [out[11].upper()] + [sentence(rng, 30_000)]
    footer = "This made-up footer line stands under many of the test documents"
    return out + [f"{sentence(rng, 20)}\n  {footer.upper() if i % 2 else footer} " for i in range(7)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def model(name):
    with open(os.path.join(TOKENIZERS, name), "rb") as file:
        return file.read()


def test_new_shard_only_takes(docs, texts):
    rows = sharding.shard_plan(docs, sharding.even_tree(16)).collect()
    assert len(rows) == len(texts)
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows)
    for shard, n in Counter(r["shard"] for r in rows).items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))


def test_heavier_subtree_confines_movement(spark):
    tree = sharding.even_tree(16)
    heavy = {**tree, 0: {**tree[0], 0: {0: 3.0, 1: 1.0}}}
    keys = spark.range(5000)
    old = {r["id"]: r for r in sharding.place(keys, "id", tree).collect()}
    moved = [r for r in sharding.place(keys, "id", heavy).collect() if r["shard"] != old[r["id"]]["shard"]]
    assert moved and all(r["region"] == 0 for r in moved)


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_groups(docs, texts, bits):
    """With 3-bit keys nearly all texts collide and have to be told apart by their bytes."""
    found = {r["doc_id"]: r for r in exact_dedup.match_copies(docs, capacity=4, bits=bits).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(ids), len(ids), i == max(ids))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs.unionByName(docs), capacity=4, bits=bits)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_directory_holds_to_its_capacity(docs):
    index = exact_dedup.build_index(docs, capacity=4)
    assert index.groupBy("local_depth", "bucket").count().agg(F.max("count")).first()[0] <= 4


def test_rows_find_their_entry_through_the_directory(docs):
    index, slots, depth = exact_dedup.index_and_directory(docs, capacity=4)
    keys = docs.select(exact_dedup.hash_key(F.coalesce("text", F.lit(""))).alias("key")).distinct()
    place = ["local_depth", "bucket", "key"]
    assert depth > 0 and exact_dedup.find_buckets(keys, slots, depth).select(place).exceptAll(index.select(place)).isEmpty()
    plan = exact_dedup.match_copies(docs, capacity=4)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, .*bucket#\d+L? = bucket#\d+", plan)


def test_similar_groups(docs, texts):
    sets = []
    for t in texts:
        words = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    got = {r["doc_id"]: r for r in jaccard_join.similar_groups(docs).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == part
    assert [got[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))


def test_crowded_shingles_of_a_text_in_two_slices(spark):
    """Each slice crowds another passage of the text that both begin with; none may be lost, whatever arrives first."""
    rng = random.Random(7)
    passages = [sentence(rng, 60, 10**6) for _ in range(2)]
    both = " ".join(passages)
    rows = [(t,) for passage in passages for t in [both, *(f"{passage} {sentence(rng, 5, 10**6)}" for _ in range(40))]]
    slices = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "body string")
    dealt = slices.mapInArrow(jaccard_join._deal(2), "range long, low binary, high binary, sizes binary, nodes binary").toArrow()
    want = jaccard_join.shingle_sets([both])[0]
    node, found = jaccard_join._node(want), []
    for key in set(dealt["range"].to_pylist()):
        blobs = [i for i, k in enumerate(dealt["range"].to_pylist()) if k == key]
        found.append(jaccard_join._find_shared(2)(dealt.take(blobs[::-1] if key >> 2 else blobs)))
    shared = pa.concat_tables(found)
    gathered = jaccard_join._gather(shared.filter(pc.equal(shared["bucket"], node & 3))).to_pylist()
    held = next(r["tokens"] for r in gathered if r["node"] == node)
    assert len(held) == len(set(held))
    assert len(held) >= 2 * 56 and len(want) == 116


def test_mix_meets_its_targets(docs):
    sized = docs.select("doc_id", "source", curriculum.word_count(F.col("text")).alias("size"))
    rows = curriculum.schedule(sized).collect()
    total, sources = sum(r["size"] for r in rows), {r["source"]: r for r in rows}
    assert abs(sum(r["target"] for r in sources.values()) - total) < 1e-6 * total
    assert all(r["target"] <= 3 * r["source_size"] + 1e-6 for r in sources.values())
    assert all(0 <= t <= 1 for r in rows for t in r["times"]) and all(r["taken"] <= 3 * r["size"] for r in rows)
    for source, r in sources.items():
        own = [x for x in rows if x["source"] == source]
        assert abs(sum(x["taken"] for x in own) - r["target"]) <= max(x["size"] for x in own)
    assert curriculum.schedule(sized).exceptAll(curriculum.schedule(sized.repartition(5))).isEmpty()


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    """Sizes with ties, made up: the excess of capped sources is shared again until none is above its cap."""
    rng = random.Random(seed)
    sizes = [100] * 4 if seed == 0 else [rng.choice([0, 1, 10, 10, 20, 50, 500]) for _ in range(rng.randrange(1, 12))]
    names = [None if i == len(sizes) - 1 else f"s{i:02}" for i in range(len(sizes))]
    weights, capped = [(5, 2, 1)[i % 3] for i in range(len(sizes))], set()
    while True:
        left = sum(sizes) - sum(3 * sizes[i] for i in capped)
        level = left / (sum(w for i, w in enumerate(weights) if i not in capped) or 1)
        want = [3 * n if i in capped else w * level for i, (n, w) in enumerate(zip(sizes, weights))]
        above = {i for i, n in enumerate(sizes) if want[i] > 3 * n + 1e-9}
        if not above:
            break
        capped |= above
    got = {r["source"]: r["target"] for r in curriculum.source_targets(
        spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")).collect()}
    assert [got[name] for name in names] == pytest.approx(want)


def test_quality_measures(docs, texts):
    got = {r["doc_id"]: r for r in host_rules.judge(host_rules.measure(docs)).collect()}
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (t or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_bad_host_loses_all_documents(spark):
    rows = [(f"h{h}", (h == 0 and i > 2) or i == 0) for h in range(10) for i in range(40)] + [("tiny", True)]
    hosts = {r["source"]: r for r in host_rules.host_verdicts(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()}
    assert [h for h, r in hosts.items() if r["host_failed"]] == ["h0"] or hosts["tiny"]["failure_rate"] < 1
    assert hosts["h0"]["host_failed"] and not hosts["h1"]["host_failed"]


def test_packing_round_trip(docs, texts):
    whole = Tokenizer.from_buffer(model("byte_bpe_50k.json"))
    pieces = {}
    for r in packing.bucket_by_length(packing.cut_documents(docs, model("byte_bpe_50k.json"))).collect():
        assert r["length"] & (r["length"] - 1) == 0 and r["length"] <= 1024 and len(r["ids"]) == 4 * r["length"]
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["ids"]))
    for i, t in enumerate(texts):
        ids = whole.encode(t or "", add_special_tokens=False).ids + [0]
        assert b"".join(ids for _, ids in sorted(pieces[i])) == b"".join(n.to_bytes(4, "little") for n in ids)


def test_text_encoder_agrees_with_tokenizers():
    """Every code point, special strings and long runs, made up for this test."""
    file = model("byte_bpe_50k.json")
    encoder, exact = packing.TextEncoder(file), Tokenizer.from_buffer(file)
    points = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{x}1 {x}b" for x in points[i:i + 1000]) for i in range(0, len(points), 1000)]
    texts += ["", "x <|endoftext|> y<|endoftext|>  ", "it's  we'll\n\n  'tis ", "a" * 100_000, " " * 1_500_000 + "a"]
    for text in texts:
        ids = exact.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_token_counts(docs, texts):
    from sentencepiece import SentencePieceProcessor

    whole = SentencePieceProcessor(model_proto=model("piece_bpe_32k.model"))
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, model("piece_bpe_32k.model")).collect()}
    assert [got[i] for i in range(len(texts))] == [len(whole.encode(t or "")) for t in texts]


@pytest.mark.parametrize("end", ["a▁ 1 b", "a ▁1 b", "a▁ ▁the b"])
def test_no_cut_beside_the_sign_read_as_a_space(end):
    from sentencepiece import SentencePieceProcessor

    whole = SentencePieceProcessor(model_proto=model("piece_bpe_32k.model"))
    text = "w " * (token_counts.PART_CHARS // 2) + end
    parts = token_counts.safe_parts(text)
    assert len(parts) == 2 and sum(map(len, whole.encode(parts))) == len(whole.encode(text))


def test_repeated_lines_stay_once(docs, texts):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate({c: c + 32 for c in range(65, 91)})

    holders = {}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    last = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        stay = [line for line in lines if last.get(key(line), i) == i]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(stay), len(lines), len(lines) - len(stay))


def test_batches_of_lines_start_and_update_entries(spark):
    rng = random.Random(8)
    runs, held = line_dedup.LineRuns(fan_out=2), {}
    for batch in range(5):
        pairs = {(rng.randrange(12 * (batch + 1)), batch * 10 + rng.randrange(10)) for _ in range(25)} if batch != 2 else set()
        lines = spark.createDataFrame(sorted(pairs), "line long, id long")
        new = {r["line"] for r in runs.unseen(lines).collect()} if held else {line for line, _ in pairs}
        assert new == {line for line, _ in pairs} - set(held)
        runs.add(lines)
        for line, i in pairs:
            held.setdefault(line, set()).add(i)
        # However many batches hold a line, one entry stands for it.
        assert sorted(r["line"] for r in runs.entries().collect()) == sorted(held)
    assert len(runs.runs()) < 5
    got = {r["line"]: (r["documents"], r["last_id"]) for r in runs.merged().collect()}
    assert got == {line: (len(ids), max(ids)) for line, ids in held.items()}


def test_surrogates_keep_form_and_identity(spark):
    # All personal data here is made up for the test.
    rows = [(1, "Frau Muster, anna.b@mail.example.com, +1 (017) 555-7713 and 10.20.30.40"), (2, "Again anna.b@mail.example.com"),
            (3, "card 4087441028983991, other ben.c@mail.example.com"), (4, "version 3.0 of 2024"), (5, None), (6, "")]
    got = {r["doc_id"]: r for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    mail = re.compile(r"\S+@\S+\.com")
    assert mail.search(got[1]["text"])[0] == mail.search(got[2]["text"])[0] != mail.search(got[3]["text"])[0]
    assert re.match(r"Frau [A-Z][a-z]+na, \w+\.\w@\S+, \+1 \(\d{3}\) \d{3}-\d{4} and (\d+\.){3}\d+$", got[1]["text"])
    assert [got[i]["text"] for i in (4, 5, 6)] == ["version 3.0 of 2024", None, ""]
    assert [got[i]["n_replaced"] for i in range(1, 7)] == [4, 1, 2, 0, 0, 0]


def test_whole_names_and_national_numbers_are_replaced(spark):
    # All names and numbers here are made up for the test.
    names = ["Mr John Smith", "Mr Smith", "Mrs. Mary O'Brien", "Mr McDonald", "Frau Anna-Lena von der Muster", "Herr Dr. Jean-luc d'Arbo",
             "Ms J. R. Muster", "господин Иван Примеров"]
    numbers = ["(555) 123-4567", "555-123-4567", "1-555-123-4567", "030 1234567", "(0171) 555 77 13", "01.23.45.67.89", "8 (495) 123-45-67"]
    plain = ["on 01.02.2024 12:30", "0.123456789 of 1 000 000", "2024-01-15", "ISBN 978-3-16-148410-0", "01/02/24 03/04/24"]
    rows = [(i, f"so {t}'s and {t}.") for i, t in enumerate(names)] + [(100 + i, f"call {t}, now") for i, t in enumerate(numbers)]
    rows += [(200 + i, t) for i, t in enumerate(plain)] + [(300, "Mr Smith Mrs Muster")]
    got = {r["doc_id"]: r for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    for i, name in enumerate(names):
        first, again = re.fullmatch(r"so (.*)'s and (.*)\.", got[i]["text"]).groups()
        assert first == again and got[i]["n_replaced"] == 2
        old = {w for w in re.findall(r"\w{3,}", name)[1:] if w not in ("von", "der")}
        assert not old & set(re.findall(r"\w+", first)), first
        assert re.sub(r"\w+", "w", first) == re.sub(r"\w+", "w", name)
    assert got[0]["text"].split("'")[0].split()[-1] == got[1]["text"].split("'")[0].split()[-1]
    for i, number in enumerate(numbers):
        new = got[100 + i]["text"][5:-5]
        assert got[100 + i]["n_replaced"] == 1 and new != number and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", number)
    assert [got[200 + i]["text"] for i in range(len(plain))] == plain
    assert got[300]["n_replaced"] == 2


def test_colliding_surrogates_are_drawn_again(spark):
    # Made-up names; a first draw has 65,536 names to choose from, so some of 3,000 collide.
    found = spark.range(3000).select(F.concat(F.lit("Frau A"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("entity"))
    new = {r["entity"]: r["surrogate"] for r in surrogates.redraws(found, "k").collect()}
    final = [new.get(r["entity"], r["s"]) for r in found.select("entity", surrogates.surrogate(F.col("entity"), "k").alias("s")).collect()]
    assert new and len(set(final)) == 3000


def test_a_surname_keeps_its_surrogate_after_a_collision(spark):
    # Made-up surnames, each once alone and once behind a first name or an initial.
    surnames = ["A" + "".join("abcdefghij"[int(d)] for d in str(i)) for i in range(3000)]
    rows = [(i, f"Mr {n} met Mr John {n} and Mr J. {n}") for i, n in enumerate(surnames)] + [(5000, "Mr J. Aab"), (5001, "Mr K. Aab")]
    rows = [(i, t.replace(" met ", ", ").replace(" and ", ", ")) for i, t in rows]
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    new = [[part.split()[-1] for part in got[i].split(", ")] for i in range(3000)]
    assert all(len(parts) == 3 and len(set(parts)) == 1 for parts in new)
    assert len({parts[0] for parts in new}) == 3000 and got[5000] != got[5001]


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = jobs.score_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == label] for label in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / (len(toxic) * len(clean)) > 0.9


@pytest.mark.parametrize("n", [1, 2, 5, 20])
def test_toxicity_with_few_labels(docs, n):
    labels = docs.where(F.col("doc_id") < n).select("doc_id", (F.col("doc_id") == 0).cast("int").alias("toxic"))
    scores = [r["score"] for r in toxicity.score(docs, labels).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_near_copies_of_one_text_are_compared_with_few_leaders(spark):
    """Made-up near copies, every one of them less like the others than like their source."""
    rng = random.Random(9)
    source = sentence(rng, 300, 10**6).split()
    copies = []
    for i in range(300):
        words = list(source)
        for k in rng.sample(range(300), 4):
            words[k] = f"x{i}-{k}"
        copies.append((i, " ".join(words)))
    got = jaccard_join.similar_groups(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {0} and len(got) == 300


def test_parts_are_joined_over_one_link_each(spark, monkeypatch):
    followed, find = [], jaccard_join.components
    monkeypatch.setattr(jaccard_join, "components", lambda links: followed.append(links.count()) or find(links))
    parts = spark.createDataFrame([(n, 0) for n in range(20)] + [(n, 20) for n in range(20, 40)], "node long, part long")
    links = spark.createDataFrame([(a, b) for a in range(20) for b in range(20, 40)] + [(50, 30), (61, 60)], "a long, b long")
    got = {r["node"]: r["part"] for r in jaccard_join.join_parts(parts, links).collect()}
    assert got == {**{n: 0 for n in [*range(40), 50]}, 60: 60, 61: 60}
    assert followed == [3]


def test_near_copies_outside_a_large_group_meet_few_of_its_texts(spark, monkeypatch):
    """Copies of one made-up text with up to 12 changed words: some link with each other, others only nearly."""
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        words = [f"w{i}" for i in range(200)]
        for at in rng.sample(range(200), rng.randint(0, 12)):
            words[at] = f"x{rng.randint(0, 3)}"
        texts.append(words)
    sets = [{tuple(words[i:i + 5]) for i in range(196)} for words in texts]
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if part[i] != part[j] and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    asked, compare = [], jaccard_join.compare
    monkeypatch.setattr(jaccard_join, "compare", lambda pairs, sets: asked.append(pairs.count()) or compare(pairs, sets))
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_groups(rows).collect()}
    assert [got[i] for i in range(len(texts))] == part
    assert sum(asked) < 30 * len(texts)


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    """Good documents stay, once each unless their source is repeated, and come back from their pieces."""
    import corpus_pipeline

    rng = random.Random(11)
    good = [sentence(rng, 80, 10**5) for _ in range(30)]
    near = [text + " and one more" for text in good[:5]]
    texts = [*good, *good[:5], *near, None, "", "too short", "again and again " * 40]
    rows = [(i, text, "en", None if i % 7 == 0 else f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        kept[name] = Counter(r["doc_id"] for r in docs.collect())
    assert set(kept["quality_rules"]) == set(range(40)) and kept["quality_rules"][0] == 2
    assert kept["exact_copies"] == Counter(range(5, 40))
    assert kept["near_copies"] == Counter([*range(5, 30), *range(30, 35)])
    assert set(kept["source_mix"]) <= set(kept["near_copies"]) and max(kept["source_mix"].values()) <= 3
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({r["sequence_id"] for r in pieces}) == len(pieces)
    exact = Tokenizer.from_buffer(model("byte_bpe_50k.json"))
    for i in {r["doc_id"] for r in pieces}:
        own = {(r["start"], r["ids"]) for r in pieces if r["doc_id"] == i}
        assert exact.decode(np.frombuffer(b"".join(ids for _, ids in sorted(own)), "<u4")[:-1]) == texts[i]


def test_empty_tables(nothing):
    labels = nothing.select("doc_id", F.lit(1).alias("toxic"))
    for result in (sharding.shard_plan(nothing, sharding.even_tree(4)), exact_dedup.match_copies(nothing),
                   jaccard_join.drop_similar(nothing), curriculum.mix(nothing), host_rules.keep_good(nothing),
                   packing.bucket_by_length(packing.cut_documents(nothing, model("byte_bpe_50k.json"))),
                   token_counts.count_tokens(nothing, model("piece_bpe_32k.model")), toxicity.score(nothing, labels),
                   line_dedup.drop_repeated_lines(nothing), surrogates.replace_entities(nothing, "k")):
        assert result.isEmpty()
