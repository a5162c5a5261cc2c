"""Corpus operators on small invented texts, against brute force or an exact round trip.

The rows include NULLs, empty texts, equal texts, ties and a column whose name
an operator uses for itself.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sunledger.llm import (
    byte_pairs,
    chosen_path,
    fingerprints,
    language_model,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
)
from sunledger.llm.encoding import load_encoding
from sunledger.llm.suffix_arrays import common_prefixes, suffix_array
from sunledger.llm.words import text_blocks

SCHEMA = "doc_id bigint, text string, lang string, source string, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Invented words, with copies, near copies, repeated lines and passages made for these tests."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdefgho", k=pick.randint(2, 9))) for _ in range(400)]
    line = lambda n: " ".join(pick.choices(vocabulary, k=n))
    texts: list[str | None] = [line(60) + "\n" + line(30) for _ in range(40)]
    shared, passage = line(12), line(40)
    for i in range(0, 30, 3):
        texts[i] = f"{texts[i]}\n{shared}"
    for i in range(1, 30, 5):
        texts[i] = f"{texts[i]} {passage} {line(5)}"
    for i in range(8):
        words = texts[i].split(" ")
        words[20] = f"edit{i}"
        texts.append(" ".join(words))
    return [*texts, texts[2], texts[2], None, "", " \n ", "é ü 漢字", "one", "one", "aaaa " * 200, line(3000), line(45) + "\n" + line(45)]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", "web", 1.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_follow_edits(docs, empty):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(rows) == len(TEXTS) and fingerprints.compare_with_edits(empty).count() == 0
    assert rows[48]["fingerprint"] == rows[2]["fingerprint"] and rows[50]["fingerprint"] == ""
    long = [r for r in rows.values() if r["n_chars"] > 300 and r["doc_id"] < 40]
    assert np.mean([r["near_edited"] for r in long]) > 0.35 > 0.15 > np.mean([r["near_next"] for r in long])
    found = fingerprints.near_duplicates(fingerprints.add_fingerprints(docs)).collect()
    pairs = {(r["doc_id"], r["near_id"]) for r in found}
    assert {(48, 2), (49, 2)} <= pairs


def test_near_duplicates_are_found_among_unrelated_texts(spark, monkeypatch):
    random = np.random.default_rng(5)
    text = random.integers(0, 16, 200)
    change = lambda share: np.where(random.random(200) < share, (text + random.integers(1, 16, 200)) % 16, text)
    prints = [change(0.4) for _ in range(300)] + [text, change(0.05), text]  # the first 300 share bands with the last, but are not like them
    rows = [(i, "".join("0123456789abcdef"[v] for v in x)) for i, x in enumerate(prints)]
    for cell in (fingerprints.CELL, 20):
        monkeypatch.setattr(fingerprints, "CELL", cell, raising=False)
        found = fingerprints.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, fingerprint string")).collect()
        near = {r["doc_id"]: r["near_id"] for r in found}
        assert (near.get(301), near.get(302)) == (300, 300) and 300 not in near


def _sets() -> list[frozenset]:
    out = []
    for text in TEXTS:
        w = WORD.findall(text or "")
        out.append(frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) or frozenset([tuple(w)] if w else []))
    return out


def test_chosen_path_join_finds_all_links(docs, empty):
    sets = _sets()
    linked = [{j for j, t in enumerate(sets) if j != i and s and len(s & t) >= 0.8 * len(s | t)} for i, s in enumerate(sets)]
    rows = {r["doc_id"]: r for r in chosen_path.join(docs).collect()}
    for i, others in enumerate(linked):
        reached, left = {i}, [i]
        while left:
            new = linked[left.pop()] - reached
            reached |= new
            left += new
        assert (rows[i]["class_id"], rows[i]["n_links"]) == (min(reached), len(others))
    kept = chosen_path.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r["class_id"] for r in rows.values()})
    assert chosen_path.join(empty).count() == 0


def test_packing_holds_each_token_once(docs, empty):
    ranks = packing.default_ranks()
    encode = load_encoding(ranks).encode_ordinary
    pieces = packing.pack(docs, ranks, length=64).collect()
    by_doc: dict[int, int] = {}
    places: dict[int, list[tuple[int, int]]] = {}
    for p in pieces:
        by_doc[p["doc_id"]] = by_doc.get(p["doc_id"], 0) + p["length"]
        places.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert by_doc == {i: len(encode(t or "")) + 1 for i, t in enumerate(TEXTS)}
    for rows in places.values():
        at = 0
        for offset, length in sorted(rows):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack(empty, ranks).count() == 0


def test_best_fit_takes_the_tightest_window():
    window, offset = packing.best_fit_decreasing(np.array([6, 3, 7, 4, 3]), 10)
    assert window.tolist() == [1, 0, 0, 1, 2] and offset.tolist() == [0, 7, 0, 6, 0]


def test_suffix_array_equals_sorting():
    pick = random.Random(5)
    for n in range(1, 120):
        text = [*(pick.randint(1, pick.choice((1, 2, 5))) for _ in range(n - 1)), 0]
        order = suffix_array(text, 6)
        assert order == sorted(range(n), key=lambda i: text[i:])
        prefix = common_prefixes(text, order)
        assert all(text[a : a + prefix[b]] == text[b : b + prefix[b]] and text[a + prefix[b]] != text[b + prefix[b]] for a, b in zip(order, order[1:]))


@pytest.mark.parametrize("busy", [repeated_passages.BUSY_REGIONS, 1])
def test_repeated_passages_equal_brute_force(docs, empty, monkeypatch, busy):
    monkeypatch.setattr(repeated_passages, "BUSY_REGIONS", busy)
    rows = {r["doc_id"]: r["removed"] for r in repeated_passages.cut(docs).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(string)
        assert repeated_passages.kept_bytes(text, rows[i]) == bytes(b for b, g in zip(data, gone) if not g), i
    assert repeated_passages.drop_repeated_passages(docs).columns == docs.columns
    assert repeated_passages.drop_repeated_passages(empty).count() == 0


def _without_repeated_lines(texts: list[str | None]) -> list[str | None]:
    """Every line compared with all earlier ones."""
    earlier: list[set] = []
    out = []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = set(WORD.findall(line))
            if not any(words and len(words & e) >= 0.8 * len(words | e) - 1e-9 for e in earlier):
                kept.append(line)
            earlier.append(words)
        out.append(None if text is None else "\n".join(kept))
    return out


def test_line_dedup_equals_brute_force(docs, empty):
    found = line_dedup.drop_repeated_lines(docs)
    assert [r["text"] for r in found.orderBy("doc_id").collect()] == _without_repeated_lines(TEXTS) and found.columns == docs.columns
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_line_dedup_at_its_threshold_for_lines_of_any_length(spark):
    """Invented lines of 5 to 900 words, each with copies that keep a little more or less than enough of its words."""
    pick = random.Random(8)
    lines = []
    for n in (5, 9, 40, 64, 128, 129, 300, 900):
        words = [f"w{pick.randrange(5000)}" for _ in range(n)]
        lines.append(words)
        for share in (0.05, 0.1, 0.11, 0.12, 0.15, 0.2, 0.21):
            changed = set(pick.sample(range(n), round(share * n)))
            lines.append([f"x{pick.randrange(5000)}" if i in changed else w for i, w in enumerate(words)])
            lines.append(words[: n - round(share * n)])
    pick.shuffle(lines)
    texts = ["\n".join(map(" ".join, lines[i : i + 3])) for i in range(0, len(lines), 3)]
    expected = _without_repeated_lines(texts)
    assert 20 < sum(len(t.split("\n")) for t in expected) < len(lines) - 20
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert [r["text"] for r in found.orderBy("doc_id").collect()] == expected


def test_lines_of_a_divided_text_are_those_of_the_whole(monkeypatch):
    texts = ["one two\n\nthree four five two\n" * 30 + "the last", None, "", "\n\n", "short\nlines", "a word " * 100 + "\nend\n"]
    ranks = np.arange(line_dedup.RARITY_CLASSES, dtype=np.uint64)
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": pa.array(texts)})
    read = lambda: [r for b in line_dedup._prefixes([batch], ranks) for r in b.to_pylist()]
    whole = read()
    numbers = [(i, n) for i, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if line.strip()]
    assert [(r["doc_id"], r["line_no"]) for r in whole] == numbers
    monkeypatch.setattr(line_dedup, "BLOCK_BYTES", 50)
    assert read() == whole


def test_classifier_learns_and_replaces_its_column(spark, docs, empty):
    labels = spark.createDataFrame([(i, int(i % 2)) for i in range(200)] + [(1000, None)], "doc_id bigint, quality int")
    words = {0: "buy now !!", 1: "calm plain prose"}
    train = spark.createDataFrame([(i, f"{words[i % 2]} w{i}") for i in range(200)], "doc_id bigint, text string")
    weights = quality_classifier.train(train, labels.where("doc_id % 5 > 0"))
    scored = quality_classifier.score(train, weights).where("doc_id % 5 = 0").collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] % 2 == 1) for r in scored)
    again = quality_classifier.score(docs, weights)
    assert sorted(again.columns) == sorted(docs.columns) and again.where("score BETWEEN 0 AND 1").count() == len(TEXTS)
    untrained = quality_classifier.train(empty, labels)
    assert {r["score"] for r in quality_classifier.score(docs, untrained).collect()} == {0.5}


def test_byte_pairs_equal_the_library_and_decode(docs, empty):
    ranks = packing.default_ranks()
    encode = load_encoding(ranks).encode_ordinary
    rows = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS) and byte_pairs.encode(empty, ranks).count() == 0
    for r in rows:
        assert r["ids"] == encode(r["text"] or "") and bytes(r["decoded"]) == (r["text"] or "").encode()


def test_tasks_of_a_process_share_one_codec():
    ranks = packing.default_ranks()
    codec, encode = byte_pairs._codec(ranks), load_encoding(ranks).encode_ordinary
    pick = random.Random(4)
    # Runs of equal letters have overlapping pairs.
    texts = ["a" * n for n in range(1, 30)] + ["".join(pick.choices(letters, k=40)) for letters in ("ab", "aet", "=-", "lo ") for _ in range(50)]
    assert codec.encode(texts) == [np.array(encode(t), "<i4").tobytes() for t in texts]
    learnt = len(codec._known)
    assert byte_pairs._codec(ranks) is codec and codec.encode(texts) and len(codec._known) == learnt


def test_rules_reject_the_outlier_only(spark, empty):
    pick = random.Random(9)
    rows = [(i, " ".join(pick.choices(["alpha", "beta", "gamma", "of", "the", "delta", "so"], k=80)), "en", "web") for i in range(60)]
    rows += [(60, " ".join(f"w{i}###" for i in range(80)), "en", "web"), (61, None, None, None), (62, "short", "en", "web")]
    verdicts = {r["doc_id"]: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert not verdicts[60]["kept"] and not verdicts[60]["base_failed"]
    assert verdicts[61]["base_failed"] and verdicts[62]["base_failed"] and verdicts[61]["n_words"] == 0
    assert all(r["kept"] == (not r["base_failed"]) for i, r in verdicts.items() if i < 60)
    assert quality_rules.judge(empty).count() == 0


def test_rules_judge_a_small_source_by_its_own_texts(spark):
    pick = random.Random(4)
    text = lambda mark: " ".join(pick.choice(["alpha", "beta", "gamma", "of", "the", "delta", "so"]) + mark for _ in range(80))
    rows = [(i, text(""), "en", "prose") for i in range(400)] + [(400 + i, text("#*|<>&"), "en", "tables") for i in range(40)]
    rows += [(440 + i, text("#*|<>&"), "en", "few tables") for i in range(4)]
    verdicts = quality_rules.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()
    assert all(r["kept"] or r["base_failed"] for r in verdicts)


def test_repetition_alone_can_reject_a_text(spark):
    pick = random.Random(6)
    words = lambda n: " ".join("".join(pick.choices("abcdefgh", k=pick.randint(4, 8))) for _ in range(n))
    phrase = words(24)
    texts = [words(100) for _ in range(300)] + [f"{phrase} {words(52)} {phrase}", words(92) + "\nstop" * 8]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
    rows = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    assert not any(rows[i]["kept"] or rows[i]["base_failed"] for i in (300, 301))
    assert sum(rows[i]["kept"] for i in range(300)) >= 297


def test_shards_are_even_and_slots_gapless(docs, empty):
    rows = sharding.assign_shards(docs, shards=4).collect()
    sizes, slots = [0] * 4, [[] for _ in range(4)]
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sum(sizes) == sum(len((t or "").encode()) + 1 for t in TEXTS)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    largest = max(len((t or "").encode()) + 1 for t in TEXTS)
    assert max(sizes) - min(sizes) <= 2 * largest
    assert sharding.assign_shards(empty).count() == 0


def test_language_model_prefers_what_it_has_read(docs, empty):
    model = language_model.train(docs)
    rows = {r["doc_id"]: r for r in language_model.score(docs, model).collect()}
    assert len(rows) == len(TEXTS) and rows[50]["n_tokens"] == 1 and all(r["score"] <= 0 for r in rows.values())
    assert all(r["n_known"] == r["n_tokens"] for r in rows.values())
    assert language_model.score(empty, model).count() == 0
    assert language_model.score(docs, language_model.train(empty)).count() == len(TEXTS)


def test_language_model_counts_rare_contexts_of_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_GRAMS", 50, raising=False)
    texts = ["the same words again " * 250_000, "a rare zebra quickly vexed two jumping wolves", "rare zebras vexed no wolf", "the same rare words"]
    trained = texts[:2]
    blocks = [[(o, d) for _, o, d in text_blocks(pa.array([t]))][0] for t in texts]
    keys, counts = np.unique(np.concatenate([language_model._grams(*b)[0] for b in blocks[: len(trained)]]), return_counts=True)
    orders = []
    for size in range(1, language_model.ORDER + 2):
        gram, at = np.unique(keys & ((1 << 8 * size) - 1), return_inverse=True)
        orders.append((gram, np.bincount(at, counts).astype(np.int64)))
    whole = language_model.Trie.build(*map(list, zip(*orders)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r["score"] for r in language_model.score(docs, language_model.train(docs.where(f"doc_id < {len(trained)}"))).collect()}
    for i, block in enumerate(blocks):
        assert rows[i] == pytest.approx(whole.log10(language_model._grams(*block)[0]).sum())


def test_trie_probabilities_sum_to_one():
    grams = np.array([0x6161, 0x6162, 0x6261, 0x6263], np.int64)
    single = np.array([0x61, 0x62, 0x63], np.int64)
    trie = language_model.Trie.build([single, grams], [np.array([5, 3, 2]), np.array([3, 2, 2, 1])])
    for context in (0x61, 0x62, 0x7A):
        total = (10 ** trie.log10((context << 8) + np.arange(256))).sum()
        assert total == pytest.approx(1, abs=0.02)


def test_tokenizer_folder_is_named_by_the_environment():
    assert packing.default_ranks().startswith(os.environ["TOKENIZER_DIR"])


def test_only_repeated_stretches_reach_the_suffix_array(monkeypatch):
    random = np.random.default_rng(5)
    shared, *rest = (random.integers(97, 123, n, dtype=np.uint8).tobytes() for n in (120, 2000, 2000, 3000))
    regions = pa.table({
        "doc_id": pa.array([1, 2, 3], pa.int64()), "start": pa.array([0, 10, 0], pa.int64()),
        "region": pa.array([rest[0] + shared, shared + rest[1], rest[2]], pa.binary()),
    })
    sorted_bytes, sort = [], repeated_passages.suffix_array
    monkeypatch.setattr(repeated_passages, "suffix_array", lambda text, letters: sorted_bytes.append(len(text)) or sort(text, letters))
    found = repeated_passages._shard(regions).to_pylist()
    assert found == [{"doc_id": 2, "start": 10, "stop": 130}]
    assert sum(sorted_bytes) < 300
    assert repeated_passages._shard(regions.slice(2)).num_rows == 0
