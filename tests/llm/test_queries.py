"""The corpus queries over a small folder of tables, against plain Python.

All texts are invented for these tests. The rows include NULL and empty texts,
equal texts, repeated lines and passages, and documents of every fold.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sunledger.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    pick = random.Random(12)
    vocabulary = ["".join(pick.choices("abcdefgLMé", k=pick.randint(2, 9))) for _ in range(300)]
    line = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage, phrase = line(30), line(4)
    texts: list[str | None] = [f"{line(40)}\n{line(25)}" for _ in range(24)]
    texts[3] += f" {passage}"
    texts[9] = f"{line(5)} {passage} {line(5)} {passage}"
    texts[11] += f"\n{phrase}\n\n{phrase}\n \n{phrase} #*$%&|<>"
    return [*texts, texts[2], None, "", " \n\t", "one", "漢字 😀 it's 1234", line(1500)]


TEXTS = _texts()
FOLD = [zlib.crc32(str(i).encode()) % 5 for i in range(len(TEXTS))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web" if i % 3 else None, len(t or "")) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(len(TEXTS))]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    vectors = np.random.default_rng(2).normal(size=(60, 4)).tolist()
    rows = [*enumerate(vectors), (60, vectors[0]), (61, None), (62, [1.0, float("nan"), 0.0, 0.0])]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def _by_id(found) -> dict:
    rows = found.collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(by_id) == len(TEXTS)
    return by_id


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_edited_texts_end_like_the_next_document(spark, folder):
    rows = _by_id(queries.edit_fingerprints(spark, folder))
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        half = len(text) // 2
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == _sha((text[: len(text) - half] + after[:half]).encode())
        assert 0 <= rows[i]["near_edited"] <= 1 and 0 <= rows[i]["near_next"] <= 1
    assert rows[24]["fingerprint"] == rows[2]["fingerprint"] != rows[1]["fingerprint"]
    assert rows[24]["near_id"] == 2


def test_packed_pieces_hold_the_tokens_of_the_library(spark, folder):
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]
    rows = queries.pack_sequences(spark, folder).collect()
    held, filled = Counter(), {}
    for r in rows:
        piece = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert r["doc_tokens"] == len(ids[r["doc_id"]]) and r["ids_crc32"] == zlib.crc32(piece.tobytes())
        held.update((r["doc_id"], at) for at in range(r["start"], r["start"] + r["length"]))
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(held.values()) == {1} and len(held) == sum(map(len, ids))
    for pieces in filled.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_scores_do_not_depend_on_held_out_labels(spark, folder, tmp_path):
    rows = _by_id(queries.quality_scores(spark, folder))
    assert all(r["held_out"] == (FOLD[i] == 0) and r["predicted"] == (r["score"] >= 0.3) and 0 <= r["score"] <= 1 for i, r in rows.items())
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1 - i % 2 if FOLD[i] == 0 else i % 2, 0) for i in range(len(TEXTS))]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    again = _by_id(queries.quality_scores(spark, str(tmp_path)))
    assert all(again[i]["score"] == pytest.approx(r["score"]) for i, r in rows.items())


def test_shards_keep_sizes_and_checksums(spark, folder):
    rows = _by_id(queries.balanced_shards(spark, folder))
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        assert (rows[i]["size"], rows[i]["text_crc32"], rows[i]["law"], rows[i]["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "bytes", None)
    assert {r["shard"] for r in rows.values()} <= set(range(16))


def test_token_digests_equal_the_library(spark, folder):
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    rows = _by_id(queries.byte_pair_round_trip(spark, folder))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (rows[i]["n_tokens"], rows[i]["ids_sha256"]) == (len(ids), _sha(" ".join(map(str, ids)).encode())), i
        assert rows[i]["decoded_sha256"] == _sha((text or "").encode())


def test_word_scores_come_from_the_training_folds(spark, folder):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    tokens = [[*WORD.findall(lower(t)), None] for t in TEXTS]
    counts = Counter(t for i, row in enumerate(tokens) if FOLD[i] != 1 for t in row)
    total, distinct = sum(counts.values()), len(counts)
    rows = _by_id(queries.language_model_scores(spark, folder))
    for i, row in enumerate(tokens):
        found = rows[i]
        expected = (FOLD[i] == 1, len(row), sum(counts[t] > 0 for t in row), total)
        assert (found["held_out"], found["n_tokens"], found["n_known"], found["train_tokens"]) == expected
        assert found["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in row))
        assert math.isfinite(found["score"]) and found["score"] <= 0


def test_statistics_of_the_quality_rules(spark, folder):
    rows = _by_id(queries.quality_verdicts(spark, folder))
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        found = rows[i]
        assert tuple(found[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected, i
        assert not (failed and found["kept"])


def test_digests_of_texts_without_repeated_passages(spark, folder):
    rows, seen = _by_id(queries.documents_without_repeated_passages(spark, folder)), set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            gone[at : at + 100] |= data[at : at + 100] in seen
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert tuple(rows[i])[1:5] == (len(data), int(gone.sum()), spans, _sha(kept)), i


def test_each_usable_embedding_has_a_row_for_each_component(spark, folder):
    rows = queries.whitened_embeddings(spark, folder).collect()
    assert Counter(r["vec_id"] for r in rows) == {i: 4 for i in range(61)} and {r["n"] for r in rows} == {61}
    for component in range(1, 5):
        values = np.array([r["whitened"] for r in rows if r["component"] == component])
        assert values.mean() == pytest.approx(0, abs=1e-6) and values.var() == pytest.approx(1, abs=1e-4)
    assert sum({r["component"]: r["explained"] for r in rows}.values()) == pytest.approx(1)


def test_mix_takes_no_document_more_than_twice(spark, folder):
    rows = _by_id(queries.mixed_sources(spark, folder))
    sizes = [len(WORD.findall(t or "")) for t in TEXTS]
    for i, size in enumerate(sizes):
        assert rows[i]["size"] == size and 0 <= rows[i]["taken"] <= 2 * size
        assert rows[i]["source_size"] == sum(s for k, s in enumerate(sizes) if (k % 3 == 0) == (i % 3 == 0))
