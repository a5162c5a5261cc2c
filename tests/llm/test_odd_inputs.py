"""Inputs that are rare but allowed: newer letters, endless white space, columns named like an operator's own. All texts are made up."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from sunledger.llm import byte_pairs, line_dedup, packing, quality_rules, repeated_passages
from sunledger.llm.encoding import load_encoding


def test_texts_are_split_with_the_librarys_character_classes():
    ranks = packing.default_ranks()
    points = [chr(i) for i in (*range(0xD800), *range(0xE000, 0x110000), 0x58C)]
    differ = byte_pairs._splitters()[0]
    rare = [c for c in points if differ[ord(c)]]
    texts = ["".join(f"{c}'s {c}a1{c} " for c in some) for some in np.array_split(np.array(rare + points[:2000]), 60)]
    encoding = load_encoding(ranks)
    expected = [np.array(encoding.encode_ordinary(t), "<i4").tobytes() for t in texts]
    assert byte_pairs.Codec(ranks).encode(texts) == expected


def test_long_white_space_is_packed():
    text = "a" + " \n" * 400_000 + " b"
    ranks = packing.default_ranks()
    whole = Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json")
    assert packing._encoder(ranks)(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_columns_named_like_the_operators_own(spark):
    names = ["removed", "gone_lines", "lines", "windows", "row", "group_key", "x0", "kept"]
    line = " ".join(f"word{i}" for i in range(40))
    schema = ", ".join(f"{n} string" for n in names) + ", doc_id bigint, text string, lang string, source string"
    docs = spark.createDataFrame([(*names, i, f"{line}\n{i} only here", "en", "web") for i in range(2)], schema)
    for cut in (repeated_passages.drop_repeated_passages, line_dedup.drop_repeated_lines):
        first, second = cut(docs).orderBy("doc_id").collect()
        assert all(second[n] == n for n in names) and line in first["text"] and line not in second["text"] and second["text"].endswith("1 only here")
    judged = quality_rules.judge(docs).collect()
    assert len(judged) == 2 and all(r[n] == n for r in judged for n in names if n != "kept") and {r["kept"] for r in judged} <= {True, False}
