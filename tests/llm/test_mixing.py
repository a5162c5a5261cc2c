"""Targets worked out by hand, and mixes in which every block is taken equally often."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from sunledger.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, start string"
# Made-up texts: one source has most words, one text is very long.
DOCS = [(i, " ".join(f"w{i}-{k}" for k in range(30 + i % 50)), "ab"[i % 2] if i % 9 else "c", "") for i in range(150)]
DOCS += [(150, "long " * 9000, "a", ""), (151, None, "a", ""), (152, " \t\n", None, ""), (153, "no break one", None, ""), (153, "no break one", None, ""), (154, None, "empty", None)]


def test_targets_share_what_full_sources_leave():
    # 300 words to take: a gets 3/6 of them, but has 20; what it leaves goes to b and c as 1 to 2.
    assert mixing.target_words({"a": 20, "b": 100, "c": 80}, {"a": 3, "b": 1, "c": 2}) == pytest.approx({"a": 40, "b": 100, "c": 160})
    assert mixing.target_words({"a": 0, None: 0}, {"a": 3, None: 1}) == {"a": 0, None: 0}


def test_permutations_reach_every_place():
    for size in (1, 2, 3, 64, 1000):
        once, other = (mixing.permuted(np.arange(size), size, key) for key in (1, 2))
        assert sorted(once) == list(range(size))
        assert size < 64 or (once != other).any()


def test_shards_add_up_to_the_quotas():
    quotas = np.array([1000, 0, 7])
    before = np.zeros(3, int)
    for shard in range(5):
        first, taken = mixing.shard_counts(shard, 5, quotas, seed=4)
        assert (first == before).all()
        before = before + taken
    assert (before == quotas).all()


def test_mix_meets_targets_and_repeats_no_text_too_often(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    rows = mixing.taken_words(docs.repartition(5), (3, 1, 2)).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, _, _ in DOCS}
    assert sorted((r["doc_id"], r["size"]) for r in rows) == sorted((d[0], sizes[d[0]]) for d in DOCS)
    source = {d[0]: d[2] for d in DOCS}
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes[d[0]] for d in DOCS))
    assert all(abs(taken[s] - t) <= mixing.BLOCK for s, t in target.items())
    again = mixing.taken_words(docs.coalesce(1), (3, 1, 2)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_pieces_fill_their_blocks(spark):
    rows = mixing.measure(spark.createDataFrame(DOCS[:151], SCHEMA))
    sizes = mixing.source_sizes(rows)
    targets = {s: 1.5 * n for s, n in sizes.items()}
    pieces = mixing.mix(mixing.locate(rows, targets, sizes), targets, sizes, shard_blocks=32).collect()
    filled, turns = Counter(), Counter()
    for p in pieces:
        filled[p["shard"], p["position"]] += p["words"]
        turns[p["source_id"], p["block"], p["start"]] += 1
    assert max(filled.values()) == mixing.BLOCK and sum(n < mixing.BLOCK for n in filled.values()) <= 2 * len(sizes)
    assert set(turns.values()) == {1, 2}
    positions = {}
    for shard, position in filled:
        positions.setdefault(shard, set()).add(position)
    assert all(found == set(range(len(found))) for found in positions.values())


def test_no_documents(spark):
    assert mixing.taken_words(spark.createDataFrame([], SCHEMA), (3, 1, 2)).count() == 0
