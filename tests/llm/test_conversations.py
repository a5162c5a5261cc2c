"""Repair of conversations against a search over all edit sequences. All messages are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest

from sunledger.llm.conversations import Repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"
GIVEN = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi.")],
    2: [(0, "user", "Hello?"), (1, "user", "Hello?"), (3, "assistant", "It is")],
    3: [(0, "assistant", "Hi."), (4, "user", " \t"), (4, "assistant", "Yes!")],
    4: [(None, "user", "What?"), (1, "tool", "42."), (2, "system", "Be kind."), (2, "system", "Be kind.")],
    5: [(0, "user", None)],
    6: [(0, None, "Who speaks?"), (1, "assistant", "Me"), (2, "assistant", "Me again")],
    7: [(i, "user" if i % 3 else "assistant", f"Line {i}{'.' if i % 4 else ''}") for i in range(60)],
    None: [(0, "user", "No id."), (0, "user", "No id."), (0, "user", "No id.")],
}


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, audit, messages) by comparing whole audits, message by message from the first."""
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", ())}
    names = {"u": "user", "a": "assistant"}

    def insert(found):
        for _ in range(3):
            for state, (cost, audit, done) in list(found.items()):
                for new in set(allowed[state]) - {"s"}:
                    option = (cost + 3, audit + "I", (*done, (names[new], "")))
                    found[new] = min(found.get(new, option), option)
        return found

    for (_, role, text), fault in zip(rows, faults(rows)):
        after = {}
        for state, (cost, audit, done) in insert(best).items():
            options = [(state, (cost + 4, audit + "D", done))]
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options += [(new, (cost + extra + 3, audit + "R", (*done, (names[new], text)))) for new in set(allowed[state]) - {"s"}]
                if role and role[0] in allowed[state]:
                    options.append((role[0], (cost + extra, audit + "K", (*done, (role, text)))))
            for new, option in options:
                after[new] = min(after.get(new, option), option)
        best = after
    return min(option for state, option in insert(best).items() if state in ("", "a"))


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    turns = {t for t, _, _ in rows if t is not None}
    found = faults(rows)
    cost, audit, done = cheapest(rows)
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows)]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{name: found.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit,
    }, list(done)


@pytest.fixture(scope="module")
def repair(spark):
    # The column audit only shares its name with a result.
    rows = [(conv_id, *row, "x") for conv_id, found in GIVEN.items() for row in found]
    return Repair(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3))


def test_reports_equal_a_full_search(repair):
    reports = {r["conv_id"]: r.asDict() for r in repair.report.collect()}
    assert set(reports) == set(GIVEN)
    for conv_id, rows in GIVEN.items():
        report, _ = expected(rows)
        assert {k: reports[conv_id][k] for k in report} == report, conv_id


def test_repaired_messages_and_checksums(repair):
    repaired = {}
    for r in repair.messages().orderBy("conv_id", "turn").collect():
        repaired.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"]))
    sums = dict(map(tuple, repair.checksums().collect()))
    for conv_id, rows in GIVEN.items():
        done = expected(rows)[1]
        assert repaired.get(conv_id, []) == [(i, *message) for i, message in enumerate(done)]
        assert sums[conv_id] == hashlib.sha256("\n".join(map(":".join, done)).encode()).hexdigest()


def test_no_conversations(spark):
    empty = Repair(spark.createDataFrame([], SCHEMA))
    assert empty.report.count() == empty.messages().count() == empty.checksums().count() == 0
