"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or has an optional system message and then
pairs of user and assistant messages. The cheapest edits that make one sound
depend only on the roles and faults of its messages, its signature. Signatures
are compared from their ends: each distinct suffix is one node of an automaton,
shared by all conversations that end in it, where the cost to the end and the
best next edit are found once for every state of the grammar.

What holds a text's length is streamed: a conversation's texts pass through
one task in order, as its checksum needs, but are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger.llm.frequent import join_values
from sunledger.session import shared_dir

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# States of the grammar by what came last: nothing, system, user, assistant.
# A new message is a user's or an assistant's as the state demands.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER_NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
_FAR = 1 << 60

# Signature letters: a message that must go, or its role, in upper case if it is
# cut off; a role without a place in the grammar is "o".
_GONE = "x"
_BLANK, _SENTENCE_END = r"[\x20\x09-\x0D]", r"[.!?]"

Node = tuple[tuple[int, ...], str]


def _with_inserts(costs: list[int], edits: list[str]) -> Node:
    """A node's costs and edits once messages may also be inserted before its first one."""
    best = list(costs)
    for _ in range(3):
        best = [min(cost, INSERT_COST + best[after]) for cost, after in zip(best, AFTER_NEXT)]
    found = []
    for state, cost in enumerate(best):
        choices = edits[state] if costs[state] == cost else ""
        if INSERT_COST + best[AFTER_NEXT[state]] == cost:
            choices += INSERT
        found.append(min(choices))
    return tuple(best), "".join(found)


END: Node = _with_inserts([0, _FAR, _FAR, 0], [" "] * 4)


def extend(letter: str, rest: Node) -> Node:
    """The node of a suffix that has one more message, `letter`, before the suffix of node rest."""
    costs, edits = [], []
    role, cut = letter.lower(), TRUNCATED_COST if letter.isupper() else 0
    for state, after in enumerate(AFTER_NEXT):
        options = [(DELETE_COST + rest[0][state], DELETE)]
        if letter != _GONE:
            options.append((REROLE_COST + cut + rest[0][after], REROLE))
            if role == "s" and state == NOTHING:
                options.append((cut + rest[0][SYSTEM], KEEP))
            elif role == ROLES[after][0]:
                options.append((cut + rest[0][after], KEEP))
        cost, edit = min(options)
        costs.append(cost)
        edits.append(edit)
    return _with_inserts(costs, edits)


def best_edits(nodes: list[Node], signature: str) -> str:
    """The edits of a whole signature; nodes[i] is the node of its last i messages."""
    state, left, edits = NOTHING, len(signature), []
    while (edit := nodes[left][1][state]) != " ":
        edits.append(edit)
        if edit == KEEP and signature[-left] in "sS":
            state = SYSTEM
        elif edit != DELETE:
            state = AFTER_NEXT[state]
        left -= edit != INSERT
    return "".join(edits)


def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds cost and audit to signatures sorted from their ends.

    Neighbours share the longest suffixes, so only the path to the present
    signature is held and every node is made once.
    """
    nodes, path = [END], ""
    for batch in batches:
        costs, audits = [], []
        for signature in batch["signature"]:
            turned = signature[::-1]
            shared = next((i for i, (a, b) in enumerate(zip(path, turned)) if a != b), min(len(path), len(turned)))
            del nodes[shared + 1 :]
            for letter in turned[shared:]:
                nodes.append(extend(letter, nodes[-1]))
            path = turned
            costs.append(nodes[-1][0][NOTHING])
            audits.append(best_edits(nodes, signature))
        yield batch.assign(cost=costs, audit=audits)


def _faults(messages: DataFrame) -> DataFrame:
    """Messages in order, as place from 1 on in their conversation, with fault, initial and what changes from the one before."""
    whole = Window.partitionBy("conv_id")
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    words = F.regexp_replace("text", _BLANK, "")
    rows = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).select("*", F.md5(F.col("text").cast("binary")).alias("digest"), F.substring("role", 1, 1).alias("initial"), words.alias("words"))
    fault = (
        F.when(F.col("words") == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.substring("words", -1, 1).rlike(_SENTENCE_END), "truncated")
    )
    before = F.lag("initial").over(whole.orderBy(*order))
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(whole.orderBy(*order)))
    return rows.repartition("conv_id").select(
        "*",
        F.row_number().over(whole.orderBy(*order)).cast("bigint").alias("place"),
        (before.isNotNull() & ~F.concat(before, "initial").isin("su", "ua", "au")).alias("illegal"),
        new_turn.alias("new_turn"),
    ).withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place"))).select(
        "conv_id", "turn", "role", "text", "initial", "place", "illegal", "new_turn", fault.alias("fault")
    )


def _letter() -> Column:
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return F.when(F.col("fault").isin("blank", "duplicate"), _GONE).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)


class Repair:
    """Reports, repaired messages and checksums of one table of conversations.

    messages: conv_id, turn, role and text; other columns are ignored. Messages
    are taken by turn, NULL first, then by role and text. NULL roles and texts
    count as empty, and a NULL conv_id as an id of its own. An empty table gives
    empty results.
    """

    def __init__(self, messages: DataFrame):
        shared_dir(messages.sparkSession)
        self._rows = _faults(messages).checkpoint()
        count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
        letters = F.sort_array(F.collect_list(F.struct("place", _letter().alias("letter"))))
        found = self._rows.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
            count("blank"), count("duplicate"), count("truncated"), F.count_if("illegal").alias("illegal"),
            F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("signature"),
        ).checkpoint()
        signatures = found.groupBy("signature").agg(F.count("*").alias("copies"))
        turned = F.reverse("signature")
        solved = signatures.repartitionByRange(turned).sortWithinPartitions(turned).mapInPandas(
            solve, "signature string, copies bigint, cost bigint, audit string"
        ).checkpoint()
        # conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit of every conversation.
        self.report = join_values(found, solved, "signature").drop("signature", "copies")

    def _edited(self) -> DataFrame:
        """Each conversation's audit, at place 0, and then its messages; deleted texts stay behind."""
        audits = self.report.select("conv_id", F.lit(0).cast("bigint").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
        gone = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
        texts = self._rows.select("conv_id", "place", "role", F.when(gone, "").otherwise(F.col("text")).alias("text"))
        return audits.unionByName(texts).repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def messages(self) -> DataFrame:
        """The repaired conversations: conv_id, turn (from 0), role and text."""

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _repaired(batches):
                yield _batch([row for row in rows if row[1] >= 0], schema)

        schema = self._schema("turn bigint, role string, text string")
        return self._edited().mapInArrow(write, schema)

    def checksums(self) -> DataFrame:
        """conv_id and repaired_sha256: of the lines role:text of the repaired conversation."""

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            digest, name = None, None
            for rows in _repaired(batches):
                done = []
                for conv_id, turn, role, text in rows:
                    if turn < 0:
                        if digest is not None:
                            done.append((name, digest.hexdigest()))
                        digest, name = hashlib.sha256(), conv_id
                    else:
                        digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
                yield _batch(done, schema)
            if digest is not None:
                yield _batch([(name, digest.hexdigest())], schema)

        schema = self._schema("repaired_sha256 string")
        return self._edited().mapInArrow(write, schema)

    def _schema(self, columns: str) -> StructType:
        """The columns after conv_id."""
        return StructType([self._rows.schema["conv_id"], *StructType.fromDDL(columns)])


def _batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    fields = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(fields)], fields.names)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """For each batch of _edited, (conv_id, turn, role, text) of the repaired messages; turn -1 opens a conversation."""
    audit, at, turn, state = "", 0, 0, NOTHING

    def inserted(conv_id) -> Iterator[tuple]:
        nonlocal at, turn, state
        while at < len(audit) and audit[at] == INSERT:
            state = AFTER_NEXT[state]
            yield conv_id, turn, ROLES[state], ""
            at, turn = at + 1, turn + 1

    for batch in batches:
        rows: list[tuple] = []
        for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 0:
                audit, at, turn, state = text, 0, 0, NOTHING
                rows.append((conv_id, -1, "", ""))
            else:
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    state = SYSTEM if edit == KEEP and role[0] == "s" else AFTER_NEXT[state]
                    rows.append((conv_id, turn, role if edit == KEEP else ROLES[state], text))
                    turn += 1
            rows.extend(inserted(conv_id))
        yield rows
