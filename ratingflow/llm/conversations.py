"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, ending with the assistant.  The cheapest edits that lead there
are a shortest path through a lattice: one layer of nodes per row, one node for
each role that the last turn can have.  Node prices are found by auction, and a
walk over the arcs that the final prices leave tight spells the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.tables import stored

#: Costs of the edits: keep a row, give it another role, delete it, insert an empty turn.
KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: Added to keeping or reroling a row whose text is cut off.
CUT_OFF = 5

BLANKS = " \t\n\x0b\x0c\r"
ROLES = "sua"
#: What is wrong with a row; the first that applies.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: Nodes of a layer: nothing written yet, or the initial of the last role written.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The node that an inserted or reroled turn leads to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
_AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Stands for the layer behind the last row.
END = -1


def _arcs(code: int, node: int) -> list[tuple[str, int, bool, int]]:
    """Arcs out of a node: edit, cost, whether it takes the row, and the node it leads to."""
    arcs = [("I", INSERT, False, NEXT[node])]
    if code == END:
        return arcs + [("", 0, True, node)] * (node in (START, ASSISTANT))
    fault, role = divmod(code, 4)
    arcs.append(("D", DELETE, True, node))
    if fault in (SOUND, TRUNCATED):
        extra = CUT_OFF if fault == TRUNCATED else 0
        arcs.append(("R", REROLE + extra, True, NEXT[node]))
        if role < len(ROLES) and node in _AFTER[ROLES[role]]:
            arcs.append(("K", KEEP + extra, True, _AFTER[ROLES[role]][node]))
    return arcs


@cache
def settle(code: int, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Prices of a layer's nodes, and the first tight edit of each in ASCII order.

    ``ahead`` holds the settled prices of the next layer.  From each node in
    turn a path grows along its cheapest arc.  Where the price of the path's
    last node is below what that arc asks, it is raised and the path draws
    back by one node; else the path extends, until it is in the next layer.
    The price of its first node is then the least cost to the end.  Prices of
    a layer differ by little, so few different calls are ever made.
    """
    arcs = [_arcs(code, node) for node in range(4)]
    price = [0] * 4

    def asks(arc: tuple[str, int, bool, int]) -> int:
        return arc[1] + (ahead if arc[2] else price)[arc[3]]

    for origin in range(4):
        path = [origin]
        while True:
            cheapest = min(arcs[path[-1]], key=asks)
            if price[path[-1]] < asks(cheapest):
                price[path[-1]] = asks(cheapest)
                path = path[:-1] or path
            elif cheapest[2]:
                break
            else:
                path.append(cheapest[3])
    edits = [min(arc[0] for arc in arcs[node] if asks(arc) == price[node]) or "." for node in range(4)]
    return tuple(price), "".join(edits)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Least cost and edits (K, R, D, I in the order of the rows) of one conversation.

    Each byte of ``codes`` is 4 times a row's fault plus its role's place in
    ``ROLES`` (3 for any other role).  Among equally cheap edits the least
    string in ASCII order is taken.
    """
    price, edits = settle(END, (0, 0, 0, 0))
    layers, cost = [edits], 0
    for code in reversed(codes):
        least = min(price)
        cost += least
        price, edits = settle(code, tuple(p - least for p in price))
        layers.append(edits)
    cost += price[START]
    node, out = START, []
    for code, edits in zip([*codes, END], reversed(layers)):
        while edits[node] == "I":
            out.append("I")
            node = NEXT[node]
        if code == END:
            break
        out.append(edits[node])
        if edits[node] == "K":
            node = _AFTER[ROLES[code % 4]][node]
        elif edits[node] == "R":
            node = NEXT[node]
    return cost, "".join(out)


def _rows(turns: DataFrame) -> DataFrame:
    """The rows in the order that counts: ``known`` and ``turn``, then ``role`` and ``digest``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"), text.alias("text"))
    named = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return rows.withColumn("digest", F.unhex(F.sha2(named, 256)))


ORDER = ["conv_id", "known", "turn", "role", "digest"]


def _codes(rows: DataFrame) -> DataFrame:
    """Different rows of each conversation with their ``code`` and number of ``copies``."""
    trimmed = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = (F.when(trimmed == "", BLANK).when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), TRUNCATED)
             .otherwise(SOUND))
    different = rows.select(*ORDER, fault.alias("fault")).groupBy(*ORDER, "fault").agg(F.count(F.lit(1)).alias("copies"))
    earliest = (different.groupBy(F.col("conv_id").alias("conv"), F.col("digest").alias("same"))
                .agg(F.min(F.struct("known", "turn")).alias("earliest")))
    seen = different.join(earliest, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("digest") == F.col("same")))
    later = ~F.struct("known", "turn").eqNullSafe(F.col("earliest")) & (F.col("fault") != BLANK)
    place = F.lit(len(ROLES))
    for k, initial in enumerate(ROLES):
        place = F.when(F.col("role").startswith(initial), k).otherwise(place)
    return seen.select(*ORDER, "copies", (F.when(later, DUPLICATE).otherwise(F.col("fault")) * 4 + place).alias("code"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the sorted rows of a task into one run of codes per conversation and batch."""
    task, serial = TaskContext.get().partitionId(), 0
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        turns, codes, copies = (batch.column(c).to_pylist() for c in ("turn", "code", "copies"))
        out, at = [], 0
        while at < len(ids):
            end = at
            while end < len(ids) and ids[end] == ids[at]:
                end += 1
            text = b"".join(bytes([c]) + bytes([c if c // 4 == BLANK else DUPLICATE * 4 + c % 4]) * (n - 1)
                            for c, n in zip(codes[at:end], copies[at:end]))
            known = [t for t in turns[at:end] if t is not None]
            out.append((ids[at], {"task": task, "serial": serial, "codes": text, "first": known[0] if known else None,
                                  "last": known[-1] if known else None, "turns": len(set(known))}))
            serial += 1
            at = end
        turn = batch.schema.field("turn").type
        run = pa.struct([("task", pa.int32()), ("serial", pa.int64()), ("codes", pa.binary()), ("first", turn),
                         ("last", turn), ("turns", pa.int64())])
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in out], batch.schema.field("conv_id").type),
                                          pa.array([r for _, r in out], run)], ["conv_id", "run"])


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits and the faults of each conversation, from its runs in order."""
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    for batch in batches:
        numbers, audits = [], []
        for runs in batch.column("runs").to_pylist():
            codes = b"".join(r["codes"] for r in runs)
            known = [r for r in runs if r["turns"]]
            turns = sum(r["turns"] for r in known) - sum(a["last"] == b["first"] for a, b in zip(known, known[1:]))
            gaps = known[-1]["last"] - known[0]["first"] + 1 - turns if known else 0
            roles = codes.translate(bytes(k % 4 for k in range(256)))
            legal = sum(roles.count(pair) for pair in (b"\0\1", b"\1\2", b"\2\1"))
            faults = [sum(codes.count(fault * 4 + role) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
            cost, audit = cheapest_edits(codes)
            numbers.append([gaps, *faults, len(codes) - 1 - legal, cost])
            audits.append(audit)
        columns = [pa.array(c, pa.int64()) for c in zip(*numbers)] or [pa.array([], pa.int64()) for _ in names]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns, pa.array(audits, pa.string())],
                                         ["conv_id", *names, "audit"])


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has the columns ``conv_id``, ``turn`` (a whole number), ``role``
    and ``text``; others are ignored.  Returns one row per ``conv_id``, a null
    one included: ``gaps`` (turn numbers missing between the lowest and the
    highest), the numbers of ``blank``, ``duplicate`` and ``truncated`` rows
    (the first that applies counts; a truncated text does not end with ``.``,
    ``!`` or ``?``), ``illegal`` (neighbouring rows whose roles can't follow
    each other), ``cost``, and ``audit``, the edits as letters.

    Rows count in the order of their turns, null turns first; rows of one turn
    in the order of role and a hash.  A null role or text reads as one space.
    An empty table gives no rows.

    Rows are ordered over all tasks at once, so a conversation may be longer
    than a task's share.  What comes together for its path is one byte a row,
    as much as the letters of its result.
    """
    kinds = dict(turns.dtypes)
    codes = _codes(_rows(turns)).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    run = "struct<task: int, serial: long, codes: binary, first: {0}, last: {0}, turns: long>".format(kinds["turn"])
    runs = codes.select("conv_id", "turn", "code", "copies").mapInArrow(_runs, f"conv_id {kinds['conv_id']}, run {run}")
    whole = runs.groupBy("conv_id").agg(F.sort_array(F.collect_list("run")).alias("runs"))
    numbers = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return whole.mapInArrow(_repairs, f"conv_id {kinds['conv_id']}, {numbers}, audit string")


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits: each conversation's edits come first, then its rows in order."""
    edits, at, node, position, sha = "", 0, START, 0, hashlib.sha256()
    conv, names = None, ["conv_id", "position", "role", "text", "edit", "digest"]
    for batch in batches:
        out: list[tuple] = []

        def write(role: str, text: str, edit: str) -> None:
            nonlocal position
            sha.update(("\n" * (position > 0) + f"{role}:{text}").encode())
            out.append((conv, position, role, text, edit, sha.hexdigest()))
            position += 1

        def insert() -> None:
            nonlocal at, node
            while at < len(edits) and edits[at] == "I":
                node, at = NEXT[node], at + 1
                write(NAMES[node], "", "I")

        for next_conv, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                conv, edits, at, node, position, sha = next_conv, audit, 0, START, 0, hashlib.sha256()
                insert()
                continue
            edit, at = edits[at], at + 1
            if edit == "K":
                node = _AFTER[role[0]][node]
                write(role, text, edit)
            elif edit == "R":
                node = NEXT[node]
                write(NAMES[node], text, edit)
            insert()
        kinds = [batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 4]
        columns = list(zip(*out)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after the edits that ``conversation_repairs`` found for them.

    Returns one row per turn: ``conv_id``, ``position`` (from 0), ``role``,
    ``text``, ``edit`` (K, R or I) and ``digest``, the SHA-256 of all turns up
    to this one as ``role:text`` lines.  A conversation of which nothing is
    left has no rows.  The digest needs a conversation's texts one after
    another, so they pass through one task; it holds one batch at a time.
    """
    heads = repairs.select("conv_id", F.lit(None).cast("boolean").alias("known"), F.lit(None).alias("turn"), "audit",
                           F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"),
                           F.lit(None).cast("binary").alias("digest"))
    rows = _rows(turns).select("conv_id", "known", "turn", F.lit(None).cast("string").alias("audit"), "role", "text", "digest")
    both = heads.union(rows).repartition("conv_id").sortWithinPartitions(*ORDER)
    kind = dict(turns.dtypes)["conv_id"]
    return both.select("conv_id", "audit", "role", "text").mapInArrow(
        _written, f"conv_id {kind}, position long, role string, text string, edit string, digest string")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """``conversation_repairs`` with ``repaired_sha256``, the digest of each repaired conversation."""
    repairs = stored(conversation_repairs(turns), "repairs")
    last = (repaired_turns(turns, repairs).groupBy(F.col("conv_id").alias("conv"))
            .agg(F.max_by("digest", "position").alias("last")))
    digest: Column = F.coalesce("last", F.lit(hashlib.sha256().hexdigest()))
    return (repairs.join(last, F.col("conv_id").eqNullSafe(F.col("conv")), "left")
            .select(*repairs.columns, digest.alias("repaired_sha256")))
