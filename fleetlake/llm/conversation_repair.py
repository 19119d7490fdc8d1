"""Repair of broken conversations at the least cost.

A conversation is sound if its roles are nothing, or an optional system turn
followed by pairs of a user and an assistant turn. A turn is faulty if it is
``blank`` (no character but space and ASCII control spaces), ``duplicate``
(role and text stood earlier in the conversation) or ``truncated`` (its last
such character is none of ``.!?``); the first of these counts.

Edits: ``K`` keeps a turn (cost 0), ``R`` gives it the role user or assistant
(3), ``D`` deletes it (4; the only edit for blank and duplicate turns), ``I``
inserts an empty user or assistant turn (3). A truncated turn that stays costs
3 more. The audit of a conversation is the string of its edits; of the cheapest
ones it is the first in ASCII order.

Which edits are cheapest depends only on the conversation's signature, one
letter for the role and fault of each turn. Distinct signatures are sorted by
their ends, so that conversations with a common ending share the nodes of an
automaton: each node (the rest of a signature) holds, for every state of the
role grammar, the cost to go and the best first edits, found once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.storage import stored

DELETE_COST, RENAME_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
SPACES = " \t\n\x0b\x0c\r"
MUST_GO = "-"  # the signature's letter for blank and duplicate turns

# Grammar states: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
WRITTEN = (USER, USER, ASSISTANT, USER)  # the state after an inserted or renamed turn


# ---------------------------------------------------------------- automaton

def _with_inserts(direct: list[tuple]) -> tuple[tuple, ...]:
    """For every state the best of its entries behind no, one or two inserted turns.

    An entry is ``(cost to go, first edits, entry after them)``. Two entries
    of a state never begin with the same edits, so comparing those is enough.
    """
    best = []
    for state in range(4):
        options, at = [], state
        for inserts in range(3):
            cost, edits, rest = direct[at]
            options.append((cost + INSERT_COST * inserts, "I" * inserts + edits, rest))
            at = WRITTEN[at]
        best.append(min(options, key=lambda option: option[:2]))
    return tuple(best)


_NEVER = float("inf")
END = _with_inserts([(0, "", None), (_NEVER, "", None), (_NEVER, "", None), (0, "", None)])


def node_before(node: tuple[tuple, ...], letter: str) -> tuple[tuple, ...]:
    """The automaton's node for ``letter`` followed by what ``node`` stands for."""
    direct = []
    for state in range(4):
        options = [(DELETE_COST + node[state][0], "D", node[state])]
        if letter != MUST_GO:
            stays = TRUNCATED_COST if letter.isupper() else 0
            kept, renamed = AFTER[state].get(letter.lower()), node[WRITTEN[state]]
            options.append((stays + RENAME_COST + renamed[0], "R", renamed))
            if kept is not None:
                options.append((stays + node[kept][0], "K", node[kept]))
        direct.append(min(options, key=lambda option: option[:2]))
    return _with_inserts(direct)


def cheapest_edits(reversed_signatures: Iterable[str]) -> Iterator[tuple[int, str]]:
    """``(cost, audit)`` of each signature, given from end to start.

    In sorted order, the nodes of the ending shared with the signature before
    are still at hand, so every node is computed once and memory holds one
    path of the automaton.
    """
    path, before = [END], ""
    for letters in reversed_signatures:
        shared = 0
        while shared < min(len(letters), len(before)) and letters[shared] == before[shared]:
            shared += 1
        del path[shared + 1:]
        for letter in letters[shared:]:
            path.append(node_before(path[-1], letter))
        before = letters
        cost, edits, rest = path[-1][START]
        audit = [edits]
        while rest is not None:
            _, edits, rest = rest
            audit.append(edits)
        yield cost, "".join(audit)


def _plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def letters() -> Iterator[str]:
        for batch in batches:
            for ending in batch.column("ending").to_pylist():
                seen.append(ending)
                yield ending

    seen: list[str] = []
    plans: list[tuple[int, str]] = []
    for plan in cheapest_edits(letters()):
        plans.append(plan)
        if len(plans) == 1000:
            yield _plan_rows(seen, plans)
            seen.clear(), plans.clear()
    if plans:
        yield _plan_rows(seen, plans)


def _plan_rows(endings: list[str], plans: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(endings, pa.string()), pa.array([c for c, _ in plans], pa.int64()), pa.array([a for _, a in plans], pa.string())],
        names=["ending", "cost", "audit"])


# ---------------------------------------------------------------- diagnosis

def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with the columns that order them; null roles and texts count as one space.

    Turns with one number are ordered by role and by a hash of their text.
    """
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                        F.xxhash64(text).alias("digest"))


ORDER = (F.asc_nulls_first, "turn"), (F.asc, "role"), (F.asc, "digest")


def diagnose(turns: DataFrame) -> DataFrame:
    """Per conversation: ``gaps, blank, duplicate, truncated, illegal`` counts and its reversed signature ``ending``.

    ``gaps`` counts the turn numbers missing between the least and the greatest,
    ``illegal`` the neighbouring turns whose roles may not follow each other.
    Texts stay where they are; only their hashes are shuffled.
    """
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    rows = _ordered(turns).select("conv_id", "turn", "role", "digest", last.alias("last"))
    order = [direction(column) for direction, column in ORDER]
    in_turn, alike = Window.partitionBy("conv_id").orderBy(*order), Window.partitionBy("conv_id", "role", "digest")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(in_turn), initial)
    rows = (rows.withColumn("at", F.row_number().over(in_turn)).withColumn("pair", pair)
            .withColumn("seen", F.row_number().over(alike.orderBy("at")) > 1))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("seen"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
              .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    letters = F.sort_array(F.collect_list(F.struct("at", letter.alias("letter"))), asc=False)
    return rows.withColumn("fault", fault).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False))).alias("illegal"),
        F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("ending"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The counts of :func:`diagnose` with ``cost`` and ``audit`` of the cheapest repair, one row per conversation."""
    found = stored(diagnose(turns), "conversation_faults")
    endings = found.select("ending").distinct().repartitionByRange("ending").sortWithinPartitions("ending")
    plans = endings.mapInArrow(_plan_batches, "ending string, cost bigint, audit string")
    return stored(found.join(plans, "ending").drop("ending"), "conversation_plans")


# ---------------------------------------------------------------- repair

def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the audit that precedes each conversation's turns to them."""
    audit, at, position, state = "", 0, 0, START
    for batch in batches:
        out: list[tuple] = []
        for conv_id, plan, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")]):
            if plan is not None:
                audit, at, position, state = plan, 0, 0, START
            elif audit[at] == "D":
                at += 1
            else:
                if audit[at] == "R":
                    role = "assistant" if WRITTEN[state] == ASSISTANT else "user"
                out.append((conv_id, position, audit[at], role, text))
                at, position, state = at + 1, position + 1, AFTER[state][role[0]]
            while audit[at:at + 1] == "I":
                state = WRITTEN[state]
                out.append((conv_id, position, "I", "assistant" if state == ASSISTANT else "user", ""))
                at, position = at + 1, position + 1
        columns = list(zip(*out)) or [()] * 5
        types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["conv_id", "position", "edit", "role", "text"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the repairs of ``plans``: ``conv_id, position, edit, role, text``.

    Each conversation's turns stand together and in order, which a following
    step in the same tasks can rely on. They pass through as a stream, so a
    conversation of any length needs little memory.
    """
    header = plans.select("conv_id", "audit")
    rows = header.unionByName(_ordered(turns), allowMissingColumns=True)
    order = [direction(column) for direction, column in ORDER]
    streams = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return streams.select("conv_id", "audit", "role", "text").mapInArrow(
        _rewrite, f"conv_id {conv_type}, position bigint, edit string, role string, text string")


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, read as a stream."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, position, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text")]):
            if position == 0:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
        yield _hash_rows(done, batch.schema.field("conv_id").type)
    if digest:
        yield _hash_rows([(current, digest.hexdigest())], batch.schema.field("conv_id").type)


def _hash_rows(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], conv_type), pa.array([r[1] for r in rows], pa.string())],
                                      names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with every conversation, its cheapest repair and a hash of the repaired text.

    ``conversations`` names the conversations to report (``conv_id``); those
    without a turn have zeros, an empty audit and the hash of an empty text. A
    null ``conv_id`` is a conversation like any other.
    """
    plans = plan_repairs(turns)
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    hashes = repaired_turns(turns, plans).mapInArrow(_hash_texts, f"conv_id {conv_type}, repaired_sha256 string")
    listed = conversations.select(F.col("conv_id").alias("listed")).distinct()
    hashes = hashes.withColumnRenamed("conv_id", "hashed")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (listed.join(plans, F.col("listed").eqNullSafe(F.col("conv_id")), "left")
            .join(hashes, F.col("listed").eqNullSafe(F.col("hashed")), "left")
            .select(F.col("listed").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")))
