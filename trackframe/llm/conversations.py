"""Repair of the structure of conversations.

A sound conversation is empty, or has an optional system turn and then pairs of a
user's and an assistant's turn; roles count by their first letter. Turns are kept
(K, free), given the role that is due (R, 2), deleted (D, 3), or inserted without
text (I, 2). Blank turns and repeats must be deleted; a turn whose text breaks off
costs 1 unless it is deleted. Each conversation gets the cheapest edits, and of
equally cheap ones those whose letters come first in the alphabet.

What the rest of a conversation costs depends on the role that is due; the costs
for all such states, taken off the least, take few different values, so a table of
them, filled as they occur, gives the costs turn by turn from the end. The cheapest
edits then form a graph in which pointers are doubled: after n steps each node has a
pointer over 2^n edits and a rank among all audits of that length. Nodes of equal
rank have equal audits, so each distinct audit is read off its pointers once.

A task reads the turns of a conversation as a sorted stream. It holds two bytes for
each turn, and the audit, which is one value of the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT = 0, 2, 3, 2, 1
#: States: nothing yet, after the system turn, after a user's turn, after an assistant's; and the state after the turn that is due in each.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
_KINDS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: How a turn counts for the edits.
SOUND, CUT_OFF, BLANK, REPEATED = range(4)
_SPACE = " \t\n\x0b\x0c\r"
_FOLLOWS = np.zeros((4, 4), bool)
_FOLLOWS[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True


class EditCosts:
    """The costs of all states before a turn, from those after it.

    ``vectors`` holds the different costs met so far, less their least; ``arcs``
    the cheapest edit in each state: its letter, the state after it, and whether
    it takes the turn.
    """

    def __init__(self):
        end = self._inserted([0, 99, 99, 0])
        self.vectors, self.numbers, self.steps, self.arcs = [end], {end: 0}, {}, {}

    @staticmethod
    def _inserted(costs: list[int]) -> tuple[int, ...]:
        once = [min(c, INSERT + costs[DUE[x]]) for x, c in enumerate(costs)]
        return tuple(min(c, INSERT + once[DUE[x]]) for x, c in enumerate(once))

    def step(self, after: int, turn: int) -> tuple[int, int]:
        """The number of the costs before ``turn`` (4 * kind + fault), and what was taken off them."""
        if (after, turn) not in self.steps:
            then, (kind, fault) = self.vectors[after], divmod(turn, 4)
            edits = []
            for state in range(4):
                choices = [(DELETE + then[state], "D", state, 1)]
                if fault < BLANK:
                    due, cut = DUE[state], CUT if fault == CUT_OFF else 0
                    kept = SYSTEM if state == START and kind == SYSTEM else due if kind == due else None
                    if kept is not None:
                        choices.append((cut + then[kept], "K", kept, 1))
                    choices.append((REROLE + cut + then[due], "R", due, 1))
                edits.append(choices)
            before = self._inserted([min(c)[0] for c in edits])
            for state, choices in enumerate(edits):
                choices.append((INSERT + before[DUE[state]], "I", DUE[state], 0))
            self.arcs[after, turn] = [min((c[1:] for c in choices if c[0] == before[s])) for s, choices in enumerate(edits)]
            least = min(before)
            shifted = tuple(c - least for c in before)
            if shifted not in self.numbers:
                self.numbers[shifted] = len(self.vectors)
                self.vectors.append(shifted)
            self.steps[after, turn] = self.numbers[shifted], least
        return self.steps[after, turn]

    def backwards(self, turns: bytes) -> tuple[int, np.ndarray]:
        """The least cost of a whole conversation, and the number of the costs after each turn."""
        total, at, numbers = 0, 0, np.zeros(len(turns), np.uint16)
        for i in range(len(turns) - 1, -1, -1):
            numbers[i] = at
            at, less = self.step(at, turns[i])
            total += less
        return total + self.vectors[at][START], numbers

    def graph(self, turns: np.ndarray, after: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next node and the letter of every node: four states before each turn.

        A turn of -1 stands for a place without a turn: the end of a conversation
        where ``ends`` holds, else of the part that is looked at.
        """
        keys = after.astype(np.int64) * 16 + turns
        distinct, which = np.unique(np.where(turns < 0, np.where(ends, -1, -2), keys), return_inverse=True)
        closing = [(0, START, 0), (ord("I"), USER, 0), (ord("I"), ASSISTANT, 0), (0, ASSISTANT, 0)]
        table = []
        for key in distinct.tolist():
            if key == -1:
                table.append(closing)
            elif key == -2:
                table.append([(0, state, 0) for state in range(4)])
            else:
                table.append([(ord(letter), state, taken) for letter, state, taken in self.arcs[key // 16, key % 16]])
        arcs = np.array(table)[which]
        following = 4 * (np.arange(len(turns))[:, None] + arcs[:, :, 2]) + arcs[:, :, 1]
        return following.ravel(), arcs[:, :, 0].ravel()


def least_audits(following: np.ndarray, letter: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The letters along the path from each start to a node without one, and that node.

    The edits out of a node have different letters, so the first of them settles
    the choice there. Ranks and pointers over 1, 2, 4, ... letters follow from
    those over half as many.
    """
    rank, pointers = letter.astype(np.int64), [following]
    while letter[pointers[-1][starts]].any():
        jump = pointers[-1]
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[jump], return_inverse=True)[1]
        pointers.append(jump[jump])
    # The pointers now reach the ends, so one more rank covers whole audits.
    rank = rank * (int(rank.max()) + 1) + rank[pointers[-1]]
    _, chosen, which = np.unique(rank[starts], return_index=True, return_inverse=True)
    path = starts[chosen][:, None]
    for jump in reversed(pointers):
        path = np.stack([path, jump[path]], axis=-1).reshape(len(path), -1)
    texts = [row.tobytes().rstrip(b"\0") for row in letter[path].astype(np.uint8)]
    return [texts[i] for i in which.tolist()], pointers[-1][starts]


def cheapest_edits(costs: EditCosts, conversations: list[bytes], part: int = 1 << 15) -> list[tuple[int, str]]:
    """Cost and audit of each conversation, given as a byte (4 * kind + fault) for each turn.

    Those of similar length are worked out together, longer ones than ``part`` in parts.
    """
    found, classes = [None] * len(conversations), {}
    for i, turns in enumerate(conversations):
        classes.setdefault(len(turns).bit_length(), []).append(i)
    for members in classes.values():
        while members:
            group, size = [], 0
            while members and (not group or size + len(conversations[members[-1]]) <= part):
                size += len(conversations[members[-1]])
                group.append(members.pop())
            back = [costs.backwards(conversations[i]) for i in group]
            turns = [np.append(np.frombuffer(conversations[i], np.uint8).astype(np.int64), -1) for i in group]
            after = [np.append(numbers, 0) for _, numbers in back]
            if len(group) > 1 or size <= part:
                lengths = np.array([len(t) for t in turns])
                graph = costs.graph(np.concatenate(turns), np.concatenate(after), np.ones(lengths.sum(), bool))
                audits, _ = least_audits(*graph, 4 * (np.cumsum(lengths) - lengths))
            else:
                state, pieces = START, []
                for low in range(0, size, part):
                    high = min(size, low + part)
                    cut = np.append(turns[0][low:high], -1)
                    graph = costs.graph(cut, after[0][low : high + 1], np.full(len(cut), high == size))
                    (piece,), (last,) = least_audits(*graph, np.array([state]))
                    state = int(last) % 4
                    pieces.append(piece)
                audits = [b"".join(pieces)]
            for i, (cost, _), audit in zip(group, back, audits):
                found[i] = cost, audit.decode()
    return found


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with a visible role and text, and two hashes of both that order turns of equal number."""
    role, text = F.coalesce(F.col("role"), F.lit(" ")), F.coalesce(F.col("text"), F.lit(" "))
    shown = turns.select(F.col("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return shown.withColumns({"_one": F.xxhash64("conv_id", "role", "text"), "_two": F.xxhash64("text", "role", "conv_id")})


def _in_order(turns: DataFrame, *before: str) -> DataFrame:
    order = [F.asc_nulls_first("conv_id"), *before, F.asc_nulls_first("turn"), "_one", "_two"]
    return turns.repartition("conv_id").sortWithinPartitions(*order)


def _earliest() -> Column:
    return F.coalesce("turn", F.lit(-(1 << 63)))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and the cheapest edits that mend them.

    ``turns`` has conv_id, turn (whole numbers), role and text; other columns are
    left out. Turns go by number, nulls first; those of equal number in a fixed
    order of their contents. A null role or text counts as one space. Returns for
    each conv_id (null is one of them) the longs ``gaps`` (numbers missing between
    the least and the greatest), ``blank``, ``duplicate``, ``truncated`` (each turn
    counts by its first fault), ``illegal`` (neighbours whose roles don't follow
    each other) and ``cost``, and ``audit``, the edits' letters. An empty table
    gives no rows.
    """
    trimmed = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(trimmed == "", BLANK).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    rows = _prepared(turns).select("conv_id", "turn", "_one", "_two", kind.alias("_kind"), fault.alias("_fault"))
    # Only texts that occur more than once need their first place.
    first = rows.where(F.col("_fault") != BLANK).groupBy("_one", "_two").agg(F.min(_earliest()).alias("_first"), F.count("*").alias("_times"))
    repeated = F.coalesce(_earliest() > F.col("_first"), F.lit(False)) & (F.col("_fault") != BLANK)
    judged = rows.join(first.where("_times > 1").drop("_times"), ["_one", "_two"], "left").withColumn("_fault", F.when(repeated, REPEATED).otherwise(F.col("_fault")))
    ordered = _in_order(judged.select("conv_id", "turn", "_one", "_two", (F.col("_kind") * 4 + F.col("_fault")).cast("int").alias("_code")))
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return ordered.mapInArrow(_audits, f"conv_id {kind}, {', '.join(f'{n} long' for n in names)}, audit string")


def _differs(column: pa.Array, last) -> np.ndarray:
    """Where a column differs from the value before it; ``last`` comes before the first."""
    before = pa.concat_arrays([last, column.slice(0, len(column) - 1)])
    unequal = pc.fill_null(pc.not_equal(column, before), False)
    return pc.or_(unequal, pc.xor(pc.is_null(column), pc.is_null(before))).to_numpy(zero_copy_only=False)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    costs, last, done, held = EditCosts(), None, [], 0
    open_id, codes, counts, least, greatest = None, bytearray(), np.zeros(5, np.int64), None, None

    def closed():
        gaps = 0 if least is None else greatest - least + 1 - int(counts[0])
        return open_id, bytes(codes), (gaps, *counts[1:].tolist())

    def results(schema: pa.Schema) -> pa.RecordBatch:
        edits = cheapest_edits(costs, [turns for _, turns, _ in done])
        columns = zip(*((*faults, cost, audit) for (_, _, faults), (cost, audit) in zip(done, edits)))
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        return pa.RecordBatch.from_arrays([pa.array([i for i, _, _ in done], schema.field("conv_id").type), *map(pa.array, columns)], names=names)

    for batch in batches:
        if not batch.num_rows:
            continue
        before = last or {n: pa.nulls(1, batch.column(n).type) for n in ("conv_id", "turn", "_one", "_two", "_code")}
        new = _differs(batch.column("conv_id"), before["conv_id"])
        new[0] |= last is None
        moved = _differs(batch.column("turn"), before["turn"]) | new
        code = batch.column("_code").to_numpy().astype(np.uint8)
        copied = ~moved & ~_differs(batch.column("_one"), before["_one"]) & ~_differs(batch.column("_two"), before["_two"])
        code = np.where(copied & (code % 4 != BLANK), code // 4 * 4 + REPEATED, code).astype(np.uint8)
        earlier = np.append(before["_code"][0].as_py() or 0, code[:-1])
        known = pc.is_valid(batch.column("turn")).to_numpy(zero_copy_only=False)
        number = pc.fill_null(batch.column("turn"), 0).to_numpy()
        measures = np.stack([moved & known, code % 4 == BLANK, code % 4 == REPEATED, code % 4 == CUT_OFF, ~new & ~_FOLLOWS[earlier // 4, code // 4]]).astype(np.int64)
        bounds = np.unique(np.append([0], np.flatnonzero(new)))
        sums = np.add.reduceat(measures, bounds, axis=1).T
        ids = batch.column("conv_id").take(pa.array(bounds)).to_pylist()
        for low, high, counted, conversation in zip(bounds.tolist(), [*bounds[1:].tolist(), len(code)], sums, ids):
            if new[low]:
                if codes:
                    done.append(closed())
                    held += len(codes)
                open_id, codes, counts, least, greatest = conversation, bytearray(), np.zeros(5, np.int64), None, None
            codes += code[low:high].tobytes()
            counts = counts + counted
            numbers = number[low:high][known[low:high]]
            if len(numbers):  # they come in order
                least, greatest = int(numbers[0]) if least is None else least, int(numbers[-1])
        last = {n: batch.column(n).slice(batch.num_rows - 1) for n in before}
        last["_code"] = pa.array([int(code[-1])])
        if held >= 1 << 15:
            yield results(batch.schema)
            done, held = [], 0
    if codes:
        done.append(closed())
        yield results(batch.schema)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, ``position`` (long, from 0), role and text.

    ``audits`` is what ``audit_conversations`` gives for the same turns. The rows of
    a conversation come one after another and in order. One that the repair leaves
    empty has none.
    """
    rows = _prepared(turns).withColumn("_turn", F.lit(True))
    edits = audits.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("_turn"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    merged = _in_order(rows.unionByName(edits, allowMissingColumns=True), "_turn")
    return merged.select("conv_id", "role", "text", "_turn").mapInArrow(_repaired, f"conv_id {kind}, position long, role string, text string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, audit, at, state, position = None, "", 0, START, 0
    rows, size, kind = [], 0, None

    def add(role: str, text: str) -> None:
        nonlocal position, size
        rows.append((conversation, position, role, text))
        position, size = position + 1, size + len(text)

    def insert() -> None:
        nonlocal at, state
        while at < len(audit) and audit[at] == "I":
            state, at = DUE[state], at + 1
            add("user" if state == USER else "assistant", "")

    def filled() -> pa.RecordBatch:
        columns = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.string(), pa.string()))], names=["conv_id", "position", "role", "text"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for key, role, text, is_turn in zip(*(c.to_pylist() for c in batch.columns)):
            if not is_turn:
                insert()
                conversation, audit, at, state, position = key, text, 0, START, 0
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit == "K":
                state = _KINDS[role[0]]
                add(role, text)
            elif edit == "R":
                state = DUE[state]
                add("user" if state == USER else "assistant", text)
            if size > 4 << 20 or len(rows) >= 10_000:
                yield filled()
                rows, size = [], 0
    insert()
    if rows:
        yield filled()


def conversation_checksums(repaired: DataFrame) -> DataFrame:
    """SHA-256 (lowercase hexadecimal) of each conversation's ``role:text`` lines.

    Takes the rows as ``repaired_turns`` gives them, so no text is gathered.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums, schema = None, [], None
        for batch in batches:
            schema = batch.schema
            for key, position, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    current = hashlib.sha256()
                    sums.append((key, current))
                else:
                    current.update(b"\n")
                current.update(f"{role}:{text}".encode())
            if len(sums) > 10_000:  # the last one may go on
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in sums[:-1]], schema.field("conv_id").type), pa.array([s.hexdigest() for _, s in sums[:-1]])], names=["conv_id", "repaired_sha256"])
                sums = sums[-1:]
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in sums], schema.field("conv_id").type), pa.array([s.hexdigest() for _, s in sums])], names=["conv_id", "repaired_sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")
