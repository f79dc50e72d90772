"""Repairs chat transcripts with the cheapest edits that give them a valid structure.

A valid conversation has an optional system turn first, then pairs of a user and an
assistant turn, or no turns at all. Each turn is kept (cost 0), gets the role user or
assistant (2) or is deleted (3); empty turns of a user or assistant can be inserted
(2). Blank turns and repeats of an earlier turn must go, and a turn that ends without
a full stop, exclamation or question mark costs 1 more unless it goes. Of equally
cheap repairs, the one whose edits spell the smallest text is taken.

This is a shortest path through four states, searched backwards from the last turn.
Long conversations are cut into parts, so that tasks of bounded size work on them at
once. A part does not know the costs that lie behind it and starts from a guess.
Passes then repeat with what the next part found. A part is settled as soon as its
old and new costs differ by a constant only, which is mostly the case after a few
turns. The settled costs lead a second sweep forward, which chooses the edits.

Turns are taken in the order of ``turn`` (NULL first), then role and text. A NULL or
empty role is none that a turn can keep; a NULL text is blank. Rows with a NULL
``conv_id`` belong to no conversation and are left out; other columns are ignored. An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimgraph.functions.joins import broadcast_if_bounded
from claimgraph.llm.frames import broadcast_if_small
from claimgraph.workspace import fresh_dir, materialize, ship_package

#: Costs of edits, and of leaving a turn that is cut off.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: First faults of a turn.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: States: no turn yet, or the role of the last one.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)

WHITE_SPACE = " \t\n\x0b\x0c\r"
_ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

Costs = tuple[int, int, int, int]


def _reply(state: int) -> int:
    """The only role, of user and assistant, that may come next."""
    return ASSISTANT if state == USER else USER


def _edits(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that use up a turn in a state: letter, cost and next state, in the order of letters."""
    role, fault = code % 4, code // 4
    yield "D", DELETE, state
    if fault in (SOUND, TRUNCATED):
        extra = CUT_OFF if fault == TRUNCATED else 0
        if role == _reply(state) or (role == SYSTEM and state == EMPTY):
            yield "K", extra, role
        yield "R", REROLE + extra, _reply(state)


def _with_inserts(costs: list[int]) -> Costs:
    """Costs of going on from each state if turns may be inserted first."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    assistant = min(costs[ASSISTANT], INSERT + costs[USER])
    return min(costs[EMPTY], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant


def _before(code: int, after: Costs) -> Costs:
    return _with_inserts([min(cost + after[then] for _, cost, then in _edits(code, state)) for state in range(4)])


def _lowered(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(c - least for c in costs)  # type: ignore[return-value]


class _Tables:
    """Every vector of costs that can occur, up to a constant, by number, and the steps between them."""

    def __init__(self) -> None:
        never = 10**6
        #: Behind the last turn, and where nothing is known.
        self.vectors: list[Costs] = [_with_inserts([0, never, never, 0]), (0, 0, 0, 0)]
        numbers = {v: k for k, v in enumerate(self.vectors)}
        self.before: list[list[int]] = []
        for after in self.vectors:
            row = []
            for code in range(16):
                vector = _lowered(_before(code, after))
                if vector not in numbers:
                    numbers[vector] = len(self.vectors)
                    self.vectors.append(vector)
                row.append(numbers[vector])
            self.before.append(row)
        self.chosen = [[[self._choose(code, after, state) for state in range(4)] for code in range(16)] for after in self.vectors]

    @staticmethod
    def _choose(code: int, after: Costs, state: int) -> tuple[str, int]:
        """The letters of the cheapest edits up to and including this turn, the smallest first, and the state they lead to."""
        before, letters = _before(code, after), ""
        while True:
            options = [(letter, cost + after[then], then) for letter, cost, then in _edits(code, state)]
            options.append(("I", INSERT + before[_reply(state)], _reply(state)))
            letter, _, then = min(o for o in options if o[1] == before[state])
            letters, state = letters + letter, then
            if letter != "I":
                return letters, state


_TABLES = _Tables()
BEHIND_LAST, UNKNOWN = 0, 1


def settle_costs(codes: bytes, after: int, old_after: int | None = None, old_before: int | None = None) -> int:
    """The costs before a part's first turn, from those behind its last.

    With those of an earlier pass, stops at the turn where both differ by a constant only.
    """
    step, old = _TABLES.before, old_after
    for code in reversed(codes):
        after = step[after][code]
        if old is not None:
            old = step[old][code]
            if old == after:
                return old_before  # type: ignore[return-value]
    return after


def choose_edits(codes: bytes, after: int, state: int) -> tuple[list[str], int]:
    """The edits of each turn of a part, and the state behind it."""
    behind = [after]
    for code in reversed(codes[1:]):
        behind.append(_TABLES.before[behind[-1]][code])
    letters = []
    for code in codes:
        text, state = _TABLES.chosen[behind.pop()][code][state]
        letters.append(text)
    return letters, state


def turn_codes(roles: list[str], texts: list[str], keys: list[bytes], earlier: Iterable[bytes] = ()) -> bytes:
    """Role and first fault of each turn as one byte; ``earlier`` has keys that stand in parts before this one."""
    seen, codes = set(earlier), bytearray()
    for role, text, key in zip(roles, texts, keys):
        core = text.strip(WHITE_SPACE)
        fault = BLANK if not core else DUPLICATE if key in seen else SOUND if core[-1] in ".!?" else TRUNCATED
        seen.add(key)
        codes.append(_ROLES.get(role[:1], 0) + 4 * fault)
    return bytes(codes)


def split_in_parts(turns: DataFrame) -> DataFrame:
    """One row per conversation and part, numbered in order: lists of its ``turns``, ``roles``, ``texts`` and ``keys``.

    Rows are dealt to tasks in order, so one long conversation spreads over many.
    ``keys`` are equal where role and text are.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    # The row's place parts equal turns, of which there may be very many.
    rows = rows.select("*", key.alias("key"), F.substring("text", 1, 100).alias("start"), F.monotonically_increasing_id().alias("place"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), *(F.col(c) for c in ("role", "start", "key", "place"))]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "key")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column("conv_id")
            new = pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)
            first = np.concatenate(([0], np.flatnonzero(new) + 1))
            borders = pa.array(np.append(first, len(ids)), pa.int32())
            lists = [pa.ListArray.from_arrays(borders, batch.column(c)) for c in ("turn", "role", "text", "key")]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(first)), pa.array(number + np.arange(len(first))), *lists], names)
            number += len(first)

    names = ["conv_id", "part", "turns", "roles", "texts", "keys"]
    id_type = rows.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(gather, f"conv_id {id_type}, part long, turns array<long>, roles array<string>, texts array<string>, keys array<binary>")


def _sweep(parts: DataFrame, run: Callable[..., int], guess: int, edge: int, neighbour: Callable[[str], Column]) -> DataFrame:
    """Run all parts from a guess, then again from their neighbour's result until no part gets anything new.

    ``given`` is what a part started from in the end and ``made`` what it found.
    """
    redo, order = F.udf(lambda *values: run(*values), "int"), Window.partitionBy("conv_id").orderBy("part")
    outermost = neighbour("part").over(order).isNull()
    links = parts.select("conv_id", "part").withColumn("given", F.when(outermost, edge).otherwise(guess))
    inputs = [c for c in parts.columns if c not in ("conv_id", "part")]
    links = materialize(parts.join(links, ["conv_id", "part"]).select("conv_id", "part", "given", redo(*inputs, "given", F.lit(None), F.lit(None)).alias("made")))
    while True:
        wanted = links.withColumn("wanted", F.coalesce(neighbour("made").over(order), F.lit(edge)))
        stale = materialize(wanted.where("wanted != given"))
        if stale.isEmpty():
            return links
        again = parts.join(stale, ["conv_id", "part"]).select("conv_id", "part", F.col("wanted").alias("given"), redo(*inputs, "wanted", "given", "made").alias("made"))
        links = materialize(links.join(stale, ["conv_id", "part"], "left_anti").unionByName(again))


def _end_state(codes: bytes, after: int, state: int, old_state: int | None, old_end: int | None) -> int:
    return choose_edits(codes, after, state)[1]


def settle_parts(parts: DataFrame) -> DataFrame:
    """For conversations of several parts: what each part needs to know of the others.

    ``earlier`` has the keys of its turns that parts before it have too, ``after`` the
    number of the costs behind it, ``state`` the one it starts in, ``is_last`` whether it ends.
    """
    several = parts.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select("conv_id")
    split = parts.join(broadcast_if_bounded(materialize(several)), "conv_id", "left_semi")
    seen = split.select("conv_id", "part", F.explode(F.array_distinct("keys")).alias("key"))
    first = F.min("part").over(Window.partitionBy("conv_id", "key"))
    earlier = seen.withColumn("first", first).where("part > first").groupBy("conv_id", "part").agg(F.collect_list("key").alias("earlier"))
    codes = F.udf(lambda roles, texts, keys, earlier: turn_codes(roles, texts, keys, earlier or ()), "binary")
    coded = split.join(earlier, ["conv_id", "part"], "left")
    coded = materialize(coded.select("conv_id", "part", "earlier", codes("roles", "texts", "keys", "earlier").alias("codes")))
    costs = _sweep(coded.select("conv_id", "part", "codes"), settle_costs, UNKNOWN, BEHIND_LAST, F.lead)
    known = coded.join(costs.select("conv_id", "part", F.col("given").alias("after")), ["conv_id", "part"])
    states = _sweep(known.select("conv_id", "part", "codes", "after"), _end_state, ASSISTANT, EMPTY, F.lag)
    last = F.lead("part").over(Window.partitionBy("conv_id").orderBy("part")).isNull()
    found = states.select("conv_id", "part", F.col("given").alias("state"), last.alias("is_last"))
    return known.drop("codes").join(found, ["conv_id", "part"])


_REPAIRED = """edits string, cost long, roles array<string>, texts array<string>, blank long, duplicate long, truncated long,
illegal long, first_role string, last_role string, first_turn long, last_turn long, n_turns long"""


def repair_part(turns: list, roles: list, texts: list, keys: list, earlier: list | None, after: int | None, state: int | None, is_last: bool | None) -> tuple:
    """The repaired turns of one part, its edits, and counts of its faults."""
    codes, state = turn_codes(roles, texts, keys, earlier or ()), state or EMPTY
    letters, _ = choose_edits(codes, BEHIND_LAST if after is None else after, state)
    cost, new_roles, new_texts = 0, [], []
    if is_last is None or is_last:
        end = state
        for code, text in zip(codes, letters):
            for letter in text:
                end = _state_behind(letter, code, end)
        letters.append("I" * {SYSTEM: 2, USER: 1}.get(end, 0))
    for code, role, text, edits in zip([*codes, 0], [*roles, ""], [*texts, ""], letters):
        for letter in edits:
            then = _state_behind(letter, code, state)
            if letter != "D":
                new_roles.append(role if letter == "K" else "assistant" if then == ASSISTANT else "user")
                new_texts.append("" if letter == "I" else text)
            state = then
            cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[letter] + (letter in "KR" and code // 4 == TRUNCATED) * CUT_OFF
    faults = [sum(code // 4 == fault for code in codes) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    initials = [role[:1] for role in roles]
    known = [t for t in turns if t is not None]
    return (
        "".join(letters), cost, new_roles, new_texts, *faults, sum(map(_is_illegal, initials, initials[1:])),
        initials[0], initials[-1], min(known, default=None), max(known, default=None), len(set(known)),
    )


def _state_behind(letter: str, code: int, state: int) -> int:
    return state if letter == "D" else code % 4 if letter == "K" else _reply(state)


def _is_illegal(one: str, other: str) -> bool:
    """Whether two neighbouring roles may not follow each other."""
    return one + other not in ("su", "ua", "au")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired ``roles`` and ``texts`` of every conversation, with its ``edits``, their ``cost`` and its faults.

    There is one row per conversation; only long ones have several, in the order of ``part``.
    """
    spark = turns.sparkSession
    ship_package(spark)
    path = fresh_dir(spark, "conversations")
    split_in_parts(turns).write.parquet(path)
    parts = spark.read.parquet(path)
    settled = materialize(settle_parts(parts))
    size = 40 + F.coalesce(F.size("earlier"), F.lit(0)) * 24
    known = parts.join(broadcast_if_small(settled, size), ["conv_id", "part"], "left")
    repair = F.udf(lambda *values: repair_part(*values), _REPAIRED)
    made = known.select("conv_id", "part", F.col("is_last").isNull().alias("is_whole"), repair("turns", "roles", "texts", "keys", "earlier", "after", "state", "is_last").alias("made"))
    return made.select("conv_id", "part", "is_whole", "made.*")


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the ``audit`` of its edits, and a digest of its repaired turns.

    The digest is that of the lines ``role:text``. The text of a long conversation is
    read part by part and never held as a whole.
    """
    lines = F.array_join(F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit(":"), text)), "\n")
    rows = repaired.withColumn("lines", lines).withColumn("sha256", F.when(F.col("is_whole"), F.sha2("lines", 256)))
    rows = rows.withColumn("lines", F.when(~F.col("is_whole"), F.col("lines"))).drop("roles", "texts", "is_whole")
    fields = [f.name for f in rows.schema if f.name != "conv_id"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for conv_id, *values in zip(batch.column("conv_id").to_pylist(), *(batch.column(c).to_pylist() for c in fields)):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        rows.append(current.row())
                    current = _Summary(conv_id)
                current.add(dict(zip(fields, values)))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    result = f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string"
    kinds = {"long": pa.int64(), "string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in result.split(", "))])
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(merge, result)


class _Summary:
    """What is known of a conversation after some of its parts."""

    _SUMS = ("blank", "duplicate", "truncated", "illegal", "cost")

    def __init__(self, conv_id: object):
        self.conv_id, self.sums, self.edits = conv_id, dict.fromkeys(self._SUMS, 0), []
        self.digest, self.sha256, self.has_lines = hashlib.sha256(), None, False
        self.last_role = self.first_turn = self.last_turn = None
        self.n_turns = 0

    def add(self, part: dict) -> None:
        for name in self._SUMS:
            self.sums[name] += part[name]
        if self.last_role is not None:
            self.sums["illegal"] += _is_illegal(self.last_role, part["first_role"])
        self.last_role = part["last_role"]
        self.edits.append(part["edits"])
        if part["n_turns"]:
            self.n_turns += part["n_turns"] - (part["first_turn"] == self.last_turn)
            self.first_turn = part["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = part["last_turn"]
        self.sha256 = part["sha256"]
        if part["lines"]:
            self.digest.update((("\n" if self.has_lines else "") + part["lines"]).encode())
            self.has_lines = True

    def row(self) -> dict:
        gaps = self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.sums, "audit": "".join(self.edits), "repaired_sha256": self.sha256 or self.digest.hexdigest()}
