"""Repair damaged conversations with the cheapest edits.

A sound conversation alternates between user and assistant, after at most one
system turn, and ends with the assistant.  Turns may be kept, given another
role or deleted, and empty turns may be inserted.  The cheapest edits are found
by depth-first branch and bound.

A conversation may have any number of turns: it is cut into pieces, each piece
is searched for every state in which it may begin and end, and a second step
picks the states that fit together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsheets.session import materialize

DELETE, INSERT, NEW_ROLE, TRUNCATED = 4, 3, 3, 3  # costs
NEVER = 1 << 60
PIECE_TURNS, PIECE_BYTES = 1000, 4 << 20

# Where a conversation stands: nothing yet, after a system, user or assistant turn.
STATES = range(4)
ROLES = (None, "system", "user", "assistant")
INITIALS = {"s": 1, "u": 2, "a": 3}
NEXT = (2, 2, 3, 2)  # the turn that must follow, unless a system turn opens the conversation
TAILS = ("", "II", "I", "")  # insertions that complete a conversation
TAIL_COSTS = [INSERT * len(tail) for tail in TAILS]

# A turn as the search sees it: the state it leads to (0: unknown role), whether
# it must go, whether it is truncated, and how many such turns follow each other.
Item = tuple[int, bool, bool, int]


def moves(item: Item, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at a turn in ASCII order: letter, turns passed, next state, cost."""
    kind, gone, cut, count = item
    yield "D", 1, state, DELETE * count
    yield "I", 0, NEXT[state], INSERT
    if not gone:
        if kind == NEXT[state] or (kind == 1 and state == 0):
            yield "K", 1, kind, TRUNCATED * cut
        if kind != NEXT[state]:
            yield "R", 1, NEXT[state], NEW_ROLE + TRUNCATED * cut


def suffix_bounds(items: list[Item], finish: list[int]) -> list[list[int]]:
    """What the turns from each place on cost at least, by state; ``finish`` is the cost of ending in each state."""
    later = finish
    bounds = [later]
    for item in reversed(items):
        now = [min(cost + later[to] for _, step, to, cost in moves(item, state) if step) for state in STATES]
        for state in (2, 3, 2, 1, 0):  # insertions lead from user to assistant and back
            now[state] = min(now[state], INSERT + now[NEXT[state]])
        bounds.append(now)
        later = now
    return bounds[::-1]


def cheapest_edits(items: list[Item], begin: int, finish: list[int]) -> tuple[int, int, str] | None:
    """End state, cost and letters of the cheapest edits, the ASCII-least of them; None if none can finish.

    Prefixes are tried in ASCII order.  One is given up if its cost and the
    bound of what follows exceed the incumbent's cost, or if an earlier prefix
    came to the same place and state at no higher cost.
    """
    bounds = suffix_bounds(items, finish)
    incumbent = bounds[0][begin]  # reached by always taking the move with the least bound
    if incumbent >= NEVER:
        return None
    least: dict[tuple[int, int], int] = {}
    stack: list[tuple[int, int, int, tuple | None]] = [(0, begin, 0, None)]
    while stack:
        at, state, cost, path = stack.pop()
        if cost + bounds[at][state] > incumbent or least.get((at, state), NEVER) <= cost:
            continue
        least[at, state] = cost
        if at == len(items):  # all that is left on the stack is dearer or later in ASCII order
            letters = []
            while path:
                path, letter = path
                letters.append(letter)
            return state, cost, "".join(reversed(letters))
        for letter, step, to, extra in reversed(list(moves(items[at], state))):
            stack.append((at + step, to, cost + extra, (path, letter * items[at][3] if letter == "D" else letter)))
    raise AssertionError("the bound is not reached")


def routes(items: list[Item], begins: bool, ends: bool) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits for each pair of states in which a piece may begin and end.

    A piece that begins its conversation begins in state 0; one that also ends it has a single best end.
    """
    finishes = [TAIL_COSTS] if begins and ends else [[0 if state == end else NEVER for state in STATES] for end in STATES]
    found = {}
    for begin in (0,) if begins else STATES:
        for finish in finishes:
            edits = cheapest_edits(items, begin, finish)
            if edits:
                found[begin, edits[0]] = edits[1:]
    return found


def join_routes(pieces: list[dict[tuple[int, int], tuple[int, str]]]) -> list[tuple[int, int]]:
    """Begin and end of every piece such that the whole conversation is cheapest, then ASCII-least."""
    left = TAIL_COSTS
    behind = [left]
    for ways in reversed(pieces):
        left = [min((cost + left[end] for (begin, end), (cost, _) in ways.items() if begin == state), default=NEVER) for state in STATES]
        behind.append(left)
    behind.reverse()
    state, chosen = 0, []
    for ways, now, later in zip(pieces, behind, behind[1:]):
        # No edits of a piece begin with other edits of it, so the least letters of each piece give the least text.
        _, end = min((letters, end) for (begin, end), (cost, letters) in ways.items() if begin == state and cost + later[end] == now[state])
        chosen.append((state, end))
        state = end
    return chosen


_ROUTE = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())])
_TURN = pa.struct([("role", pa.string()), ("text", pa.string()), ("kind", pa.int32()), ("gone", pa.bool_()), ("count", pa.int64())])
_COUNTS = ("n_blank", "n_duplicate", "n_truncated", "n_illegal", "n_turns")
_PIECE = [("part", pa.int32()), ("no", pa.int32()), ("turns", pa.list_(_TURN)), ("routes", pa.list_(_ROUTE))]
_PIECE += [(c, pa.int64()) for c in (*_COUNTS, "first_turn", "last_turn")] + [("first_kind", pa.int32()), ("last_kind", pa.int32()), ("whole", pa.bool_())]


def _legal(before: int, after: int) -> bool:
    return (before, after) in ((1, 2), (2, 3), (3, 2))


def _piece(rows: list[dict], begins: bool, ends: bool) -> dict:
    """One piece of a conversation with everything that the later steps need of it."""
    turns, items, count = [], [], dict.fromkeys(_COUNTS, 0)
    kinds = [INITIALS.get(r["role"][:1], 0) for r in rows]
    for r, kind in zip(rows, kinds):
        blank, cut = r["fault"] == "blank", r["fault"] == "truncated"
        again = r["copies"] - (r["first"] and not blank)  # blank or seen before
        count["n_blank" if blank else "n_duplicate"] += again
        count["n_illegal"] += (r["copies"] - 1) * (not _legal(kind, kind))
        if again < r["copies"]:
            count["n_truncated"] += cut
            turns.append({"role": r["role"], "text": r["text"], "kind": kind, "gone": False, "count": 1})
            items.append((kind, False, cut, 1))
        if again:
            turns.append({"role": None, "text": None, "kind": kind, "gone": True, "count": again})
            items.append((kind, True, False, again))
    count["n_illegal"] += sum(not _legal(a, b) for a, b in zip(kinds, kinds[1:]))
    numbers = [r["turn"] for r in rows if r["turn"] is not None]
    count["n_turns"] = len(set(numbers))
    found = routes(items, begins, ends)
    return count | {
        "turns": turns,
        "routes": [{"begin": b, "end": e, "cost": cost, "letters": letters} for (b, e), (cost, letters) in found.items()],
        "first_turn": min(numbers, default=None),
        "last_turn": max(numbers, default=None),
        "first_kind": kinds[0],
        "last_kind": kinds[-1],
        "whole": begins and ends,
    }


def _cut(most: int):
    """Pieces of at most ``most`` turns of a sorted partition; only its first and last may go on elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made, begins, size, total = TaskContext.get().partitionId(), 0, False, 0, 0
        kept: list[dict] = []

        pieces: list[dict] = []

        def batch_of() -> pa.RecordBatch:
            columns = [pa.array([p[name] for p in pieces], type_) for name, type_ in [("conv", kind), *_PIECE]]
            pieces.clear()
            return pa.RecordBatch.from_arrays(columns, ["conv", *(name for name, _ in _PIECE)])

        for batch in batches:
            kind = batch.schema.field("conv").type
            for row in batch.to_pylist():
                other = bool(kept) and row["conv"] != kept[0]["conv"]
                if other or len(kept) == most or size > PIECE_BYTES:
                    pieces.append(_piece(kept, begins, other) | {"conv": kept[0]["conv"], "part": part, "no": made})
                    total += size
                    made, begins, size, kept = made + 1, other, 0, []
                    if len(pieces) == 500 or total > PIECE_BYTES:
                        yield batch_of()
                        total = 0
                kept.append(row)
                size += len(row["text"])
        if kept:
            pieces.append(_piece(kept, begins, False) | {"conv": kept[0]["conv"], "part": part, "no": made})
        if pieces:
            yield batch_of()

    return run


_CHOICE = "part int, no int, begin int, end int, start long, last boolean, border long, shared long"


def _choose(pieces: pd.DataFrame) -> pd.DataFrame:
    """Which route each piece of one conversation takes, and what its border with the piece before adds."""
    pieces = pieces.sort_values(["part", "no"], ignore_index=True)
    ways = [{(r["begin"], r["end"]): (r["cost"], r["letters"]) for r in found} for found in pieces["routes"]]
    rows, start, before = [], 0, None
    for piece, way, (begin, end) in zip(pieces.itertuples(), ways, join_routes(ways)):
        border = before is not None and not _legal(before.last_kind, piece.first_kind)
        shared = before is not None and before.last_turn == piece.first_turn
        rows.append((piece.part, piece.no, begin, end, start, False, int(border), int(shared)))
        letters = way[begin, end][1]
        start += len(letters) - letters.count("D")
        before = piece
    rows[-1] = (*rows[-1][:5], True, *rows[-1][6:])
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _CHOICE.split(", ")])


def plan_repairs(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", piece_turns: int = PIECE_TURNS
) -> DataFrame:
    """All conversations in pieces, each with its turns and the edits chosen for it.

    Turns are taken by number, nulls first, then by role and text; a null role
    or text is one space.  A turn is blank without any character other than
    ASCII white space, a duplicate if the same role and text came earlier, and
    truncated if its last such character is none of ``.!?``.  Blank and
    duplicate turns must go.  Rows with a null conversation id form one
    conversation; an empty table gives no rows.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(conv_id).alias("conv"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, space).alias("role"), F.coalesce(text, space).alias("text")
    )
    # Copies are counted before anything is sorted, so that none of them fill a partition.
    rows = materialize(rows.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies")), "turns")
    same = ["conv", "role", F.sha2("text", 256).alias("digest")]
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    firsts = rows.groupBy(*same).agg(F.min(place).alias("place"), F.count("*").alias("n")).where("n > 1").drop("n")
    firsts = firsts.select(F.col("conv").alias("c"), F.col("role").alias("r"), "digest", F.col("place").alias("earliest"))
    met = F.col("conv").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.sha2("text", 256) == F.col("digest"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("none")
    judged = rows.join(firsts, met, "left").select(
        "conv", "turn", "role", "text", "copies", fault.alias("fault"), (F.col("earliest").isNull() | (F.col("earliest") == place)).alias("first")
    )
    order = ["conv", "turn", "role", "text"]
    schema = f"conv {dict(rows.dtypes)['conv']}, part int, no int, turns array<struct<role:string,text:string,kind:int,gone:boolean,count:long>>, "
    schema += "routes array<struct<begin:int,end:int,cost:long,letters:string>>, " + ", ".join(f"{c} long" for c in (*_COUNTS, "first_turn", "last_turn"))
    schema += ", first_kind int, last_kind int, whole boolean"
    pieces = materialize(judged.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_cut(piece_turns), schema), "pieces")

    # Most conversations are one piece; only the others need their pieces joined.
    small = ["conv", "part", "no", "routes", "first_turn", "last_turn", "first_kind", "last_kind"]
    chosen = pieces.where("not whole").select(small).groupBy("conv").applyInPandas(_choose, _CHOICE)
    alone = pieces.where("whole").select("part", "no", F.lit(0).alias("begin"), F.col("routes")[0]["end"].alias("end"), F.lit(0).cast("long").alias("start"), F.lit(True).alias("last"))
    alone = alone.withColumns({"border": F.lit(0).cast("long"), "shared": F.lit(0).cast("long")})
    choice = materialize(chosen.unionByName(alone), "repairs")
    joined = pieces.join(choice, ["part", "no"])
    route = F.filter("routes", lambda r: (r["begin"] == F.col("begin")) & (r["end"] == F.col("end")))[0]
    tail = F.when(F.col("last") & (F.col("end") == 1), TAILS[1]).when(F.col("last") & (F.col("end") == 2), TAILS[2]).otherwise("")
    return joined.withColumns({"edits": F.concat(route["letters"], tail), "cost": route["cost"] + INSERT * F.length(tail)}).drop("routes", "whole")


def repair_report(plan: DataFrame) -> DataFrame:
    """Per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do
    not follow each other; ``audit`` has a letter per edit: Keep, Delete,
    Insert, new Role.
    """
    gaps = F.max("last_turn") - F.min("first_turn") + 1 - F.sum(F.col("n_turns") - F.col("shared"))
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "no", "edits"))), lambda p: p["edits"]), "")
    return plan.groupBy(F.col("conv").alias("conv_id")).agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *(F.sum(f"n_{c}").alias(c) for c in ("blank", "duplicate", "truncated")),
        F.sum(F.col("n_illegal") + F.col("border")).alias("illegal"),
        F.sum("cost").alias("cost"),
        audit.alias("audit"),
    )


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, piece in enumerate(batch.to_pylist()):
            state, at, edits, made = piece["begin"], 0, piece["edits"], []
            for turn in [*piece["turns"], None]:
                while edits[at : at + 1] == "I":
                    state, at = NEXT[state], at + 1
                    made.append((ROLES[state], ""))
                if turn and edits[at] == "D":
                    at += turn["count"]
                elif turn:
                    kept = edits[at] == "K"
                    state, at = turn["kind"] if kept else NEXT[state], at + 1
                    made.append((turn["role"] if kept else ROLES[state], turn["text"]))
            roles, texts = zip(*made) if made else ((), ())
            places = pa.array(range(piece["start"], piece["start"] + len(made)), pa.int64())
            conv = batch["conv"].take(pa.array([i] * len(made), pa.int32()))
            yield pa.RecordBatch.from_arrays([conv, places, pa.array(roles, pa.string()), pa.array(texts, pa.string())], ["conv_id", "position", "role", "text"])


def repaired_turns(plan: DataFrame) -> DataFrame:
    """The turns after all edits: ``conv_id, position, role, text``, positions from 0."""
    schema = f"conv_id {dict(plan.dtypes)['conv']}, position long, role string, text string"
    return plan.select("conv", "begin", "start", "edits", "turns").mapInArrow(_apply, schema)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[tuple] = []
    running, conv, kind = None, None, None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for row in batch.to_pylist():
            line = f"{row['role']}:{row['text']}".encode()
            if running is None or row["conv_id"] != conv:
                if running is not None:
                    done.append((conv, running.hexdigest()))
                running, conv = hashlib.sha256(line), row["conv_id"]
            else:
                running.update(b"\n" + line)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (kind, pa.string()))], ["conv_id", "sha256"])
            done = []
    if running is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([running.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: ``conv_id, sha256``.

    A digest needs its text in order, so one task reads a conversation, but
    only as a stream of sorted turns.
    """
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(_digest, f"conv_id {dict(repaired.dtypes)['conv_id']}, sha256 string")
