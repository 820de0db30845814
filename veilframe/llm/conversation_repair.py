"""Cheapest repair of damaged conversations, by parsing their roles with a graph-structured stack.

A conversation is well formed if it is empty or holds an optional system turn
and then pairs of a user and an assistant turn.  Turns may be kept (K), given
another role (R), deleted (D) or inserted (I), each at a price.  While the
turns are read in order, all repairs so far that end in the same stack top are
merged: only the cheapest stays, and of equally cheap ones the one whose
letters come first.  Four stack tops therefore stand for every possible repair.

Turns are sorted over all partitions, so a conversation of any length is
parsed in parts.  A part is parsed from each stack top that may stand before
it; a second, small step links the parts of each conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.llm.frames import shuffle_partitions
from veilframe.session import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"

START = "^"
FOLLOWS = {START: "su", "s": "u", "u": "a", "a": "u"}  # roles that may stand on each stack top
FILLS = {START: "u", "s": "u", "u": "a", "a": "u"}  # the role that an inserted or changed turn gets there
TAILS = {START: "", "s": "ua", "u": "a", "a": ""}  # roles still missing at the end
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

BATCH = 5_000
PART_SCHEMA = (
    "conv {conv}, part int, entry string, exit string, cost long, place int, illegal long, first string, last string, "
    "turns array<struct<turn {turn}, digest long, edits string, roles string>>"
)


@lru_cache(maxsize=1000)
def _moves(role: str, fault: str) -> dict[str, dict[str, tuple[int, str, str]]]:
    """By stack top before and after one turn: cost, letters and resulting roles of the cheapest edits."""
    found = {}
    for start in FOLLOWS:
        best, top, filled = {}, start, ""
        for inserted in range(3):  # one more would lead back to an earlier stack top
            options = [(DELETE, "D", top, "")]
            if fault not in ("blank", "duplicate"):
                price = TRUNCATED * (fault == "truncated")
                options.append((price + REROLE, "R", FILLS[top], FILLS[top]))
                if role and role in FOLLOWS[top]:
                    options.append((price, "K", role, role))
            for cost, letter, to, left in options:
                new = (INSERT * inserted + cost, "I" * inserted + letter, filled + left)
                best[to] = min(best.get(to, new), new)
            top = FILLS[top]
            filled += top
        found[start] = best
    return found


@lru_cache(maxsize=100_000)
def _read_turn(tops: tuple, role: str, fault: str) -> tuple[int, tuple, dict]:
    """One turn on all stack tops ``(top, cost, place)``; ``place`` orders their repairs by letters.

    Returns the cost that all new tops share, the new tops, and for each the
    top below it with the edits and roles between.
    """
    best = {}
    for top, cost, place in tops:
        for to, (more, edits, roles) in _moves(role, fault)[top].items():
            new = (cost + more, place, edits, top, roles)
            best[to] = min(best.get(to, new), new)
    least = min(x[0] for x in best.values())
    order = sorted(best, key=lambda to: best[to][1:3])
    return least, tuple((to, best[to][0] - least, i) for i, to in enumerate(order)), {to: best[to][2:] for to in best}


def parse(turns: list[tuple[str, str]], entry: str = START) -> Iterator[tuple[str, int, int, list[tuple[str, str]]]]:
    """The cheapest repair of ``(role initial, fault)`` turns for each stack top that may end them.

    Gives the top, the cost, the place among the repairs ordered by letters,
    and the edits and resulting roles of each turn.
    """
    tops, cost, below = ((entry, 0, 0),), 0, []
    for role, fault in turns:
        more, tops, links = _read_turn(tops, role, fault)
        cost += more
        below.append(links)
    for top, extra, place in tops:
        edits, at = [], top
        for links in reversed(below):
            letters, at, roles = links[at]
            edits.append((letters, roles))
        yield top, cost + extra, place, edits[::-1]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The repairs of each conversation within one partition of sorted turns."""
    part, opening = TaskContext.get().partitionId(), True
    for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
        keys, turns = [], []
        for _, turn, digest, role, fault, copies in rows:
            keys += [(turn, digest)] * copies
            turns += [(role, fault)] + [(role, fault if fault == "blank" else "duplicate")] * (copies - 1)
        illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:], strict=False))
        # Only the first conversation of a partition can have begun in an earlier one.
        for entry in FOLLOWS if opening else START:
            for top, cost, place, edits in parse(turns, entry):
                yield {
                    "conv": conv, "part": part, "entry": entry, "exit": top, "cost": cost, "place": place,
                    "illegal": illegal, "first": turns[0][0], "last": turns[-1][0],
                    "turns": [{"turn": t, "digest": d, "edits": e, "roles": r} for (t, d), (e, r) in zip(keys, edits, strict=True)],
                }
        opening = False


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """For each part of each conversation the stack tops that its cheapest repair passes."""
    for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
        tops, illegal, before = {START: (0, 0, None)}, 0, None
        for part, among in groupby(rows, key=lambda row: row[1]):
            best = {}
            for _, _, entry, top, cost, place, within, first, last in among:
                if entry in tops:
                    spent, order, chain = tops[entry]
                    new = (spent + cost, order, place, (chain, part, entry, top))
                    best[top] = min(best.get(top, new), new, key=lambda x: x[:3])
            illegal += within + (before is not None and before + first not in ("su", "ua", "au"))
            before = last
            order = sorted(best, key=lambda top: best[top][1:3])
            tops = {top: (best[top][0], order.index(top), best[top][3]) for top in best}
        cost, _, top = min((cost + INSERT * len(TAILS[top]), order, top) for top, (cost, order, _) in tops.items())
        chain, tail = tops[top][2], TAILS[top]
        while chain:
            chain, part, entry, exit_top = chain
            yield {"conv": conv, "part": part, "entry": entry, "exit": exit_top, "tail": tail, "cost": cost, "illegal": illegal}
            tail, cost, illegal = "", 0, 0


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _faults(turns: DataFrame) -> DataFrame:
    """Equal rows as one: ``conv, turn, digest, role, fault, copies``.  Copies after the first are duplicates."""
    text_end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    seen = turns.select("conv", "turn", "digest", _initial(F.col("role")).alias("role"), text_end.alias("end"))
    rows = seen.groupBy("conv", "turn", "digest", "role", "end").agg(F.count("*").cast("int").alias("copies"))
    first = seen.groupBy("conv", "digest").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    repeated = ~F.col("turn").eqNullSafe(F.col("first.turn"))
    fault = F.when(F.col("end") == "", "blank").when(repeated, "duplicate").when(~F.col("end").isin(*".!?"), "truncated").otherwise("")
    same = F.col("r.conv").eqNullSafe(F.col("f.conv")) & F.expr("r.digest = f.digest")
    return rows.alias("r").join(first.alias("f"), same).select("r.conv", "turn", "r.digest", "role", fault.alias("fault"), "copies")


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """``(report, repaired)`` of the conversations in ``turns``.

    ``report`` has a row for each conversation: ``gaps`` in its turn numbers,
    the turns that are ``blank``, ``duplicate`` (role and text seen earlier) or
    else ``truncated`` (no full stop, exclamation or question mark at the end),
    neighbours with ``illegal`` roles, and ``cost`` and ``audit`` (one letter for
    each edit) of the cheapest repair.  ``repaired`` has the turns that it leaves:
    the id, ``place`` (what they are ordered by), ``role`` and ``text``.

    Turns are ordered by number, those without one first; turns with the same
    number by content.  A null text is blank, and a null role no role.  Rows
    without an id form one conversation.  An empty table gives empty results,
    and a conversation without turns appears in neither.  Other columns are
    ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turns = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    turns = turns.withColumn("digest", F.xxhash64("role", "text"))
    kinds = {c: turns.schema[c].dataType.simpleString() for c in ("conv", "turn")}
    faults = stored(_faults(turns), "turn-faults")

    ordered = faults.repartitionByRange(shuffle_partitions(turns.sparkSession), "conv", "turn", "digest").sortWithinPartitions("conv", "turn", "digest")
    parts = _mapped(ordered, _parts, PART_SCHEMA.format(**kinds))
    parts = stored(parts, "repaired-parts")
    small = parts.drop("turns").repartition("conv").sortWithinPartitions("conv", "part")
    linked = _mapped(small, _linked, f"conv {kinds['conv']}, part int, entry string, exit string, tail string, cost long, illegal long")
    same = F.col("l.conv").eqNullSafe(F.col("p.conv")) & F.expr("l.part = p.part and l.entry = p.entry and l.exit = p.exit")
    chosen = stored(linked.alias("l").join(parts.alias("p"), same).select("l.conv", "l.part", "l.tail", "l.cost", "l.illegal", "p.turns"), "repairs")

    copies = lambda fault, more: F.sum(F.when(F.col("fault") == fault, F.col("copies") if more else 1).otherwise(0))
    numbers = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    further = F.sum(F.when(F.col("fault").isin("", "truncated"), F.col("copies") - 1).otherwise(0))
    counts = faults.groupBy("conv").agg(
        numbers.cast("long").alias("gaps"), copies("blank", True).alias("blank"),
        (copies("duplicate", True) + further).alias("duplicate"), copies("truncated", False).alias("truncated"),
    )
    letters = F.concat(F.array_join("turns.edits", ""), F.repeat(F.lit("I"), F.length("tail")))
    whole = chosen.groupBy("conv").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_sort(F.collect_list(F.struct("part", letters.alias("letters")))).alias("parts"))
    report = counts.alias("c").join(whole.alias("w"), F.col("c.conv").eqNullSafe(F.col("w.conv"))).select(
        F.col("c.conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("parts.letters", "").alias("audit")
    )
    return report, _repaired(turns, chosen).withColumnRenamed("conv", conv_col)


def _mapped(df: DataFrame, rows, schema: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: _batches(rows(batches), arrow), schema)


def _repaired(turns: DataFrame, chosen: DataFrame) -> DataFrame:
    """``conv, place, role, text`` of the turns that the chosen edits leave."""
    named = lambda initial: F.when(initial == "u", "user").when(initial == "a", "assistant")
    each = chosen.select("conv", "part", F.posexplode("turns").alias("at", "t")).select("conv", "part", "at", "t.*")
    # The last role of a turn's edits is its own, unless it was deleted; those before were inserted.
    deleted = F.col("edits").endswith("D")
    inserts = each.where("length(roles) > if(endswith(edits, 'D'), 0, 1)").select(
        "conv", "part", "at", F.posexplode(F.split(F.when(deleted, F.col("roles")).otherwise(F.expr("left(roles, length(roles) - 1)")), "")).alias("n", "initial")
    )
    tails = chosen.where("tail <> ''").select("conv", "part", F.size("turns").alias("at"), F.posexplode(F.split("tail", "")).alias("n", "initial"))
    made = inserts.unionByName(tails).select("conv", F.struct("part", "at", "n").alias("place"), named(F.col("initial")).alias("role"), F.lit("").alias("text"))
    left = each.where(~deleted).select("conv", "turn", "digest", F.struct("part", "at", F.length("roles").alias("n")).alias("place"), "edits", F.right("roles", F.lit(1)).alias("initial"))
    texts = turns.dropDuplicates(["conv", "turn", "digest"])
    same = F.col("l.conv").eqNullSafe(F.col("t.conv")) & F.col("l.turn").eqNullSafe(F.col("t.turn")) & (F.col("l.digest") == F.col("t.digest"))
    role = F.when(F.col("edits").endswith("R"), named(F.col("initial"))).otherwise(F.col("t.role"))
    own = left.alias("l").join(texts.alias("t"), same).select("l.conv", "place", role.alias("role"), "t.text")
    return own.unionByName(made)


def conversation_digests(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order, as lowercase hex.

    The turns pass through the hash one by one, so a conversation's length
    does not matter to a task's memory.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
            found, line = hashlib.sha256(), ""
            for _, role, text in rows:
                found.update(f"{line}{role}:{text}".encode())
                line = "\n"
            yield {"conv": conv, "repaired_sha256": found.hexdigest()}

    ordered = repaired.repartition(conv_col).sortWithinPartitions(conv_col, "place").select(conv_col, "role", "text")
    kind = repaired.schema[conv_col].dataType.simpleString()
    return _mapped(ordered, digests, f"conv {kind}, repaired_sha256 string").withColumnRenamed("conv", conv_col)
