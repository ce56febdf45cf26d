"""Repair the turn structure of conversations with the fewest edits.

A conversation should be an optional system turn and then pairs of user and assistant turns. The cheapest edits that get
there are a shortest path over four states (what the last kept turn was), found from the end backwards: a Viterbi search.

Long conversations are cut into chunks that are searched side by side. A chunk doesn't know the costs at its end, so it starts
from a guess. A fix-up pass runs it again from what its successor found, until both runs' costs differ by a constant: from
there on their decisions are the same. A few turns nearly always suffice. With the costs at all chunk ends known, edits are
traced forwards, in each chunk from every state it may be entered in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import new_job_dir

BLANKS = " \t\n\u000b\f\r"

#: A chunk ends at this many turns or characters, whichever comes first. Results don't depend on them.
CHUNK_TURNS, CHUNK_CHARS = 4096, 4 << 20

RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# States: nothing kept so far, or the last kept turn's role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state after a user or assistant turn is put behind each state.
_FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

# A turn's code: the kind of its role times three plus its condition.
_KINDS = {"s": 0, "u": 1, "a": 2}
_OTHER = 3
FINE, UNUSABLE, CUT = range(3)


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(cost, INSERT + costs[_FOLLOWING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


_END = _with_insertions([0, 1000, 1000, 0])
_GUESS = (0, 0, 0, 0)


def _choices(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn met in ``state``: letter, cost and next state, in the order of their letters."""
    kind, condition = divmod(code, 3)
    yield "D", DELETE, state
    if condition == UNUSABLE:
        return
    extra = TRUNCATED if condition == CUT else 0
    if kind == 0 and state == START:
        yield "K", extra, SYSTEM
    if (kind, _FOLLOWING[state]) in ((1, USER), (2, ASSISTANT)):
        yield "K", extra, _FOLLOWING[state]
    yield "R", RENAME + extra, _FOLLOWING[state]


class _Search:
    """Remembers each step: few different cost vectors occur once their smallest entry is taken off."""

    def __init__(self):
        self.before: dict = {}
        self.edits: dict = {}

    def step(self, after: tuple[int, ...], code: int) -> tuple[int, ...]:
        """Costs before a turn from those after it, less the smallest."""
        found = self.before.get((after, code))
        if found is None:
            costs = _with_insertions([min(cost + after[then] for _, cost, then in _choices(code, s)) for s in range(4)])
            found = self.before[after, code] = tuple(c - min(costs) for c in costs)
        return found

    def edit(self, after: tuple[int, ...], code: int, state: int) -> tuple[str, int, int]:
        """The cheapest edits of a turn and before it, of equal ones the least in ASCII: letters, cost, next state."""
        found = self.edits.get((after, code, state))
        if found is None:
            here = _with_insertions([min(cost + after[then] for _, cost, then in _choices(code, s)) for s in range(4)])
            letters, spent, at = "", 0, state
            while found is None:
                options = {letter: (cost, then) for letter, cost, then in _choices(code, at) if cost + after[then] == here[at]}
                if "D" not in options and INSERT + here[_FOLLOWING[at]] == here[at]:
                    letters, spent, at = letters + "I", spent + INSERT, _FOLLOWING[at]
                    continue
                letter = min(options)
                cost, then = options[letter]
                found = letters + letter, spent + cost, then
            self.edits[after, code, state] = found
        return found

    def costs(self, codes: bytes, after: tuple[int, ...]) -> list[tuple[int, ...]]:
        """Costs before each turn and, as the last entry, after all."""
        out = [after]
        for code in reversed(codes):
            out.append(self.step(out[-1], code))
        return out[::-1]

    def rerun(self, codes: bytes, guess: tuple[int, ...], after: tuple[int, ...], before: tuple[int, ...]) -> tuple[int, ...]:
        """Costs before all turns, from ``after`` instead of ``guess``, which led to ``before``."""
        for code in reversed(codes):
            if guess == after:
                return before
            guess, after = self.step(guess, code), self.step(after, code)
        return after

    def trace(self, codes: bytes, after: tuple[int, ...], state: int) -> tuple[list[str], int, int]:
        """Letters for each turn, their cost and the state at the end."""
        costs, letters, total = self.costs(codes, after), [], 0
        for code, then in zip(codes, costs[1:]):
            edits, cost, state = self.edit(then, code, state)
            letters.append(edits)
            total += cost
        return letters, total, state


def _lowest(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


# --------------------------------------------------------------------------- chunks

_CHUNK = (
    "conv_id bigint, part bigint, codes binary, roles array<string>, texts array<string>, blank bigint, duplicate bigint, "
    "truncated bigint, illegal bigint, first_role string, last_role string, first_turn bigint, last_turn bigint, turns bigint"
)


def _illegal(before: str, after: str) -> bool:
    return before[:1] + after[:1] not in ("su", "ua", "au")


def _chunk(conv_id: int, part: int, rows: list[dict]) -> dict:
    faults = [r["fault"] for r in rows]
    roles, turns = [r["role"] for r in rows], [r["turn"] for r in rows if r["turn"] is not None]
    condition = {None: FINE, "blank": UNUSABLE, "duplicate": UNUSABLE, "truncated": CUT}
    return {
        "conv_id": conv_id,
        "part": part,
        "codes": bytes(_KINDS.get(r["role"][:1], _OTHER) * 3 + condition[r["fault"]] for r in rows),
        "roles": roles,
        "texts": [r["text"] for r in rows],
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(map(_illegal, roles, roles[1:])),
        "first_role": roles[0],
        "last_role": roles[-1],
        "first_turn": turns[0] if turns else None,
        "last_turn": turns[-1] if turns else None,
        "turns": len(set(turns)),
    }


def _cut_chunks(batches: Iterator[pa.RecordBatch], chunk_turns: int) -> Iterator[pa.RecordBatch]:
    """Chunks of a task's turns, which are sorted; tasks hold consecutive ranges, so ``part`` orders all chunks."""
    part, rows, chars, last, out = TaskContext.get().partitionId() << 32, [], 0, None, []
    schema = pa.schema(
        [(name, {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}.get(kind, pa.list_(pa.string())))
         for name, kind in (field.split() for field in _CHUNK.split(", "))]
    )
    for batch in batches:
        for row in batch.to_pylist():
            if rows and (row["conv_id"] != last["conv_id"] or len(rows) >= chunk_turns or chars >= CHUNK_CHARS):
                out.append(_chunk(last["conv_id"], part, rows))
                part, rows, chars = part + 1, [], 0
            same = last is not None and all(row[c] == last[c] for c in ("conv_id", "turn", "role", "text"))
            if row["fault"] is None or row["fault"] == "truncated":
                if row["repeated"] or same:
                    row["fault"] = "duplicate"
            rows.append(row)
            chars += len(row["text"])
            last = row
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if rows:
        yield pa.RecordBatch.from_pylist([_chunk(last["conv_id"], part, rows)], schema)


def _sorted_chunks(turns: DataFrame, chunk_turns: int) -> DataFrame:
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    ending = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    fault = F.when(ending == "", "blank").when(~ending.isin(".", "!", "?"), "truncated")
    t = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"), fault.alias("fault")
    )
    t = t.withColumn("said", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    # Texts said once can't be duplicates; the others need the turn they were first said in (nulls come first).
    when = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))
    said = t.where("fault IS NULL OR fault = 'truncated'").groupBy("conv_id", "said")
    first = said.agg(F.count(F.lit(1)).alias("times"), F.min(when).alias("first")).where("times > 1").drop("times")
    t = t.join(first, ["conv_id", "said"], "left").select(
        "conv_id", "turn", "role", "text", "fault", F.coalesce(when > F.col("first"), F.lit(False)).alias("repeated")
    )
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_first(), F.col("role").asc()]
    return t.repartitionByRange(*order).sortWithinPartitions(*order, "text").mapInArrow(lambda batches: _cut_chunks(batches, chunk_turns), _CHUNK)


# --------------------------------------------------------------------------- search over chunks

_COSTS = "conv_id bigint, part bigint, place bigint, codes binary, after array<bigint>, before array<bigint>"
_ENTRIES = "conv_id bigint, part bigint, after array<bigint>, state bigint"


def _by_row(function, schema: str):
    """Turn ``function(rows) -> rows`` over dictionaries into a function for ``mapInArrow``."""
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<bigint>": pa.list_(pa.int64())}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for row in function(row for batch in batches for row in batch.to_pylist()):
            out.append(row)
            if len(out) == 256:
                yield pa.RecordBatch.from_pylist(out, arrow)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, arrow)

    return run


def _guess(rows: Iterator[dict]) -> Iterator[dict]:
    search = _Search()
    for row in rows:
        after = _END if row["place"] == row["pieces"] else _GUESS
        yield row | {"after": after, "before": search.costs(row["codes"], after)[0]}


def _fix_up(rows: Iterator[dict]) -> Iterator[dict]:
    search = _Search()
    for row in rows:
        guess, before = tuple(row["after"]), tuple(row["before"])
        after = tuple(row["next_before"] or guess)
        yield row | {"after": after, "before": search.rerun(row["codes"], guess, after, before)}


def _ends(rows: Iterator[dict]) -> Iterator[dict]:
    search = _Search()
    for row in rows:
        yield row | {"ends": [search.trace(row["codes"], tuple(row["after"]), state)[2] for state in range(4)]}


def _enter(rows: Iterator[dict]) -> Iterator[dict]:
    """The state in which each chunk is entered, following a conversation's chunks in order."""
    state = START
    for row in rows:
        state = START if row["place"] == 1 else state
        yield row | {"state": state}
        state = row["ends"][state]


def _stitch(chunks: DataFrame, places: DataFrame, folder: str) -> DataFrame:
    """Costs behind each chunk of conversations that have several, and the state each is entered in."""
    spark, long = chunks.sparkSession, places.where("pieces > 1")
    guessed = long.join(chunks.select("conv_id", "part", "codes"), ["conv_id", "part"]).mapInArrow(_by_row(_guess, _COSTS), _COSTS)
    guessed.write.parquet(f"{folder}/costs_0")
    successor, step = Window.partitionBy("conv_id").orderBy("place"), 0
    while True:
        costs = spark.read.parquet(f"{folder}/costs_{step}").withColumn("next_before", F.lead("before").over(successor))
        if costs.where("next_before <> after").isEmpty():
            break
        step += 1
        costs.mapInArrow(_by_row(_fix_up, _COSTS), _COSTS).write.parquet(f"{folder}/costs_{step}")
    traced = _COSTS.replace("before array<bigint>", "ends array<bigint>")
    ends = costs.drop("next_before").mapInArrow(_by_row(_ends, traced), traced).drop("codes")
    return ends.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_by_row(_enter, _ENTRIES), _ENTRIES)


# --------------------------------------------------------------------------- results

_COUNTS = ["blank", "duplicate", "truncated", "illegal"]
_EDGES = ["first_role", "last_role", "first_turn", "last_turn", "turns"]
_PIECE = (
    "conv_id bigint, place bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, first_role string, "
    "last_role string, first_turn bigint, last_turn bigint, turns bigint, cost bigint, audit string, repaired string, sha256 string"
)
_RESULT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired_sha256 string"
)


def _repaired(row: dict, letters: list[str], state: int) -> Iterator[str]:
    """The turns that are left of a chunk, as ``role:text``."""
    for edits, role, text in zip(letters, row["roles"], row["texts"]):
        for letter in edits:
            if letter == "D":
                continue
            state = SYSTEM if letter == "K" and state == START and role[:1] == "s" else _FOLLOWING[state]
            yield f"{ROLES[state]}:" if letter == "I" else f"{role if letter == 'K' else ROLES[state]}:{text}"


def _edit(rows: Iterator[dict]) -> Iterator[dict]:
    search = _Search()
    for row in rows:
        after, state = tuple(row["after"] or _END), row["state"] or START
        letters, cost, end = search.trace(row["codes"], after, state)
        left = list(_repaired(row, letters, state))
        if row["place"] == row["pieces"]:
            while end not in (START, ASSISTANT):
                end = _FOLLOWING[end]
                letters.append("I")
                left.append(f"{ROLES[end]}:")
                cost += INSERT
        text = "\n".join(left) if left else None
        # The text of a conversation in one piece is done with; only pieces of long ones travel on.
        digest = hashlib.sha256((text or "").encode()).hexdigest() if row["pieces"] == 1 else None
        yield row | {"cost": cost, "audit": "".join(letters), "repaired": None if digest else text, "sha256": digest}


def _summarise(rows: Iterator[dict]) -> Iterator[dict]:
    """One row for each conversation from its pieces in order, without holding their texts."""
    total, audit, digest, last = None, [], None, None

    def finished() -> dict:
        span = 0 if total["first"] is None else total["last"] - total["first"] + 1 - total["turns"]
        return total | {"gaps": span, "audit": "".join(audit), "repaired_sha256": total["sha256"] or digest.hexdigest()}

    for row in rows:
        if row["place"] == 1:
            if total:
                yield finished()
            total, audit, digest = {**row, "first": row["first_turn"], "last": row["last_turn"]}, [row["audit"]], hashlib.sha256()
            started = False
        else:
            for name in [*_COUNTS, "cost", "turns"]:
                total[name] += row[name]
            total["illegal"] += _illegal(last["last_role"], row["first_role"])
            total["turns"] -= row["first_turn"] is not None and row["first_turn"] == total["last"]
            total["first"] = row["first_turn"] if total["first"] is None else total["first"]
            total["last"] = total["last"] if row["last_turn"] is None else row["last_turn"]
            audit.append(row["audit"])
        if row["repaired"] is not None:
            digest.update((("\n" if started else "") + row["repaired"]).encode())
            started = True
        last = row
    if total:
        yield finished()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend its structure.

    ``turns`` has ``conv_id`` and ``turn`` (whole numbers), ``role`` and ``text``; other columns are ignored. Turns are taken
    by ``turn``, nulls first, ties by role and text. A turn's first fault counts: ``blank``, ``duplicate`` (role and text were
    there before) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). ``illegal`` counts neighbours whose roles don't follow
    each other, ``gaps`` the numbers missing between the first and last turn.

    ``audit`` names the edits in order: Keep (free), Rename the role (1), Delete (2, the only one for blank and duplicate
    turns) and Insert an empty turn (5); a truncated turn that stays costs 5 more. Of equally cheap edits, those whose
    letters come first in ASCII are taken. ``repaired_sha256`` is the digest of the ``role:text`` lines that result.

    Null roles and texts count as empty. Rows without ``conv_id`` are left out. Conversations listed in
    ``conversations`` (``conv_id``) that have no turns come with zeros and an empty audit. An empty table gives an empty result.
    """
    spark, folder = turns.sparkSession, new_job_dir(turns.sparkSession, "conversation_repair")
    _sorted_chunks(turns, chunk_turns).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    conversation = Window.partitionBy("conv_id")
    places = spark.read.parquet(f"{folder}/chunks").select(
        "conv_id",
        "part",
        F.row_number().over(conversation.orderBy("part")).cast("bigint").alias("place"),
        F.count(F.lit(1)).over(conversation).alias("pieces"),
    )
    entries = _stitch(chunks, places, folder)
    known = places.where("pieces > 1").join(entries, ["conv_id", "part"])
    pieces = chunks.join(known, ["conv_id", "part"], "left").withColumns(
        {"place": F.coalesce("place", F.lit(1).cast("bigint")), "pieces": F.coalesce("pieces", F.lit(1).cast("bigint"))}
    )
    edited = pieces.mapInArrow(_by_row(_edit, _PIECE), _PIECE)
    found = edited.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_by_row(_summarise, _RESULT), _RESULT)
    if conversations is None:
        return found
    listed = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    missing = {name: 0 for name in ["gaps", *_COUNTS, "cost"]}
    return listed.join(found, "conv_id", "left").na.fill({**missing, **empty})
