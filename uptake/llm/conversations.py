"""Repair the structure of conversations at the least cost.

A sound conversation is a system turn or none, then pairs of a user and an
assistant turn; an empty one is sound as well. Rows can be kept, given another role, deleted,
and empty turns inserted. A place between rows and what the grammar expects there make a
node; edits are arcs between nodes. Costs to the end are found from the last row back,
for all conversations of a batch at once.

Several cheapest repairs are told apart by their audits, the initials of their
edits. Nodes are ranked by the initials of their next one, two, four and so on edits:
each length follows from two of half the length, as every node also points to where its
edits lead. The ranks choose among the grammar's starts, and the pointers give the path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits, and of each row left in that ends in mid-sentence.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Initials of the edits in ASCII order; 0 stands for the end of an audit.
EDITS = np.frombuffer(b"\0DIKR", np.uint8)
END, DROPPED, INSERTED, KEPT, REROLED = range(5)
#: What the grammar expects: nothing more, a system turn, a first user turn, an assistant turn, or a user turn or the end.
NOTHING, SYSTEM, FIRST, REPLY, NEXT = range(5)
#: Initial of the role that fits, and what is expected after it.
FITS = {SYSTEM: ("s", FIRST), FIRST: ("u", REPLY), REPLY: ("a", NEXT), NEXT: ("u", REPLY)}
ROLES = {REPLY: "user", NEXT: "assistant"}
_SPACE = " \t\n\x0b\f\r"
_FAR = 1 << 60
#: Rows that a task repairs together; longer conversations stay whole.
BATCH_ROWS = 20_000


def costs_to_end(lengths: np.ndarray, initials: np.ndarray, delete: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Least cost from each place (a conversation of n rows has n + 1) and expectation to a sound end."""
    ends = np.cumsum(lengths + 1) - 1
    last_row = np.cumsum(lengths) - 1
    cost = np.full((int(lengths.sum()) + len(lengths), 5), _FAR, np.int64)
    cost[ends] = [0, _FAR, 2 * INSERT, INSERT, 0]
    stay = np.where(delete, _FAR, cut * TRUNCATED)
    for back in range(int(lengths.max(initial=0))):
        at = np.flatnonzero(lengths > back)
        here, row = ends[at] - back - 1, last_row[at] - back
        after = cost[here + 1]
        best = after + DELETE
        for state, (initial, then) in FITS.items():
            keep = np.where(initials[row] == initial, stay[row], _FAR)
            if state != SYSTEM:
                keep = np.minimum(keep, stay[row] + REROLE)
            best[:, state] = np.minimum(best[:, state], keep + after[:, then])
        reply, following = best[:, REPLY].copy(), best[:, NEXT].copy()
        best[:, REPLY] = np.minimum(reply, following + INSERT)
        best[:, NEXT] = np.minimum(following, reply + INSERT)
        best[:, FIRST] = np.minimum(best[:, FIRST], best[:, REPLY] + INSERT)
        cost[here] = np.minimum(best, _FAR)
    return cost


def cheapest_arcs(cost: np.ndarray, lengths: np.ndarray, initials: np.ndarray, delete: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node the least initial among the edits on cheapest paths, and the node that edit leads to.

    No two edits of a node share an initial. The last node is where audits end.
    """
    places = len(cost)
    last = np.zeros(places, bool)
    last[np.cumsum(lengths + 1) - 1] = True
    row = np.arange(places) - np.repeat(np.arange(len(lengths)), lengths + 1)
    row[last] = 0
    if not len(initials):
        initials, delete, cut = np.array([""]), np.array([True]), np.array([False])
    after = np.where(last[:, None], _FAR, np.roll(cost, -1, axis=0))
    stay = np.where(last | delete[row], _FAR, cut[row] * TRUNCATED)
    label = np.zeros((places, 5), np.int64)
    target = np.full((places, 5), places * 5, np.int64)
    base = np.arange(places) * 5

    def take(state: int, edit: int, price: np.ndarray, to: np.ndarray) -> None:
        best = (price == cost[:, state]) & (cost[:, state] < _FAR)
        label[best, state], target[best, state] = edit, to[best]

    for state in range(5):  # from the greatest initial to the least, which stays
        if state in FITS:
            initial, then = FITS[state]
            if state != SYSTEM:
                take(state, REROLED, stay + REROLE + after[:, then], base + 5 + then)
            take(state, KEPT, np.where(initials[row] == initial, stay, _FAR) + after[:, then], base + 5 + then)
            if state != SYSTEM:
                take(state, INSERTED, cost[:, then] + INSERT, base + then)
        take(state, DROPPED, after[:, state] + DELETE, base + 5 + state)
    return np.append(label.ravel(), END), np.append(target.ravel(), places * 5)


def least_paths(label: np.ndarray, target: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes on each conversation's least path, in order: ``(conversation, node)``.

    ``starts`` has a row of nodes for each conversation, of which ``allowed`` ones count.
    """
    end = len(label) - 1
    rank, pointers = label, [target]
    while True:
        pairs = rank * (int(rank.max()) + 1) + rank[pointers[-1]]
        rank = np.unique(pairs, return_inverse=True)[1]
        if (pointers[-1] == end).all():
            break
        pointers.append(pointers[-1][pointers[-1]])
    first = np.where(allowed, rank[starts], len(rank)).argmin(1)
    node = starts[np.arange(len(starts)), first]
    of, step = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for k, pointer in enumerate(pointers):
        more = pointer[node]
        real = more != end
        of, step, node = np.append(of, of[real]), np.append(step, step[real] + (1 << k)), np.append(node, more[real])
    order = np.lexsort((step, of))
    return of[order], node[order]


def repair_batch(rows: pd.DataFrame) -> pd.DataFrame:
    """Faults and cheapest repair of each conversation of a sorted frame that holds whole ones."""
    new = rows["key"].ne(rows["key"].shift()).to_numpy()
    of = np.cumsum(new) - 1
    lengths = np.bincount(of)
    initials = rows["role"].str[:1].to_numpy(str)
    blank = (rows["ending"] == "").to_numpy()
    copy = rows.duplicated(["key", "role", "text"]).to_numpy() & ~blank
    cut = ~rows["ending"].isin([".", "!", "?"]).to_numpy() & ~blank & ~copy
    delete = blank | copy

    cost = costs_to_end(lengths, initials, delete, cut)
    label, target = cheapest_arcs(cost, lengths, initials, delete, cut)
    firsts = np.cumsum(lengths + 1) - lengths - 1
    choices = cost[firsts][:, [NOTHING, SYSTEM, FIRST]]
    conversation, node = least_paths(label, target, firsts[:, None] * 5 + np.array([NOTHING, SYSTEM, FIRST]), choices == choices.min(1, keepdims=True))
    edit = label[node]
    real = edit != END
    conversation, node, edit = conversation[real], node[real], edit[real]
    row, reached = node // 5 - conversation, target[node] % 5

    audits = np.split(EDITS[edit], np.cumsum(np.bincount(conversation, minlength=len(lengths)))[:-1])
    roles: list[list[str]] = [[] for _ in lengths]
    texts: list[list[str]] = [[] for _ in lengths]
    old_roles, old_texts = rows["role"].tolist(), rows["text"].tolist()
    for c, r, e, to in zip(conversation.tolist(), row.tolist(), edit.tolist(), reached.tolist()):
        if e != DROPPED:
            roles[c].append(old_roles[r] if e == KEPT else ROLES[to])
            texts[c].append("" if e == INSERTED else old_texts[r])

    pairs = np.char.add(initials[:-1], initials[1:]) if len(initials) > 1 else np.zeros(0, str)
    odd = ~np.isin(pairs, ["su", "ua", "au"]) & ~new[1:]
    turns = rows.assign(of=of)[rows["has_turn"].to_numpy()].groupby("of")["turn"].agg(["min", "max", "nunique"])
    gaps = (turns["max"] - turns["min"] + 1 - turns["nunique"]).reindex(range(len(lengths)), fill_value=0)

    def count(flags: np.ndarray) -> np.ndarray:
        return np.bincount(of, flags, len(lengths)).astype(np.int64)

    return pd.DataFrame({
        "key": rows["key"].to_numpy()[new], "gaps": gaps.to_numpy(np.int64), "blank": count(blank), "duplicate": count(copy),
        "truncated": count(cut), "illegal": count(np.append(False, odd)), "cost": choices.min(1),
        "audit": [a.tobytes().decode() for a in audits], "roles": roles, "texts": texts,
    })


def _whole_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < BATCH_ROWS:
            continue
        rows = pd.concat(held, ignore_index=True)
        cut = int((rows["key"] != rows["key"].iloc[-1]).sum())
        if cut:
            yield rows.iloc[:cut].reset_index(drop=True)
        held = [rows.iloc[cut:]]
    if held and len(rows := pd.concat(held, ignore_index=True)):
        yield rows


def repair_conversations(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    Rows go by turn, those without a turn first, and rows of one turn by role and text. The first
    fault of a row counts: blank, duplicate (role and text seen before) or truncated (no
    full stop, exclamation or question mark at the end). Returns the id, ``gaps``
    (missing turn numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours
    whose roles don't follow each other), ``cost``, ``audit`` and ``repaired``, an array of role and
    text. Null roles and texts count as empty; rows without an id form one conversation. An
    empty table gives no rows. A task holds one conversation at a time besides a small batch.
    """
    text, role = F.coalesce(F.col(text_column), F.lit("")), F.coalesce(F.col(role_column), F.lit(""))
    turn = F.col(turn_column).cast("long")
    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col(id_column).cast("string")), F.lit("")).alias("key"), turn.isNotNull().alias("has_turn"),
        F.coalesce(turn, F.lit(0)).alias("turn"), role.alias("role"), text.alias("text"),
        F.right(F.rtrim(text, F.lit(_SPACE)), F.lit(1)).alias("ending"),
    )
    dealt = rows.repartition("key").sortWithinPartitions("key", "has_turn", "turn", "role", "text")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _whole_conversations(batches):
            yield repair_batch(batch)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = dealt.mapInPandas(
        repair, f"key string, {', '.join(f'{c} long' for c in counts)}, audit string, roles array<string>, texts array<string>"
    )
    return found.select(
        F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).cast(turns.schema[id_column].dataType).alias(id_column),
        *counts, "audit", F.arrays_zip(F.col("roles").alias("role"), F.col("texts").alias("text")).alias("repaired"),
    )
