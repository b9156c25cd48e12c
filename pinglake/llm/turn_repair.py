"""Repairing the structure of conversations.

A conversation should be an optional system turn and then user and assistant
in turns, without empty, repeated or cut-off texts. The cheapest list of edits
that gets it there is found turn by turn. After each turn, one best list of
edits is known for every role that may have spoken last; of lists that cost the
same, the first in ASCII order counts.

These lists differ in few places and can be long, so they are never copied. A
list is its last edit, linked to the edits before it, which other lists share.
Every edit also links to those 1, 2, 4, ... steps before it and holds a hash of
the list so far, so the place where two lists part is found in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pinglake.llm.workers import ship_package

WHITE_SPACE = " \t\n\x0b\f\r"
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
#: What a turn that stays costs if its text is cut off.
CUT_OFF = 1
#: Modulus and base of the lists' hashes.
PRIME, BASE = (1 << 61) - 1, 911_382_323
#: Initials of the roles that may speak last, with whose turn it is then.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Edits:
    """A list of edits: the last one's letter, linked to the edits before it.
    ``ups[k]`` is the list without its last ``2 ** k`` edits."""

    __slots__ = ("letter", "length", "hash", "ups")

    def __init__(self, letter: str = "", before: Edits | None = None):
        self.letter, self.length, self.hash, self.ups = letter, 0, 0, []
        if before:
            self.length = before.length + 1
            self.hash = (before.hash * BASE + ord(letter)) % PRIME
            self.ups.append(before)
            while len(self.ups[-1].ups) >= len(self.ups):
                self.ups.append(self.ups[-1].ups[len(self.ups) - 1])

    def first(self, length: int) -> Edits:
        """The list's first edits."""
        edits = self
        while edits.length > length:
            edits = edits.ups[(edits.length - length).bit_length() - 1]
        return edits

    def __lt__(self, other: Edits) -> bool:
        """Whether this list comes first in ASCII order."""
        length = min(self.length, other.length)
        a, b = self.first(length), other.first(length)
        if a.hash != b.hash:
            for k in reversed(range(len(a.ups))):
                if k < len(a.ups) and a.ups[k].hash != b.ups[k].hash:
                    a, b = a.ups[k], b.ups[k]
        order = (a.letter > b.letter) - (a.letter < b.letter)
        # Equal hashes are no proof: look for an earlier difference, up to the edits that both lists share.
        while a.length and a.ups[0] is not b.ups[0]:
            a, b = a.ups[0], b.ups[0]
            order = (a.letter > b.letter) - (a.letter < b.letter) or order
        return order < 0 or order == 0 and self.length < other.length

    def __str__(self) -> str:
        letters, edits = [], self
        while edits.length:
            letters.append(edits.letter)
            edits = edits.ups[0]
        return "".join(reversed(letters))


@lru_cache(maxsize=1 << 16)
def cheapest_edits(kinds: str) -> tuple[int, str]:
    """The cost and letters of the cheapest edits: Delete, Insert, Keep, Rerole.

    ``kinds`` has a letter per turn: its role's initial (``?`` for an unknown
    role), a capital one if the text is cut off, or ``x`` if the turn must go.
    """
    def offer(best: dict, last: str, cost: int, edits: Edits, letter: str) -> None:
        known = best.get(last)
        if known is None or cost <= known[0]:
            edits = Edits(letter, edits)
            if known is None or (cost, edits) < known:
                best[last] = cost, edits

    def with_inserts(best: dict) -> dict:
        for _ in ROLES:  # more than one turn of each role is never worth it
            for last, (cost, edits) in list(best.items()):
                offer(best, NEXT[last], cost + COSTS["I"], edits, "I")
        return best

    best = with_inserts({"": (0, Edits())})
    for kind in kinds:
        role, now = kind.lower(), {}
        for last, (cost, edits) in best.items():
            offer(now, last, cost + COSTS["D"], edits, "D")
            if kind == "x":
                continue
            cost += CUT_OFF * (kind != role or kind == "!")
            if role == NEXT[last] or role == "s" and not last:
                offer(now, role, cost + COSTS["K"], edits, "K")
            offer(now, NEXT[last], cost + COSTS["R"], edits, "R")
        best = with_inserts(now)
    cost, edits = min(best[last] for last in ("", "a") if last in best)
    return cost, str(edits)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that the edits make of the given ones."""
    left, repaired, last = iter(turns), [], ""
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(left)
        if letter != "D":
            last = role[0] if letter == "K" else NEXT[last]
            repaired.append((role if letter == "K" else ROLES[last], text))
    return repaired


def repair(turns: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation."""
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    found = dict.fromkeys(COUNTS, 0)
    found["gaps"] = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [(t["role"] or "", t["text"] or "") for t in turns]
    seen, kinds = set(), []
    for pair in pairs:
        said = pair[1].strip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if pair in seen else "truncated" if said[-1] not in ".!?" else None
        kind = pair[0][:1] if pair[0][:1] in ("s", "u", "a") else "?"
        if fault:
            found[fault] += 1
            kind = "x" if fault != "truncated" else "!" if kind == "?" else kind.upper()
        seen.add(pair)
        kinds.append(kind)
    found["illegal"] = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:]))
    found["cost"], audit = cheapest_edits("".join(kinds))
    return found | {"audit": audit, "repaired": [{"role": role, "text": text} for role, text in apply_edits(pairs, audit)]}


RESULT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()),
                    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [{"conv_id": row["conv_id"]} | repair(row["turns"]) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, schema=RESULT)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: how many turns are missing (``gaps``), have no
    text (``blank``), repeat an earlier one (``duplicate``) or are cut off
    (``truncated``), how many neighbours are out of order (``illegal``), the
    ``cost`` and letters (``audit``) of the cheapest edits, and the ``repaired``
    turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns go by number, missing ones first, equal ones by role and
    text. A missing text is blank, and a missing role is an unknown one.
    Conversations that have lost all their turns are listed too, with zeros, if
    ``conversations`` names them by ``conv_id``. Each conversation becomes one
    value, as it does in training, so it must fit into one.
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", F.struct("turn", "role", "text").alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    repaired = "repaired array<struct<role: string, text: string>>"
    return gathered.mapInArrow(repair_batches, ", ".join(["conv_id long", *(f"{c} long" for c in COUNTS), "audit string", repaired]))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """:func:`repair_conversations` with a checksum of the repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns, conversations).select(
        "conv_id", *COUNTS, "audit", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
