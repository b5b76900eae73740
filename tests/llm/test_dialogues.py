"""Repair and prefix trees of conversations against plain versions, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from qadump.llm import dialogue_repair, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, audit string, path long"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)


def made_up(seed: int, conversations: int, texts: list, longest: int = 6) -> list[tuple]:
    """Invented turns with odd roles, gaps, ties, copies and nulls."""
    rng = random.Random(seed)
    rows = []
    for conv_id in range(conversations):
        for turn in range(rng.randint(1, longest)):
            turn = rng.choice([turn, turn, turn, turn + 1, None])
            rows.append((conv_id, turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts)))
    return rows


def in_order(rows: list[tuple], blank: str) -> dict[int, list[tuple]]:
    found = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or blank, r[3] or blank if r[3] is None else r[3])):
        found.setdefault(conv_id, []).append((turn, blank if role is None else role, blank if text is None else text))
    return found


def cheapest(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Try every edit of every turn, with up to two turns put in anywhere."""
    ways = []
    for edits in product("KRSD", repeat=len(turns)):
        for extra in ([], *([(i, r)] for i in range(len(turns) + 1) for r in "ua"), *([(i, "u"), (i, "a")] for i in range(len(turns) + 1))):
            cost, roles, audit = 5 * len(extra), "", ""
            for i in range(len(turns) + 1):
                for at, role in extra:
                    if at == i:
                        roles, audit = roles + role, audit + "I"
                if i == len(turns):
                    break
                (initial, fault), edit = turns[i], edits[i]
                if edit != "D":
                    cost += 1000 if fault == 1 else 5 if fault == 2 else 0
                    roles += {"K": initial, "R": "u", "S": "a"}[edit]
                cost += {"K": 0, "R": 1, "S": 1, "D": 2}[edit]
                audit += edit.replace("S", "R")
            if re.fullmatch("(s?(ua)+)?", roles):
                ways.append((cost, audit))
    return min(ways)


def test_repair_is_the_cheapest_of_all_edits():
    rng = random.Random(3)
    for _ in range(150):
        turns = [(rng.choice("uuaas "), rng.choice([0, 0, 0, 1, 2])) for _ in range(rng.randint(0, 5))]
        kinds = bytes(3 * dialogue_repair.INITIALS.index(initial) + fault for initial, fault in turns)
        assert dialogue_repair.repair(kinds) == cheapest(turns), turns


def test_audits_and_repaired_turns(spark):
    rows = made_up(1, 300, ["Yes.", "No!", "Well", "Why? ", " \n", "", None, "A longer answer.", "Cut off"])
    turns = table(spark, rows)
    ids = table(spark, [(i, 0, "", "") for i in range(-2, 300)] * 2)
    audits = dialogue_repair.audit_conversations(turns, ids)
    found = {r["conv_id"]: r for r in dialogue_repair.describe_repairs(turns, audits).collect()}
    assert sorted(found) == list(range(-2, 300))
    nothing = hashlib.sha256().hexdigest()
    assert [tuple(found[i])[1:] for i in (-2, -1)] == [(0, 0, 0, 0, 0, 0, "", nothing)] * 2
    for conv_id, said in in_order(rows, " ").items():
        faults, seen = [], set()
        for _, role, text in said:
            visible = re.sub(r"[\x20\x09-\x0D]+$", "", text)
            faults.append(1 if not visible else 3 if (role, text) in seen else 0 if visible[-1] in ".!?" else 2)
            seen.add((role, text))
        numbers = [turn for turn, _, _ in said if turn is not None]
        initials = [role[:1] for _, role, _ in said]
        cost, audit = dialogue_repair.repair(bytes(3 * max(0, "sua".find(i)) + min(f, 1 if f == 3 else f) if i in "sua" else 9 + (1 if f == 3 else f) for i, f in zip(initials, faults)))
        repaired, due = [], "user"
        for letter, (_, role, text) in zip(audit, said):
            if letter != "D":
                role = role if letter == "K" else due
                due = "assistant" if role == "user" else "user"
                repaired.append(f"{role}:{text}")
        got = found[conv_id]
        assert (got["gaps"], got["cost"], got["audit"]) == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, cost, audit)
        assert (got["blank"], got["duplicate"], got["truncated"]) == (faults.count(1), faults.count(3), faults.count(2))
        assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(repaired).encode()).hexdigest()


def test_long_conversation_is_repaired_whole(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30_000)]
    turns = table(spark, rows[:10_001] + rows[10_002:])
    got = dialogue_repair.audit_conversations(turns).collect()[0]
    assert (got["gaps"], got["illegal"], got["cost"], len(got["audit"])) == (1, 1, 2, 29_999)  # the user turn left alone goes


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        children = sum(len(n) == len(node) + 1 for n in below)
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_prefix_nodes_equal_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", 40)
    monkeypatch.setattr(prefix_tree, "CHUNK_IDS", 3)
    rows = made_up(2, 200, ["a", "bb", None], 5) + [(i, t, "user", "the same") for i in range(1000, 1100) for t in range(3)]
    ids = table(spark, [(i, 0, "", "") for i in range(-3, 5)])
    found = prefix_tree.prefix_nodes(table(spark, rows), ids).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    wanted = {i: [] for i in range(-3, 5)} | {i: [turn[1:] for turn in said] for i, said in in_order(rows, "").items()}
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_nodes(wanted), key=str)
    assert prefix_tree.prefix_nodes(table(spark, rows).limit(0)).collect() == []


def test_trie_finds_its_sequences_only():
    rng = random.Random(4)
    sequences = sorted({tuple(rng.randrange(50) for _ in range(rng.randint(0, 6))) for _ in range(500)})
    trie = prefix_tree.Trie([list(s) for s in sequences])
    ends = [trie.walk(s)[-1] for s in sequences]
    assert len(set(ends)) == len(sequences)
    prefixes = {s[:i] for s in sequences for i in range(len(s) + 1)}
    for _ in range(2000):
        probe = tuple(rng.randrange(50) for _ in range(rng.randint(0, 4)))
        try:
            trie.walk(probe)
            known = True
        except KeyError:
            known = False
        assert known == (probe in prefixes)
