"""Vector links against all pairs, and chat formatting as an exact round trip."""

from __future__ import annotations

import random

import numpy as np
import pytest

from qadump.llm import chat, neighbours


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    vectors = [centres[i % 40 if i < 300 else 0] + rng.standard_normal(16) * (0.04 if i % 3 else 0.3) for i in range(900)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, rows[0][1], None), (2004, [None] * 16, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = np.array([v for _, v, _ in rows[:900]], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(900)[:, None] % 2 == np.arange(900) % 2) & ~np.eye(900, dtype=bool)
    found = {r["vec_id"]: r for r in neighbours.near_vectors(table).collect()}
    assert len(found) == len(rows) and all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(2000, 2005))
    links = np.array([found[i]["n_links"] for i in range(900)])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.95 * linked.sum()
    assert all(found[i]["component_id"] <= i and found[found[i]["component_id"]]["kept"] for i in range(900))
    assert neighbours.near_vectors(table.where("false")).count() == 0


@pytest.mark.parametrize("noise", [0.0, 0.001])
def test_links_between_dense_groups_are_found(spark, monkeypatch, noise):
    """Two groups of 300 copies each, exact or near, whose every member is linked with all others of both.

    Lists are short, so that copies fill them as thousands of copies fill longer ones.
    """
    monkeypatch.setattr(neighbours, "LIST_SIZE", 2)
    rng = np.random.default_rng(8)
    first, other = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
    centres = [first, 0.983 * first + np.sqrt(1 - 0.983**2) * other]
    rows = [(i, [float(x) for x in centres[i % 2] + noise * rng.standard_normal(32)], 1) for i in range(600)]
    rows += [(600 + i, [float(x) for x in rng.standard_normal(32)], 1) for i in range(400)]
    found = neighbours.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {(r["n_links"], r["component_id"]) for r in found if r["vec_id"] < 600} == {(599, 0)}
    assert all(r["n_links"] == 0 and r["kept"] for r in found if r["vec_id"] >= 600)


def test_recall_weighs_vectors_alike(spark):
    """A group of 100 copies whose links are all counted does not hide 50 pairs whose links are not."""
    places = [0] * 100 + [1 + i // 2 for i in range(100)]
    rows = [(i, "1/51", [float(place == k) for k in range(51)], 1) for i, place in enumerate(places)]
    units = spark.createDataFrame(rows, "id long, label string, unit array<double>, copies long")
    counts = spark.createDataFrame([(i, 99) for i in range(100)], "id long, n_links long")
    assert neighbours.recall(units, counts) == pytest.approx(0.5)


def test_too_low_recall_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "recall", lambda *_: 0.5)
    monkeypatch.setattr(neighbours, "MOST_AUDITS", 1)
    table = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(RuntimeError, match="0.500"):
        neighbours.near_vectors(table)


def test_turns_are_read_back_exactly():
    rng = random.Random(3)
    # Made-up turns full of control strings.
    for _ in range(5000):
        turns = [(rng.choice(["user", "assistant", "a: b", "x\\:"]), "".join(rng.choice(["\\", "### ", "</turn>", "\n", "a", ":", "<", "é"]) for _ in range(rng.randint(0, 12)))) for _ in range(rng.randint(0, 4))]
        text, mask = chat.write_turns(turns)
        assert chat.read_turns(text) == turns
        assert "".join(chat.unescape(text[a:b]) for a, b in mask) == "".join(said for role, said in turns if role == "assistant")


def test_layouts_give_the_same_turns():
    turns = [("user", "hi"), ("assistant", "yes")]
    assert chat.turns({"prompt": "hi", "response": "yes"}) == turns
    assert chat.turns({"instruction": "hi", "output": "yes"}) == turns
    assert chat.turns({"messages": [{"role": r, "content": t} for r, t in turns]}) == turns
    assert chat.turns({"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]}) == turns
    assert chat.turns({"other": 1}) is None


def test_fields_beside_a_layout_are_ignored():
    # Made-up records.
    messages = [{"role": "user", "content": "hi", "name": "x"}, {"role": "assistant", "content": "yes"}]
    assert chat.turns({"id": 7, "messages": messages}) == [("user", "hi"), ("assistant", "yes")]
    assert chat.turns({"id": 7, "messages": [*messages, {"role": "assistant", "calls": [1]}]})[2] == ("assistant", "")
    for other in ("text", None, {"role": "user", "content": {"parts": ["hi"]}}):
        assert chat.turns({"messages": [*messages, other]}) is None


def test_conversations_with_nulls_and_repeats(spark):
    rows = [(1, 0, "user", None), (1, 0, "user", None), (1, None, None, "x"), (None, 1, "assistant", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.describe(chat.format_records(chat.gather(table))).collect()}
    assert found == {1: (3, 0), None: (1, 1)}
