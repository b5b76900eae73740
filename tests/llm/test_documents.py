"""Document operators against plain versions, on made-up texts and the small landed tables."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from qadump.llm import bpe, classifier, minhash, mixing, piece_counts, quality_rules, repeats, sharding
from qadump.llm.hashing import word_hashes
from qadump.llm.vocabulary import vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, shard int, score double, n_chars long"


def made_up(seed: int = 5) -> dict[int, str | None]:
    """Invented texts with shared passages, copies, long runs, and empty, null and blank ones."""
    rng = random.Random(seed)
    passages = ["".join(rng.choice("ab cdé\n") for _ in range(rng.randint(60, 400))) for _ in range(20)]
    texts = {i: "".join(rng.choice(passages) for _ in range(rng.randint(0, 5))) for i in range(150)}
    edge = ["a" * 500, "ab" * 400, None, "", "  \n", "a" * 99, "a" * 100, "xyz" * 30_000, "one two", "one two", "ONE two"]
    texts |= dict(enumerate(edge, 1000))
    shared = "a passage that very many documents share and that is longer than the hundred bytes which count as a repeat "
    return texts | {2000 + i: f"p{i} " * 9 + shared + f"q{i * 7} " * 9 for i in range(230)}


def table(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 7}" if i % 7 else None, 1, 0.5, 1) for i, t in texts.items()], SCHEMA)


def documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs, {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_shards_hold_equal_texts_and_nearly_equal_bytes(spark):
    texts = made_up()
    rows = sharding.assign_shards(table(spark, texts), 5).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    shards, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        shards[r["shard"]].append(r)
        homes[texts[r["doc_id"]] or ""].add(r["shard"])
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 8
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    # The 90,000-byte text exceeds an even share, so it stands alone and the others share the rest.
    sizes = sorted(sum(r["size"] for r in s) for s in shards.values())
    assert len(shards[next(r["shard"] for r in rows if r["doc_id"] == 1007)]) == 1
    assert sizes[-2] - sizes[0] < 0.1 * sizes[-2]


def test_smallest_capacity_is_optimal():
    rng = random.Random(1)
    for _ in range(100):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(3, 9))]
        ends = list(itertools.accumulate(sizes))
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes)))) for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), 2))
        assert sharding._smallest_capacity(ends, [True] * len(sizes), 3, False) == best


def test_mix_reaches_targets(spark, data_dir):
    docs, texts = documents(spark, os.path.join(data_dir, "sf0.01"))
    taken, targets, total = Counter(), {}, 0
    for r in mixing.mix_sources(docs).collect():
        taken[r["source"]] += r["copies"] * r["size"]
        targets[r["source"]] = r["target"]
        total += r["size"]
        assert 0 <= r["copies"] <= 3 and r["size"] == len(WORD.findall(texts[r["doc_id"]] or ""))
    assert sum(targets.values()) == pytest.approx(total)
    assert all(abs(taken[s] - t) <= 0.03 * t for s, t in targets.items())


def plain_mix(rows):
    """Copies by doc_id of rows (doc_id, source, words, random odds): targets by raising a common level, then plain lists."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is None, s or ""))
    size = {s: sum(r[2] for r in rows if r[1] == s) for s in sources}
    weight = {s: i % 3 + 1 for i, s in enumerate(sources)}
    target, open_sources = {}, set(sources)
    while True:
        level = (sum(size.values()) - sum(target.values())) / sum(weight[s] for s in open_sources)
        above = {s for s in open_sources if level * weight[s] > 3 * size[s]}
        if not above:
            break
        target |= {s: 3 * size[s] for s in above}
        open_sources -= above
    target |= {s: level * weight[s] for s in open_sources}
    copies = {}
    for s in sources:
        own = [r for r in rows if r[1] == s and r[2]]
        if not own:
            continue
        whole, mean = int(target[s] // size[s]), size[s] / len(own)
        copies |= {r[0]: whole for r in own}
        ranked, missing = sorted(own, key=lambda r: r[3] / min(4, max(0.25, (r[2] / mean) ** 0.5))), target[s] - whole * size[s]
        for _ in range(3):
            fitting, spent = [r for r in ranked if r[2] <= missing and copies[r[0]] == whole], 0
            for r in fitting:
                spent += r[2]
                if spent > missing:
                    spent -= r[2]
                    break
                copies[r[0]] += 1
            missing -= spent
    return copies


def test_mix_equals_plain_order_sampling(spark):
    rng = random.Random(8)
    texts = {i: "w " * rng.choice([0, 1, 5, 20, rng.randint(1, 400)]) for i in range(600)} | {700: None}
    docs = spark.createDataFrame([(i, t, rng.choice(["a", "a", "a", "b", "c", None]) if i % 50 else "tiny") for i, t in texts.items()], "doc_id long, text string, source string")
    odds = {r[0]: r[1] for r in docs.select("doc_id", mixing.random_odds(1)).collect()}
    found = mixing.mix_sources(docs).collect()
    expected = plain_mix([(r["doc_id"], r["source"], r["size"], odds[r["doc_id"]]) for r in found])
    assert {r["doc_id"]: r["copies"] for r in found if r["size"]} == expected


def plain_components(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    home = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and home[a] != home[b]:
            low, high = sorted((home[a], home[b]))
            home = {i: low if h == high else h for i, h in home.items()}
    return {i: (len(sets[i]), home[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark, small):
    for docs, texts in (documents(spark, small), (table(spark, made_up()), made_up())):
        expected = plain_components(texts)
        for r in minhash.near_duplicates(docs).collect():
            assert (r["n_shingles"], r["component_id"]) == expected[r["doc_id"]]
            assert r["kept"] == (r["doc_id"] == r["component_id"])


def plain_repeats(texts):
    seen, found = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            window = data[p : p + 100]
            if window in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        found[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), sha(kept))
    return found


@pytest.mark.parametrize("together", [1, 3, 200])
def test_repeats_match_a_window_set(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", together)
    texts = made_up()
    expected = plain_repeats(texts)
    docs = table(spark, texts)
    for r in repeats.cut_repeats(docs.union(docs.where("doc_id % 10 = 3"))).collect():
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == expected[r["doc_id"]]


def test_tokens_match_the_library(spark):
    library = Tokenizer.from_file(vocabulary_path())
    rng = random.Random(2)
    texts = ["<|endoftext|> a", "a  b   c", "don't\n\n x", "é ² ½ 中文", "ab" * 3000, " " * 900 + "x", "\x1c x\x85 y"]
    texts += ["".join(rng.choice(" \t\na!1'sé中the") for _ in range(rng.randint(1, 900))) for _ in range(200)]
    texts = dict(enumerate(texts)) | {-1: None, -2: ""}
    for r in bpe.encode(table(spark, texts), with_ids=True).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == sha(np.array(ids, "<u4").tobytes())
        assert r["decoded_sha256"] == sha(library.decode(ids, skip_special_tokens=False).encode())


def test_piece_counts_match_greedy_search():
    rng = random.Random(3)

    def greedy(word, first, later):
        at = count = 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in (later if at else first)), None)
            if end is None:
                return 1
            at, count = end, count + 1
        return count

    word = lambda n: bytes(rng.choice(b"abc") for _ in range(rng.randint(1, n)))
    for _ in range(500):
        first, later = {word(4) for _ in range(5)}, {word(5) for _ in range(7)}
        counter = piece_counts.PieceCounter(list(first), list(later))
        for w in (word(12) for _ in range(10)):
            assert counter.count(w) == greedy(w, first, later)


def plain_counts(text):
    words, seen, repeated = WORD.findall(text), set(), set()
    lines = [line for line in text.split("\n") if WORD.search(line)]
    triples = list(zip(words, words[1:], words[2:]))
    times = Counter(triples)
    for i, triple in enumerate(triples):
        if times[triple] > 1:
            repeated |= {i, i + 1, i + 2}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    _, texts = documents(spark, folder)
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    right = []
    for r in quality_rules.judge_documents(spark, folder).collect():
        assert tuple(r[c] for c in quality_rules.COUNTS) == plain_counts(texts[r["doc_id"]] or "")
        if r["doc_id"] in quality and not r["base_failed"]:
            right.append(r["kept"] == (quality[r["doc_id"]] == 1))
    assert sum(right) >= 0.98 * len(right)


def test_ratios_of_all_but_the_rarest_ngrams_are_held_in_memory(spark):
    docs = table(spark, {i: " ".join(f"w{k}" for k in range(i * 3000, (i + 1) * 3000)) for i in range(10)})
    ratios = quality_rules.log_ratios(docs, docs.where("doc_id < 5"))
    assert ratios.count() > 30_000
    assert ratios.where("not common").count() == 0


def test_rare_words_keep_their_own_evidence(spark):
    """Two words whose hashes begin with the same 16 bits, one of trusted texts only, the other of all others."""
    seen = {}
    for word in ("".join(letters) for letters in itertools.product("abcdefgh", repeat=5)):
        start = int(word_hashes(np.frombuffer(word.encode(), np.uint8))[0]) >> 48
        if start in seen:
            break
        seen[start] = word
    docs = table(spark, {i: " ".join([word if i % 2 else seen[start]] * 60) for i in range(40)})
    trusted = docs.where("doc_id % 2 = 1")
    found = {r["doc_id"]: r["log_ratio"] for r in quality_rules.judge(docs, quality_rules.log_ratios(docs, trusted)).collect()}
    assert found[1] > 0.1 and found[0] < -1


def test_classifier_separates_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in classifier.score_documents(spark, folder).collect() if r["held_out"] and r["doc_id"] in quality]
    assert sum(r["predicted"] == quality[r["doc_id"]] for r in rows) >= 0.98 * len(rows)


def test_empty_tables(spark):
    docs = table(spark, {1: "x"}).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [sharding.assign_shards(docs, 3), mixing.mix_sources(docs), minhash.near_duplicates(docs), repeats.cut_repeats(docs), bpe.encode(docs), piece_counts.count_pieces(docs), quality_rules.judge(docs, quality_rules.log_ratios(docs, labels)), classifier.score(docs, classifier.train(docs, labels))]
    assert [r.count() for r in results] == [0] * len(results)
