"""Manifests, packing and conversation tries against brute-force answers on made-up rows.

The texts, sources and conversations below are invented for these tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from engagelens.llm import conversation_trie, manifest, packing

FIELDS = ["doc_id", "source", "text"]
_dice = random.Random(8)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_over(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def way_up(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    way = []
    for level in levels[:-1]:
        first = at - at % 3
        way.append(("".join(level[first:at]), "".join(level[at + 1:first + 3])))
        at //= 3
    return way


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_equals_a_plain_tree(spark, height):
    rows = [(i, s, f"text {i}\n" * (i % 4)) for i, s in enumerate(["web"] * 31 + ["a", "é", None, None, "", "books"] + ["mail"] * 9)]
    rows += [(5, "web", "again"), (5, "web", "again"), (None, "web", None), (77, "web", "x" * 50_000)]
    docs = spark.createDataFrame([(*r, "kept", 1) for r in rows], "doc_id BIGINT, source STRING, text STRING, tree STRING, N INT")
    received = docs.selectExpr("*", "replace(text, '\\n', '') AS arrived").repartition(3)
    found = manifest.prove(received, FIELDS, ["doc_id", "source", "arrived"], height=height).collect()

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted((r[0] is not None, r[0] or 0, leaf_of(*r), r[2]) for r in rows if r[1] == s) for s in sources}
    trees = {s: tree_over([leaf for *_, leaf, _ in leaves[s]]) for s in sources}
    top = tree_over([trees[s][-1][0] for s in sources])
    expected = Counter()
    for k, s in enumerate(sources):
        for at, (known, doc_id, leaf, text) in enumerate(leaves[s]):
            way = way_up(trees[s], at) + way_up(top, k)
            node = leaf_of(doc_id if known else None, s, text and text.replace("\n", ""))
            for left, right in way:
                node = digest(left + node + right)
            expected[doc_id if known else None, leaf, trees[s][-1][0], top[-1][0], tuple(way), node, node == top[-1][0]] += 1
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof)), r.folded_root, r.verified) for r in found) == expected


def test_manifest_of_one_document_and_of_none(spark):
    one = spark.createDataFrame([(1, None, None)], "doc_id BIGINT, source STRING, text STRING")
    row = manifest.prove(one, FIELDS).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf_of(1, None, None) and row.proof == [] and row.verified
    assert manifest.prove(one.limit(0), FIELDS).count() == 0


@pytest.mark.parametrize("levels", [1, 2, 3, 5, 6])
def test_van_emde_boas_places_are_a_permutation(levels):
    places = np.concatenate([manifest.addresses(levels, depth, np.arange(3 ** depth)) for depth in range(levels)])
    assert sorted(places) == list(range(manifest.tree_size(levels)))
    assert places[0] == 0


def test_packing_fills_every_sequence():
    for _ in range(300):
        lengths = [_dice.choice([1, 2, 7, 16, 17, _dice.randint(1, 90)]) for _ in range(_dice.randint(0, 40))]
        sequences = packing.pack(lengths, 16)
        short = [n for n in (sum(p[2] for p in own) for own in sequences) if n != 16]
        assert all(n & (n - 1) == 0 for n in short) and len(set(short)) == len(short)
        ids = Counter((doc, start + k) for own in sequences for doc, start, n in own for k in range(n))
        assert ids == Counter((doc, k) for doc, n in enumerate(lengths) for k in range(n))


def test_first_fit_decreasing_equals_a_plain_scan():
    for _ in range(100):
        sizes = [_dice.randint(1, 30) for _ in range(_dice.randint(0, 50))]
        plain, room = [], []
        for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
            at = next((k for k, left in enumerate(room) if left >= sizes[item]), len(room))
            if at == len(room):
                plain.append([])
                room.append(30)
            plain[at].append(item)
            room[at] -= sizes[item]
        assert packing.first_fit_decreasing(sizes, 30) == plain


def test_words_have_the_ids_of_the_library_while_memory_is_cleared():
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), most=100)
    dice = random.Random(3)
    letters = [*"aestzSTÀéß'''09.,-$<|> \n", "²", "\xa0", "\x85", "İ", "e\u0301", "中", "<|endoftext|>"]  # made-up text
    for _ in range(50):
        texts = ["the It's " + "".join(dice.choices(letters, k=dice.randrange(80))) for _ in range(20)]
        expected = words._library.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)] == [e.ids for e in expected]
        assert "the" in words._known  # words that come up again and again are not forgotten
        assert len(words._known) < 2000


def test_half_a_million_words_stay_known():
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for start in range(0, 500_000, 100_000):
        words.encode([" ".join(f"{k:x}" for k in range(start, start + 100_000))])  # made-up words
    words.encode(["more"])
    assert {"1", "abc", "7a11f"} <= words._known.keys()


def test_packed_documents_hold_all_tokens(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "  ", "It's 3 o'clock,\n\tisn't it?", "É é ½ 日本語 x\u0085y\x1cz", "<|endoftext|> a<|startoftext|>b", "word " * 3000]
    texts += [" ".join(_dice.choice(["alpha", "Beta", "c4", "δ!"]) for _ in range(_dice.randint(1, 60))) for _ in range(60)] + ["twice", "twice"]
    rows = [(min(k, len(texts) - 2), t, "s") for k, t in enumerate(texts)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, LENGTH STRING").repartition(3)
    pieces = packing.pack_documents(docs, path, end_id=2, length=64, group_tokens=500).collect()
    held = defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        held[p.doc_id].append((p.start, ids, p.doc_tokens))
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        times = sum(r[0] == doc_id for r in rows)
        assert sum(len(own) for _, own, _ in held[doc_id]) == times * len(ids)
        for start, own, total in held[doc_id]:
            assert total == len(ids) and own == ids[start:start + len(own)]
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(own)])]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 64 and (ends[-1] & (ends[-1] - 1)) == 0
    assert packing.pack_documents(docs.limit(0), path, end_id=2).count() == 0


def openings(conversations: dict[int, list]) -> Counter:
    """Every prefix with its figures, counted one by one."""
    nodes, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        ends[turns].append(str(conv))
        for k in range(len(turns) + 1):
            nodes[turns[:k]].append(conv)
    children = Counter(node[:-1] for node in nodes if node)
    leaves, saved = Counter(), Counter()
    for node, members in nodes.items():
        for k in range(len(node) + 1):
            leaves[node[:k]] += not children[node]
            saved[node[:k]] += (len(members) - 1) * len(node[-1][1].encode()) if node else 0
    return Counter(
        (min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], digest(",".join(ends.get(n, []))))
        for n, m in nodes.items())


@pytest.mark.parametrize("shard_turns", [1, 7, 60, 50_000])
def test_prefix_nodes_equal_counting(spark, shard_turns):
    conversations = {}
    for conv in range(90):
        turns = [(_dice.choice(["user", ""]), _dice.choice(["hi", "ok", "é", ""])) for _ in range(_dice.randint(1, 5))]
        conversations[conv * 3] = conversations[_dice.choice(list(conversations))] if conversations and conv % 3 else turns
    conversations[1] = [("user", f"turn {k}") for k in range(120)]
    conversations[2] = conversations[1][:60]
    rows = [(c, k or None, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id BIGINT, turn INT, role STRING, text STRING, Turns STRING")
    lists = conversation_trie.turn_lists(table.repartition(3))
    silent = spark.createDataFrame([(500, []), (400, [])], lists.schema)
    found = conversation_trie.prefix_nodes(lists.unionByName(silent), shard_turns).collect()
    assert Counter(map(tuple, found)) == openings(conversations | {400: [], 500: []})
    assert conversation_trie.prefix_nodes(lists.limit(0)).count() == 0


def test_turn_order_does_not_depend_on_partitions(spark):
    rows = [(1, 2, "b", "later"), (1, None, "a", "first"), (1, 2, "a", "tie"), (1, 2, "a", "tie too")]
    schema = "conv_id BIGINT, turn INT, role STRING, text STRING"
    once, again = (conversation_trie.turn_lists(spark.createDataFrame(r, schema)).first() for r in (rows, rows[::-1]))
    assert once == again and [t.bytes for t in once.turns][0] == 5 and [t.bytes for t in once.turns][-1] == 5
