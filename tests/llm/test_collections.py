"""Repeated lines, dataset manifests and conversation tries against plain versions over small made-up rows."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm import lines, manifest, prefixes

BLANK = " \t\n\x0b\x0c\r"
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
NO_ID = 2**63 - 1


def plain_lines(rows):
    """Each row's lines before, lines dropped and text left."""
    def key(line):
        return line.strip(BLANK).translate(LOWER)

    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), NO_ID), NO_ID if i is None else i)
    out = []
    for i, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 10 or first[key(x)] >= (NO_ID if i is None else i)]
        out.append((-1 if i is None else i, "\n".join(kept), len(own), len(own) - len(kept)))
    return sorted(out)


def test_lines_go_from_all_but_the_first_document(spark, docs, none, texts):
    def got(frame):
        return sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.n_lines, r.n_dropped) for r in lines.drop_repeated_lines(frame).collect())
    assert got(docs) == plain_lines(texts)
    rng = random.Random(3)
    common = ["a line that all texts hold", "\tA LINE that all texts hold ", "ΑΒΓΔ εζηθ", "ΑΒΓΔ εζηθι", "short", "", "ÀÉ is not àé here", "àé is not àé here"]
    rows = [(i, "\n".join(rng.choices(common, k=rng.randint(0, 30)) + [f"own line no. {i % 97}"])) for i in range(400)]
    rows += [(None, common[0] + "\n" + "only without an id"), (None, "only without an id\nx"), (5, common[0]), rows[9], (401, None), (402, "")]
    assert got(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == plain_lines(rows)
    assert lines.drop_repeated_lines(none).count() == 0


def test_a_line_that_fills_many_partitions_keeps_its_first_document(spark):
    rows = [(i, "the same line again\n" * 3) for i in range(3, 2000)]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_dropped < 3").collect()
    assert [tuple(r) for r in got] == [(3, "the same line again\n" * 3, 4, 0)]


def test_every_node_has_a_place_of_its_own():
    for height in range(manifest.HEIGHT + 2):
        places = np.concatenate(manifest.node_places(height))
        assert sorted(places) == list(range(len(places)))
    # The root and its children come first, then each grandchild with its own children.
    assert [p[:2].tolist() for p in manifest.node_places(3)] == [[0], [1, 2], [9, 18], [10, 11]]


def levels(nodes):
    """A tree of eight children per node, from the leaves up."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha256("".join(out[-1][k:k + 8]).encode()).hexdigest() for k in range(0, len(out[-1]), 8)])
    return out


def test_manifest_equals_a_plain_tree(spark, tmp_path):
    sizes = {None: 1, "": 9, "a": 513, "b": 8, "z": 64, "é": 4100}
    rows = [(lang, None if n == 7 else n // 2, sha256(f"{lang}{n}".encode()).digest()) for lang, size in sizes.items() for n in range(size)]
    found = [(*r, r[2] if k % 3 else (None if k % 2 else b"\1" * 32)) for k, r in enumerate(rows)]
    frame = spark.createDataFrame(found, "lang string, doc_id long, leaf binary, found binary").withColumn("tree", F.lit("clash")).repartition(4)
    got = {r.leaf: r for r in manifest.audit_manifest(frame, str(tmp_path / "a")).collect()}
    assert len(got) == len(rows)
    trees = [levels([r[2].hex() for r in sorted((r for r in rows if r[0] == lang), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))]) for lang in sizes]
    top = levels([tree[-1][0] for tree in trees])
    now = {r[2].hex(): (r[3] or r[2]).hex() for r in found}
    for rank, tree in enumerate(trees):
        for k, leaf in enumerate(tree[0]):
            proof, node = "", now[leaf]
            for place, steps in ((k, tree[:-1]), (rank, top[:-1])):
                for level in steps:
                    run = level[place // 8 * 8:place // 8 * 8 + 8]
                    left, right = "".join(run[:place % 8]), "".join(run[place % 8 + 1:])
                    proof, node, place = proof + left + right, sha256((left + node + right).encode()).hexdigest(), place // 8
            r = got[leaf]
            assert (r.subroot, r.root, r.proof_sha256, r.folded_root) == (tree[-1][0], top[-1][0], sha256(proof.encode()).hexdigest(), node)
            assert r.verified == (node == top[-1][0]) == (now[leaf] == leaf)
    assert manifest.audit_manifest(frame.where("false"), str(tmp_path / "b")).isEmpty()


def test_leaf_digests_tell_nulls_from_texts(spark):
    row = spark.createDataFrame([(1, None, "é-")], "a long, b string, c string").select(manifest.leaf_digest(F.col("a"), F.col("b"), F.col("c")).alias("d")).first()
    assert row.d.hex() == sha256("1:1-3:é-".encode()).hexdigest()


def plain_trie(turns, conversations):
    paths = {c: [] for c in conversations}
    for c, turn, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        paths.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, path in paths.items():
        for k in range(len(path) + 1):
            members.setdefault(tuple(path[:k]), []).append(c)
    children, out = {}, set()
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        parts = [below(x) for x in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(p[0] for p in parts) or 1, sum(p[1] for p in parts) + own
    for node, own in members.items():
        ends = sorted(c for c in own if len(paths[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children.get(node, [])), *below(node),
                 sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_a_plain_one(spark, seed):
    # Made-up chats: long shared openings, copies, ends inside and at the edge of a block, and odd rows.
    rng = random.Random(seed)
    shared = [("user" if k % 2 == 0 else None, None if k == 5 else "🙂" * k) for k in range(14)]
    turns = []
    for c in rng.sample(range(-50, 2000), 150):
        same = rng.choice((0, 1, 4, 6, 8, 12, 14))
        path = shared[:same] + [("user", rng.choice("abc")) for _ in range(rng.randint(0, 6))]
        turns += [(c, None if k == 0 else k * 3, *turn) for k, turn in enumerate(path)]
    turns += [(None, 1, "user", "of no conversation")]
    rng.shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumns({"block": F.lit("clash"), "depth": F.lit(1)})
    extra = [5000, 5001, turns[0][0] or 5002]
    got = prefixes.prefix_trie(frame, spark.createDataFrame([(c,) for c in extra], "conv_id long")).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == plain_trie(turns, extra)


def test_repeated_turns_and_empty_tables(spark):
    # Made-up chats in which a turn is stored twice.
    turns = [(1, 1, "user", "x"), (1, 1, "user", "x"), (2, 1, "user", "x"), (2, 2, "user", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in prefixes.prefix_trie(frame).collect()} == plain_trie(turns, [])
    assert prefixes.prefix_trie(frame.where("false")).isEmpty()
