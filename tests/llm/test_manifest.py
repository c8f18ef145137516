"""Merkle manifests against a plain tree built in one piece."""

from __future__ import annotations

from hashlib import sha256
from random import Random
from zlib import crc32

import pytest

from shelfwise.llm import queries


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The top of a list of nodes, and each one's neighbours level by level."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = a // 3 * 3
            beside[i].append((nodes[run:a], nodes[a + 1 : run + 3]))
            at[i] = a // 3
        nodes = [h("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows):
    """Proofs of made-up documents, by plain loops."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"]))):
        groups.setdefault(row["source"], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r, r["text"]) for r in groups[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    out = []
    for name, outer in zip(names, above):
        for row, inner in zip(groups[name], trees[name][1]):
            path = inner + outer
            text = row["text"]
            if text is not None and row["doc_id"] is not None and crc32(str(row["doc_id"]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = leaf(row, text)
            for left, right in path:
                node = h("".join(left) + node + "".join(right))
            proof = h("".join("".join(left + right) for left, right in path))
            out.append((row["doc_id"], leaf(row, row["text"]), trees[name][0], root, proof, node, node == root))
    return sorted(out, key=repr)


COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, `Key` string, node int"


def proofs(spark, folder, rows, **options):
    frame = spark.createDataFrame([(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"], "x", 1) for r in rows], COLUMNS)
    frame.write.parquet(f"{folder}/documents.parquet")
    found = queries.document_manifest(spark, folder, **options)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return sorted((tuple(r) for r in found.collect()), key=repr)


def document(doc_id, source, text):
    return {"doc_id": doc_id, "text": text, "lang": None if doc_id is None else "en", "source": source, "n_chars": doc_id}


@pytest.mark.parametrize("depth", [1, 2, 6])
def test_proofs_equal_a_tree_built_in_one_piece(spark, workdir, depth):
    random = Random(depth)
    big = 2**53
    rows = [document(big + i, "hot" if i % 3 else random.choice("abcdefghijk"), random.choice(["a\nb", "é" * i, "", None])) for i in range(150)]
    rows += [document(None, None, "no id"), document(3, None, "x\ny"), document(3, None, "x\ny"), document(3, None, "other"), document(9, "", "\n")]
    assert proofs(spark, workdir, rows, depth=depth) == expected(rows)


def test_small_tables(spark, workdir):
    one = [document(4, "a", "x\ny")]
    assert proofs(spark, f"{workdir}/one", one) == expected(one)
    singles = [document(i, s, "t") for i, s in enumerate(["b", None, "a", "ä"])]
    assert proofs(spark, f"{workdir}/singles", singles) == expected(singles)
    assert proofs(spark, f"{workdir}/none", []) == []
