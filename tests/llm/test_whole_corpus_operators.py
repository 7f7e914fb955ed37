"""Repeated passages, dataset manifest and ranked search against plain Python, on made-up texts and odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tractwise.llm import dataset_manifest, ranked_search, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, row_key int, place int, "
          "root string, tree int, item int, starts string")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, texts that share passages at different places, and odd texts."""
    draw = random.Random(8)
    prose = lambda n: " ".join("".join(draw.choice(("ba", "ko", "ri", "tu", "é", "Sa")) for _ in range(draw.randint(1, 4))) for _ in range(n))
    passage, long = prose(60), prose(400)
    texts = [prose(draw.randint(1, 130)) for _ in range(30)]
    texts += [texts[3], texts[4] + "\n" + passage, passage + "\t" + texts[5], long, prose(3) + " " + long[:1500], " ".join(long.split()[:49]),
              " ".join(long.split()[:50]) + " end", None, "", " \n\t", "one", "x" * 500, "a b " * 3000, "b a " * 40, "...", passage.upper()]
    out = [(i * 7 % 101, t, "en" if i % 4 else None, ["wiki", "web", None, "é", "alone" if i == 3 else "web"][i % 5], len(t or ""), 1, 2, "r", 3, 4, "s")
           for i, t in enumerate(texts)]
    return out + [(None, "no id here " + passage, None, None, None, None, None, None, None, None, None)] + [out[5]] * 2


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _kept(rows: list[tuple]) -> Counter:
    order = lambda doc_id: (doc_id is None, doc_id)
    first: dict[tuple, tuple] = {}
    words = [(order(r[0]), r[0], WORD.findall(r[1] or "")) for r in rows]
    for at, _, own in sorted(words, key=lambda w: w[0]):
        for i in range(len(own) - 49):
            first.setdefault(tuple(own[i:i + 50]), at)
    out = Counter()
    for at, doc_id, own in words:
        gone = {i + k for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < at for k in range(50)}
        out[doc_id, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)] += 1
    return out


@pytest.mark.parametrize("page, most", [(1 << 12, 1 << 29), (8, 16)])
def test_removed_passages_equal_brute_force(docs, rows, monkeypatch, page, most):
    """The second sketch is so small that every cell is hit again and again."""
    monkeypatch.setattr(repeated_passages, "PAGE", page)
    monkeypatch.setattr(repeated_passages, "MIN_CELLS", page)
    monkeypatch.setattr(repeated_passages, "MAX_CELLS", most)
    got = Counter(map(tuple, repeated_passages.without_repeats(docs).collect()))
    assert got == _kept(rows)
    assert sum(removed * n for (_, _, removed, _), n in got.items()) > 500


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_sha("".join(levels[-1][k:k + 3])) for k in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("stored", [1, 2, 5])
def test_proofs_equal_a_tree_kept_whole(docs, rows, stored):
    leaf = lambda r: _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[1])))
    groups = defaultdict(list)
    for r in rows:
        groups[r[3]].append((r[0] is not None, r[0] or 0, leaf(r)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: _levels([g[2] for g in sorted(groups[name])]) for name in names}
    root = _levels([trees[name][-1][0] for name in names])[-1][0]

    out = dataset_manifest.manifest(docs.withColumn("leaf", dataset_manifest.digest("doc_id", "text")), stored_levels=stored)
    assert set(docs.columns) < set(out.columns)
    got = out.withColumn("folded", dataset_manifest.fold("leaf", "proof")).collect()
    assert Counter(r["leaf"] for r in got) == Counter(map(leaf, rows))
    for r in got:
        assert r["root"] == r["folded"] == root and r["subroot"] == trees[r["source"]][-1][0]
    changed = out.select(dataset_manifest.fold(F.sha2("leaf", 256), "proof").alias("folded")).distinct().collect()
    assert root not in {r["folded"] for r in changed}


def test_manifest_of_small_tables(docs):
    leaves = docs.withColumn("leaf", dataset_manifest.digest("text"))
    assert dataset_manifest.manifest(leaves.limit(0)).count() == 0
    one = dataset_manifest.manifest(leaves.where("doc_id = 7")).first()
    assert one["root"] == one["subroot"] == one["leaf"] and one["proof"] == []


def test_altered_copies_fail_the_check(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in dataset_manifest.document_proofs(spark, odd).collect():
        altered = zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0 and "\n" in (texts[r["doc_id"]] or "")
        assert r["verified"] is not altered


def _ranked(rows: list[tuple], queries: set[tuple], top: int) -> list[tuple]:
    terms = lambda text: Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    docs = [(r[0], terms(r[1])) for r in rows]
    docs = [(i, t, t.total()) for i, t in docs if t]
    n, total = len(docs), sum(size for *_, size in docs)
    held = Counter(t for _, own, _ in docs for t in own)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, own, size in docs:
            norm = 25 + 75 * size * n // total
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * norm))
                        for t, k in terms(text).items() if own[t])
            if score:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [4096, 5])
def test_ranking_equals_brute_force(spark, docs, rows, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block)
    queries = [(k, rows[k][1]) for k in range(0, 40, 3)] + [(1, "ba BA ba ko"), (1, "ba BA ba ko"), (1, "tu"), (2, "no such"), (None, "ri ba"), (4, "?!")]
    items = spark.createDataFrame(queries, "item_id long, text string")
    got = [tuple(r) for r in ranked_search.best_documents(docs, items, top=4).collect()]
    assert sorted(got, key=str) == _ranked(rows, set(queries), 4)
    named = items.select(F.concat(F.lit("q"), "item_id").alias("item_id"), "text")
    assert ranked_search.best_documents(docs, named).schema["item_id"].dataType.typeName() == "string"


def test_scores_do_not_depend_on_how_many_are_held(rows, monkeypatch):
    texts = pa.array([r[1] for r in rows])
    index = ranked_search.index_of(texts)
    known = ranked_search.Statistics(len(rows), 9000, np.arange(len(index.terms)))

    def scores():
        return np.concatenate([part for _, found in ranked_search._terms(texts) for _, part in ranked_search._scores(index, known, found)])

    whole = scores()
    monkeypatch.setattr(ranked_search, "CELLS", 100)
    assert whole.any() and (scores() == whole).all()


def test_search_without_documents_or_queries(docs):
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def test_words_are_kept_in_a_new_python_process():
    # A worker process that starts with the last step has loaded nothing but what the step itself imports.
    code = """
import sys
import pyarrow as pa
from tractwise.llm.repeated_passages import _kept
print(next(_kept(pa.ipc.open_stream(sys.stdin.buffer)))["kept_text"][0])
"""
    rows = pa.RecordBatch.from_pydict({"doc_id": [1], "row_key": [1], "text": [" ".join(map(str, range(60)))], "starts": [[0]]})
    sent = pa.BufferOutputStream()
    with pa.ipc.new_stream(sent, rows.schema) as stream:
        stream.write_batch(rows)
    done = subprocess.run([sys.executable, "-c", code], input=sent.getvalue().to_pybytes(), capture_output=True, timeout=120,
                          cwd=Path(repeated_passages.__file__).parents[2])
    assert done.stdout.decode().split() == [str(i) for i in range(50, 60)], done.stderr.decode()
