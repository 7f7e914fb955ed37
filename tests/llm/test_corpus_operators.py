"""Corpus operators against brute force, round trips and odd rows, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tractwise.llm import (decontamination, graph, gru, language_model, line_quality, mixing, near_duplicates,
                           repeated_text, rule_quality, secret_scan, text_arrays, toxicity, warc_store)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `row_key` int, mix string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choice(("ba", "ko", "ri", "tu", "me", "sa")) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented prose with copies, near copies, a shared passage and odd texts."""
    draw = random.Random(4)
    base = [_sentence(draw, 80) for _ in range(12)]
    passage = _sentence(draw, 70)
    near = [" ".join(w if i != 40 + k else "zz" for i, w in enumerate(base[0].split())) for k in range(6)]
    return [*base, base[1], base[1].upper(), *near, base[2] + "\n" + passage, passage + " " + base[3],
            None, "", " \n\t", "one", "one", "Two words", "é ü ß", "x" * 500, "a b " * 20_000, base[5][:250]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", ["wiki", "web", None][i % 3], len(t or ""), 1, "x") for i, t in enumerate(texts)]
    rows += [(None, "no id here", None, None, None, None, None)] + [rows[5]] * 2
    return spark.createDataFrame(rows, SCHEMA)


def test_words_match_a_regular_expression(texts):
    column = pa.array(texts)
    for size in (1, 300, 1 << 20):
        found = [part.data[a:b].tobytes().decode() for part in text_arrays.slices(column, size)
                 for a, b in zip(*(lambda w: (w.starts, w.ends))(text_arrays.words(part)))]
        assert found == [w for t in texts for w in WORD.findall(t or "")]


def test_mix_takes_targets_and_agrees_on_rerun(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = mixing.word_count(F.col("text"))
    plan = mixing.plan_copies(frame, size, mixing.cycled_weight(5, 2, 1))
    got = plan.groupBy("source").agg(F.first("mix.target").alias("target"), F.first("mix.source_size").alias("own"),
                                     F.sum(F.col("mix.copies") * F.col("mix.size")).alias("taken"), F.max("mix.copies").alias("most")).collect()
    assert math.isclose(sum(r["target"] for r in got), sum(r["own"] for r in got))
    for r in got:
        assert r["target"] <= 3 * r["own"] and r["most"] <= 3 and abs(r["taken"] - r["target"]) <= 14
    first, second = (sorted(map(str, mixing.mix_rows(frame, size, mixing.cycled_weight(5, 2, 1)).collect())) for _ in range(2))
    assert first == second


def test_long_documents_do_not_push_small_sources_off_target(spark, sf001):
    plan = mixing.mixed_documents(spark, sf001).toPandas()
    assert (plan.taken <= 3 * plan["size"]).all()
    own = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source").toPandas()
    by_source = plan.merge(own, on="doc_id").groupby("source", dropna=False)
    taken, target = by_source.taken.sum(), by_source.target.first()
    assert ((taken - target).abs() <= 0.1 * target).all()


def test_mix_keeps_columns_of_odd_and_empty_tables(docs):
    out = mixing.mix_rows(docs, mixing.word_count(F.col("text")), F.lit(1))
    assert out.columns == docs.columns and out.count() > 0
    assert mixing.mix_rows(docs.limit(0), mixing.word_count(F.col("text")), F.lit(1)).count() == 0


def test_benchmark_passages_are_found_with_changed_words(spark, docs):
    item = _sentence(random.Random(9), 30).split()
    changed = [w if i % 9 else "changed" for i, w in enumerate(item)]
    leaky = spark.createDataFrame([(900, "intro " + " ".join(item)), (901, " ".join(changed).upper()), (902, " ".join(item[:6])), (903, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    found = decontamination.find_overlaps(leaky.unionByName(docs.select("doc_id", "text")), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(900, 1), (901, 1)}
    assert {r["doc_id"] for r in decontamination.without_benchmark(leaky, benchmark).collect()} == {902, 903}
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == docs.count()


@pytest.mark.parametrize("size", [5, 7, 8, 10, 11, 13])
def test_every_allowed_change_of_a_short_item_is_found(spark, size):
    item = [f"w{i}" for i in range(size)]
    allowed = int(size - decontamination.MIN_EQUAL * size + 1e-9) if size >= decontamination.SPAN else 0
    texts = [" ".join(["before", *("changed" if i in at else w for i, w in enumerate(item)), "after"])
             for n in range(allowed + 2) for at in itertools.combinations(range(size), n)]
    within = sum(math.comb(size, n) for n in range(allowed + 1))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "before w0"), (3, "")], "item_id long, text string")
    found = decontamination.find_overlaps(frame, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 1) for i in range(within)}


def test_secrets_are_masked_and_harmless_runs_stay(spark):
    # Invented values, made up for the test.
    secret = hashlib.sha1(b"made up").hexdigest()
    harmless = "see commit 0123456789abcdef0123 and card 4000111122223333"
    rows = [(i, f"text {i} token = \"{hashlib.sha1(str(i).encode()).hexdigest()}\" end", "a") for i in range(30)]
    rows += [(100, f"password: {secret}", "b"), (101, harmless, None), (102, None, "a"), (103, "", "a"), (None, f"token = '{secret}'", "a")]
    rows += [(200 + i, f"order number {10**16 + i * 7919} was sent", "a") for i in range(30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(frame).collect()}
    assert len(out) == len(rows) and out[101] == harmless and out[102] is None and out[205] == rows[40][1]
    assert all(secret_scan.MASK in out[i] for i in (*range(30), 100, None))
    assert secret_scan.mask_secrets(frame.limit(0)).count() == 0


def _masked(spark, cases: list[str]) -> list[str]:
    """The cases after masking, among other texts; all values are invented, made up for the test."""
    rows = [f"text {i} token = \"{hashlib.sha1(str(i).encode()).hexdigest()}\" end" for i in range(30)]
    rows = cases + rows + [f"order number {10**16 + i * 7919} was sent" for i in range(30)]
    frame = spark.createDataFrame([(i, t, "a") for i, t in enumerate(rows)], "doc_id long, text string, source string")
    out = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(frame).collect()}
    return [out[i] for i in range(len(cases))]


def test_keys_that_stand_alone_are_masked(spark):
    # Invented keys, made up for the test.
    issued, random_run = "AKIA" + "Q7RT2MZX4LW9PBN3", "k9Xv2QmL7pRt4Zw8Nb3Yc6Hd1Jf5Gs0A"
    keys = [f"Use {issued} for the upload.", f"| upload | {random_run} |", random_run, f"It was {random_run}."]
    harmless = [f"see commit {hashlib.sha1(b'made up').hexdigest()}", "in src/main/java2/org/site/Reader.java", "mail2.example.com answered"]
    out = _masked(spark, keys + harmless)
    assert all(secret_scan.MASK in t and issued not in t and random_run not in t for t in out[:4])
    assert out[4:] == harmless


def test_bare_values_after_a_name_are_masked(spark):
    # Invented settings, made up for the test.
    out = _masked(spark, ["HOST=localhost\nDB_PASSWORD=Xk9vQ2mL7p\nPORT=5432", "api_key2:Zt4Rb8Wq1n", "see https://site.org/a/page"])
    assert out == [f"HOST=localhost\nDB_PASSWORD={secret_scan.MASK}\nPORT=5432", f"api_key2:{secret_scan.MASK}", "see https://site.org/a/page"]


def test_a_value_is_judged_at_every_place(spark):
    # An invented value, made up for the test; it first stands inside a longer run and after a harmless word.
    value = hashlib.sha1(b"made up twice").hexdigest()
    text = f"é x{value} then commit {value} and much later in this text token = \"{value}\" end"
    frame = spark.createDataFrame([(text, "a")], "text string, source string")
    places = {r["start"] for r in secret_scan.candidates(frame).where(F.col("value") == value).collect()}
    assert places == {m.start() + 1 for m in re.finditer(rf"\b{value}", text)}
    assert value not in _masked(spark, [text])[0]


@pytest.mark.parametrize("size", [16 << 20, 3000])
def test_scores_equal_a_plain_backoff_model(docs, texts, monkeypatch, size):
    """Small groups and ranges give the same scores; a third of the words are new to the model."""
    monkeypatch.setattr(language_model, "GROUP_BYTES", size)
    monkeypatch.setattr(language_model, "RANGE_BYTES", size)
    words = lambda t: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    train = [words(t) for i, t in enumerate(texts) if i % 2 == 0]
    known = Counter(w for own in train for w in own)
    pairs = Counter(p for own in train for p in zip([None, *own], own))
    n, v = sum(known.values()), len(known)
    root = lambda w: (known[w] - language_model.DISCOUNT) / n if w in known else language_model.DISCOUNT * v / n
    after = lambda a, b: (pairs[a, b] + language_model.PRIOR * root(b)) / (known[a] + language_model.PRIOR)
    assert math.isclose(sum(after("ba", w) for w in [*known, "new"]), 1)

    given = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).withColumn("score", F.lit("replaced"))
    out = language_model.score_texts(given, F.col("doc_id") % 2 == 0)
    assert set(given.columns) - {"text"} <= set(out.columns)
    rows = out.collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in known for w in own), n)
        assert math.isclose(row["base_score"], sum(math.log10((known[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own), rel_tol=1e-9)
        assert math.isclose(row["score"], sum(math.log10(after(a, b)) for a, b in zip([None, *own], own)), rel_tol=1e-9)


def test_scores_without_texts_or_training(docs):
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert {r["score"] for r in language_model.score_texts(docs, F.lit(None).cast("boolean")).collect()} == {0.0}
    assert language_model.score_texts(docs, F.lit(True)).count() == docs.count()


def _shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("block", [None, 3])
def test_near_duplicates_equal_brute_force(docs, texts, monkeypatch, block):
    if block:
        monkeypatch.setattr(near_duplicates, "KEY_BLOCK", block)
        monkeypatch.setattr(near_duplicates, "FAMILY_BLOCK", 150)
    sets = [_shingles(t, 5) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = [r for r in near_duplicates.near_duplicates(docs).collect() if r["doc_id"] is not None]
    least = {}
    for r in rows:
        least[r["component"]] = min(least.get(r["component"], r["doc_id"]), r["doc_id"])
    assert all((r["n_shingles"], least[r["component"]] if r["n_shingles"] else r["doc_id"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]]) for r in rows)
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter({g for g, s in zip(group, sets)} | {None})


def test_components_of_a_long_path(spark):
    order = random.Random(3).sample(range(200), 200)
    edges = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:]) if a % 50 and b % 50], "a long, b long")
    got = {r["node"]: r["component"] for r in graph.components(edges).collect()}
    want = {n: n for n in order}
    for _ in order:
        for a, b in zip(order, order[1:]):
            if a % 50 and b % 50:
                want[a] = want[b] = min(want[a], want[b])
    assert got == {n: c for n, c in want.items() if n in got} and graph.components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("block", [5000, 1])
def test_repeated_bytes_equal_brute_force(docs, texts, monkeypatch, block):
    monkeypatch.setattr(repeated_text, "KEY_BLOCK", block)
    short = [t for t in texts if len(t or "") < 5000]
    raw = {i: (t or "").encode() for i, t in enumerate(short)}
    seen = Counter(b[i:i + 200] for b in raw.values() for i in range(len(b) - 199))
    frame = docs.sparkSession.createDataFrame(list(enumerate(short)), "doc_id long, text string")
    for row in repeated_text.without_repeats(frame).collect():
        b = raw[row["doc_id"]]
        gone = {k for i in range(len(b) - 199) if seen[b[i:i + 200]] > 1 for k in range(i, i + 200)}
        assert bytes(row["kept"]) == bytes(x for k, x in enumerate(b) if k not in gone)
        assert row["n_spans"] == sum(k - 1 not in gone for k in gone)
    assert repeated_text.without_repeats(frame.limit(0)).count() == 0


def test_archive_gives_every_record_back(spark, tmp_path):
    tricky = b"p" * 120 + b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\xff"
    rows = [(1, "u", tricky), (2, "a\r\nb", tricky), (3, None, None), (4, "v", b"small"), (5, "v", b"small"), (None, "w", b"x" * 200)]
    records = spark.createDataFrame(rows, "id long, url string, payload binary")
    warc_store.write_warc(records, str(tmp_path / "warc"))
    headers, payloads = warc_store.content_store(warc_store.read_warc(spark, str(tmp_path / "warc")))
    got = {r["id"]: r for r in warc_store.restore(headers, payloads).collect()}
    assert {i: bytes(r["payload"]) for i, r in got.items()} == {i: p or b"" for i, _, p in rows}
    assert {i for i, r in got.items() if r["record_type"] == "revisit"} == {2} and got[2]["refers_to"] == 1
    assert payloads.count() == 4


def test_damaged_payloads_end_the_job(spark, tmp_path):
    # Invented records, made up for the test: one without a digest, one whose payload was changed afterwards.
    http = "HTTP/1.1 200 OK\r\n\r\nbody"
    record = lambda i, more: f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:{i}>\r\n{more}Content-Length: {len(http)}\r\n\r\n{http}\r\n\r\n"
    (tmp_path / "part-1").write_bytes(record(1, "").encode())
    headers, payloads = warc_store.content_store(warc_store.read_warc(spark, str(tmp_path)))
    assert [(r["id"], bytes(r["payload"]), r["digest"]) for r in warc_store.restore(headers, payloads).collect()] == [
        (1, b"body", hashlib.sha256(b"body").hexdigest())]
    (tmp_path / "part-2").write_bytes(record(2, "WARC-Payload-Digest: sha256:" + "0" * 64 + "\r\n").encode())
    _, payloads = warc_store.content_store(warc_store.read_warc(spark, str(tmp_path)))
    with pytest.raises(Exception, match="Damaged archive"):
        payloads.collect()


def test_found_credentials_are_not_given_away(spark, tmp_path):
    # An invented value, made up for the test.
    value = hashlib.sha1(b"made up").hexdigest()
    rows = [(i, f"order {i} token = \"{value}\" end" if i % 2 else f"order number {10**16 + i * 7919} was sent", "a") for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    found = secret_scan.document_secrets(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} == set(range(1, 60, 2)) and all(value not in str(r) for r in found)
    assert {(r["value_sha256"], r["preview"], r["n_chars"]) for r in found} == {(hashlib.sha256(value.encode()).hexdigest(), value[:4] + "...", 40)}


def test_counts_of_lines_and_repeats(texts, docs):
    more = ["# a b\n# a b\n\nx y z x y z", *texts]
    frame = docs.sparkSession.createDataFrame(list(enumerate(more)), "doc_id long, text string")
    for row in line_quality.judge(frame, line_quality.LineField()).collect():
        text = more[row["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_dup_lines"] == len(lines) - len(set(lines)) and row["n_repeat_words"] == len(again)
        assert row["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words)) and row["kept"] != row["base_failed"]


def test_decoding_finds_the_best_sequence():
    field = line_quality.LineField()
    draw = np.random.default_rng(2)
    field.emit, field.follow = draw.normal(size=line_quality.N_FEATURES), draw.normal(size=(2, 2))
    features, bounds = draw.normal(size=(9, line_quality.N_FEATURES)), np.array([0, 5, 5, 9])
    got = field.decode(features, bounds)
    value = lambda kinds, a: sum(k * (features[a + i] @ field.emit) for i, k in enumerate(kinds)) + sum(field.follow[x, y] for x, y in zip(kinds, kinds[1:]))
    for a, b in ((0, 5), (5, 9)):
        best = max((tuple(int(c) for c in f"{n:0{b - a}b}") for n in range(2 ** (b - a))), key=lambda kinds: value(kinds, a))
        assert tuple(got[a:b]) == best


def test_network_gradients_match_differences():
    draw = np.random.default_rng(0)
    p = {k: v.astype(float) for k, v in gru.new_parameters(2, 3, 1).items()}
    x, mask, label = draw.normal(size=(4, 5, 2)), np.ones((4, 5), bool), (draw.random(5) > 0.5).astype(float)
    mask[2:, 1] = False
    _, slope = gru.gradients(p, x, mask, label)
    for name, value in p.items():
        at = (0,) * value.ndim
        sides = []
        for move in (1e-2, -1e-2):
            moved = {k: v.copy() for k, v in p.items()}
            moved[name][at] += move
            sides.append(gru.gradients(moved, x, mask, label)[0])
        assert math.isclose((sides[0] - sides[1]) / 2e-2, slope[name][at], abs_tol=1e-4)


def _labelled(spark, kind: str):
    """Invented texts: toxic ones hold a made-up slur, poor ones are mostly symbols."""
    draw = random.Random(7)
    rows, labels = [], []
    for i in range(400):
        text, bad = _sentence(draw, 90), i % 4 == 0
        if bad and kind == "toxic":
            words = text.split()
            words[draw.randrange(90)] = draw.choice(("grobnik", "Grobnik!", "grobniks"))
            text = " ".join(words)
        elif bad:
            text = re.sub(r"(\w+)", r"\1###", text)
        rows.append((i, text))
        labels.append((i, int(bad) if kind == "toxic" else int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, f"doc_id long, {kind} int")


def test_toxic_texts_are_told_on_held_out_rows(spark):
    frame, labels = _labelled(spark, "toxic")
    model = toxicity.train_on(frame, labels.where("doc_id < 300"))
    scored = frame.where("doc_id >= 300").join(labels, "doc_id").withColumn("hit", toxicity.toxicity("text", model) >= toxicity.TOXIC).collect()
    assert sum(r["hit"] == bool(r["toxic"]) for r in scored) >= 95
    assert set(model.scores(pa.array([None, "", " "]))) == {0.0}
    assert toxicity.without_toxic(frame, toxicity.train_on(frame, labels.limit(0))).count() == 400


def test_quality_rules_hold_on_held_out_rows(spark, docs):
    frame, labels = _labelled(spark, "quality")
    model = rule_quality.train_on(frame, labels.where("doc_id < 300"))
    score = lambda f: f.select("doc_id", rule_quality.statistics("text").alias("s")).select("doc_id", "s.*").select("doc_id", model.score().alias("score"))
    scored = score(frame.where("doc_id >= 300")).join(labels, "doc_id").collect()
    assert sum((r["score"] >= 0.5) == bool(r["quality"]) for r in scored) >= 95
    assert all(0 <= r["score"] <= 1 for r in score(docs).collect())
    assert rule_quality.train_on(frame, labels.limit(0)).weights == {}


def test_line_field_learns_junk_lines(spark):
    frame, labels = _labelled(spark, "quality")
    field = line_quality.train_on(frame, labels.where("doc_id < 300"))
    kept = line_quality.judge(frame.where("doc_id >= 300"), field).join(labels, "doc_id").collect()
    assert sum(r["kept"] == bool(r["quality"]) for r in kept) >= 95


def test_single_junk_lines_in_good_texts_are_told():
    # Invented texts, made up for the test: whole documents are good or junk, held-out ones mix both.
    draw = random.Random(12)
    good = lambda: _sentence(draw, 12).capitalize() + "."
    junk = lambda: " | ".join(_sentence(draw, 1) for _ in range(4)) + " ### >>"
    texts = ["\n".join((good if i % 2 else junk)() for _ in range(12)) for i in range(300)]
    field = line_quality.train(pa.array(texts), np.arange(300) % 2)
    mixed = [[good() for _ in range(12)] for _ in range(60)]
    for i, lines in enumerate(mixed):
        lines[i % 12] = junk()
    found = line_quality.describe(next(text_arrays.slices(pa.array(["\n".join(lines) for lines in mixed]))))
    kinds = field.decode(line_quality.line_features(found), np.arange(0, 721, 12)).reshape(60, 12)
    assert (kinds == [[k != i % 12 for k in range(12)] for i in range(60)]).mean() > 0.98
