"""Exact copies, near copies, repeated passages and near vectors against brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from possum.llm import exact_copies, near_copies, queries, repeats, tables, vectors

SCHEMA = "doc_id long, text string, source string, digest string, component string"


def _docs(spark, texts):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(k, t, "s", "x", "y") for k, t in texts], SCHEMA)


def _words(rng, count):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, copies, edited copies and shared passages."""
    rng = random.Random(3)
    rows = [(1, None), (2, ""), (3, "  \n"), (4, "one two"), (5, "ONE\ttwo"), (6, "one two three four five six"), (7, "é ñ ü")]
    passage = _words(rng, 90)
    for k in range(12):
        base = _words(rng, 160).split(" ")
        rows.append((100 + 10 * k, " ".join(base)))
        for copy in range(1, 5):
            edited = list(base)
            for _ in range(rng.randint(0, 9)):
                edited[rng.randrange(len(edited))] = _words(rng, 1)
            rows.append((100 + 10 * k + copy, " ".join(edited)))
        rows.append((100 + 10 * k + 9, f"{_words(rng, 30)} {passage} {_words(rng, 20)}"))
    rows.append((900, "a" * 1500 + _words(rng, 3000)))
    rows.append((901, rows[-2][1]))
    return rows


def _shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def _components(ids, linked):
    root = {k: k for k in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_exact_copies(spark, texts):
    got = {r.doc_id: r for r in exact_copies.exact_copies(_docs(spark, texts)).collect()}
    normal = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for k, t in texts}
    for k, text in normal.items():
        same = [j for j, other in normal.items() if other == text]
        assert (got[k].keep_id, got[k].group_size, got[k].kept) == (min(same), len(same), k == min(same))
        assert got[k].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_keep_one(spark):
    docs = _docs(spark, [(5, "x y"), (5, "x  y"), (7, "x y"), (None, "x y"), (8, "z"), (8, "w")])
    assert [r.kept for r in exact_copies.exact_copies(docs).collect()].count(True) == 3
    left = exact_copies.drop_exact_copies(docs).collect()
    assert sorted((r.doc_id, r.text.split()[0]) for r in left) == [(5, "x"), (8, "w"), (8, "z")]


@pytest.mark.parametrize("rare, common", [(near_copies.RARE, near_copies.COMMON), (2, 1000), (2, 3)])
def test_near_copies(spark, monkeypatch, texts, rare, common):
    monkeypatch.setattr(near_copies, "RARE", rare)
    monkeypatch.setattr(near_copies, "COMMON", common)
    sets = {k: _shingles(t) for k, t in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = _components(sets, linked)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(_docs(spark, texts)).collect()}
    assert got == {k: (len(sets[k]), want[k]) for k in sets}


@pytest.mark.parametrize("large_bucket", [repeats.LARGE_BUCKET, 2])
def test_repeated_passages(spark, monkeypatch, texts, large_bucket):
    monkeypatch.setattr(repeats, "LARGE_BUCKET", large_bucket)
    raw = {k: (t or "").encode() for k, t in texts}
    seen: dict[bytes, int] = {}
    for text in raw.values():
        for i in range(len(text) - 399):
            seen[text[i:i + 400]] = seen.get(text[i:i + 400], 0) + 1
    got = {r.doc_id: r for r in repeats.remove_repeats(_docs(spark, texts)).collect()}
    for k, text in raw.items():
        gone = np.zeros(len(text) + 1, dtype=bool)
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        removed = [s.end - s.start for s in got[k].removed]
        assert (got[k].n_bytes, sum(removed), len(removed)) == (len(text), gone.sum(), runs), k
        assert all(gone[s.start:s.end].all() for s in got[k].removed)
        assert got[k].kept == kept and got[k].text == kept.decode()


def test_repeated_passages_leave_their_text(spark, texts, scratch):
    _docs(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    for row in queries.repeated_passages(spark, scratch).collect():
        assert hashlib.sha256(row.text.encode()).hexdigest() == row.kept_sha256
        assert len(row.text.encode()) == row.n_bytes - row.n_removed


def test_passage_that_starts_inside_a_character(spark):
    passage = _words(random.Random(6), 200)[:399]
    rows = repeats.remove_repeats(_docs(spark, [(1, "ab\u00e9" + passage + "\u00e9"), (2, "cd\u0129" + passage + "\u20ac")])).collect()
    assert {r.doc_id: (bytes(r.kept), r.text) for r in rows} == {1: (b"ab\xc3\xc3\xa9", "ab\u00e9"), 2: (b"cd\xc4\xe2\x82\xac", "cd\u20ac")}


@pytest.mark.parametrize("block_rows", [vectors.BLOCK, 4])
def test_near_vectors(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK", block_rows)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    found = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.35, base[:5], base[5:8] * 2])
    rows = [(k, [float(np.float32(x)) for x in v]) for k, v in enumerate(found)]
    odd = [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [1.0, None] * 8), (204, [1.0]), (205, [])]
    schema = "vec_id long, embedding array<float>"
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in vectors.near_vectors(spark.createDataFrame(rows + odd, schema)).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = np.argwhere(unit @ unit.T >= 0.9)
    linked = [(a, b) for a, b in linked.tolist() if a != b]
    want = _components(range(len(rows)), linked)
    for k in range(len(rows)):
        assert got[k] == (sum(a == k for a, _ in linked), want[k], want[k] == k)
    assert all(got[k] == (0, k, True) for k, _ in odd)


def test_near_vectors_of_low_rank(spark):
    """Wide vectors that vary along three directions only, so that links cross the cell borders."""
    rng = np.random.default_rng(5)
    found = rng.normal(size=(600, 3)) @ np.linalg.qr(rng.normal(size=(256, 3)))[0].T
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(
        spark.createDataFrame(list(enumerate(found.tolist())), "vec_id long, embedding array<double>")).collect()}
    unit = found / np.linalg.norm(found, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    want = _components(range(len(found)), np.argwhere(np.triu(linked, 1)).tolist())
    assert got == {k: (linked[k].sum() - 1, want[k]) for k in range(len(found))}


def test_vectors_link_within_their_length(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(50, 3)))]
    rows += [(100 + k, v.tolist()) for k, v in enumerate(rng.normal(size=(9, 2)))] + [(200, [1.0, 1.0, 0.0, 0.0]), (201, [2.0, 2.1, 0.0, 0.0])]
    want = {k: sum(len(v) == len(w) and np.dot(v, w) >= 0.9 * np.linalg.norm(v) * np.linalg.norm(w) for _, w in rows) - 1 for k, v in rows}
    assert want[200] == 1
    for sample in (vectors.SAMPLE, 1):  # a sample of one vector misses all lengths but one
        monkeypatch.setattr(vectors, "SAMPLE", sample)
        found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
        assert {r.vec_id: r.n_links for r in found} == want


@pytest.mark.parametrize("operator", [exact_copies.exact_copies, near_copies.near_copies, repeats.remove_repeats])
def test_empty_table(spark, operator):
    assert operator(_docs(spark, [])).collect() == []


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_large_family_meets_few_texts(spark, monkeypatch):
    """Texts of a family far larger than a block are not repeated once per block."""
    rng = random.Random(5)
    base = _words(rng, 200).split(" ")  # made-up words
    rows = [(k, " ".join([*base[:k], "changed", *base[k + 1:]])) for k in range(120)]
    dealt, deal = [], near_copies.guest_blocks

    def counted(rows, group, member, own, block_rows):
        blocks = deal(rows, group, member, own, block_rows)
        if block_rows == 10:
            dealt.append(blocks.count())
        return blocks

    monkeypatch.setattr(near_copies, "guest_blocks", counted)
    monkeypatch.setattr(near_copies, "SET_BLOCK", 10)
    monkeypatch.setattr(near_copies, "HUBS", 8)
    got = near_copies.near_copies(_docs(spark, rows)).collect()
    assert len(got) == 120 and {r.component_id for r in got} == {0}
    assert 0 < sum(dealt) < 4 * len(rows)


def test_large_families_keep_their_classes(spark, monkeypatch, texts):
    """Texts that meet a few others first end in the same classes as those that meet all at once."""
    want = sorted(near_copies.near_copies(_docs(spark, texts)).collect())
    for name, value in {"SET_BLOCK": 3, "HUBS": 1, "SMALL_FAMILY": 2}.items():
        monkeypatch.setattr(near_copies, name, value)
    assert sorted(near_copies.near_copies(_docs(spark, texts)).collect()) == want


def test_visits_stay_small():
    """What a vector carries into each cell does not grow by a number for every other cell."""
    found = np.random.default_rng(1).normal(size=(450, 16))
    found /= np.linalg.norm(found, axis=1, keepdims=True)
    batch = pa.RecordBatch.from_arrays([pa.array(range(50)), pa.array(list(found[:50]))], names=["node", "embedding"])
    visits = vectors._visits(batch, 0, found[50:], 2.0)  # a reach that makes every vector a guest everywhere
    assert visits.num_rows == 50 * 400
    assert visits.nbytes < 100 * visits.num_rows


def test_links_at_hand_settle_without_rounds(spark, monkeypatch):
    written = []
    stored = tables.stored
    monkeypatch.setattr(tables, "stored", lambda rows, name: written.append(name) or stored(rows, name))
    chain = spark.createDataFrame([(k, k + 1) for k in range(2000)], "a long, b long")
    assert {tuple(r) for r in tables.connected_components(chain).collect()} == {(k, 0) for k in range(2001)}
    assert len(written) == 1


def test_few_links_in_many_tasks_settle_without_rounds(spark, monkeypatch):
    written = []
    stored = tables.stored
    monkeypatch.setattr(tables, "stored", lambda rows, name: written.append(name) or stored(rows, name))
    chain = spark.createDataFrame([(k, k + 1) for k in range(300)], "a long, b long").repartition(20)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = tables.connected_components(chain).collect()
    finally:
        spark.conf.unset(setting)
    assert {tuple(r) for r in found} == {(k, 0) for k in range(301)}
    assert len(written) == 1


def test_texts_that_share_half_are_no_family(spark, monkeypatch):
    """A chain of short texts, each half like the next, is not compared whole."""
    words = _words(random.Random(4), 400).split(" ")  # made-up words
    compared, classes = [], near_copies._classes
    monkeypatch.setattr(near_copies, "_classes", lambda families, *rest: compared.append(families.count()) or classes(families, *rest))
    rows = [(k, " ".join(words[8 * k:8 * k + 20])) for k in range(45)]
    got = near_copies.near_copies(_docs(spark, rows)).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(k, k) for k in range(45)}
    assert compared == [0]


@pytest.mark.parametrize("links_at_once", [tables.LINKS_AT_ONCE, 50])
def test_components_of_links_in_many_tasks(spark, monkeypatch, links_at_once):
    monkeypatch.setattr(tables, "LINKS_AT_ONCE", links_at_once)
    rng = random.Random(8)
    links = [(rng.randrange(600), rng.randrange(600)) for _ in range(330)] + [(1000 + k, 1001 + k) for k in range(200)]
    least = {k: k for pair in links for k in pair if pair[0] != pair[1]}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = tables.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    finally:
        spark.conf.unset(setting)
    assert sorted(tuple(r) for r in found) == sorted(least.items())
