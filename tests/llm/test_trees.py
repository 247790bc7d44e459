"""The prefix tree of conversations and the hash manifest against plain builds of the same trees."""

import datetime as dt
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from possum.llm import manifest, prefixes

TURNS = "conv_id long, turn long, role string, text string"


def _digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _plain_prefix_tree(conversations):
    """Every beginning of every conversation with its members, by brute force."""
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        ends.setdefault(tuple(turns), []).append(conv_id)
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        children = [child for child in members if len(child) == len(node) + 1 and child[:-1] == node]
        leaves[node] = sum(leaves[child] for child in children) or 1
        saved[node] = sum(saved[child] for child in children) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children),
                  leaves[node], saved[node], _digest(",".join(map(str, sorted(ends.get(node, [])))))))
    return rows


@pytest.mark.parametrize("ranges", [1, 8, 40])
def test_prefix_tree(spark, ranges):
    """Made-up turns: many equal conversations, beginnings of others, odd roles and a long one."""
    talks = {k: [("user", "abcé"[j % 4] * (k % 3)) for j in range(k % 7)] for k in range(60)}
    talks |= {k: [("user", "same"), ("assistant", "answer")] for k in range(100, 180)}
    talks |= {200: [("", ""), ("", "x")], 201: [("a", "b")], 202: [("ab", "")], 203: [("user", "same")] * 300}
    rows = [(conv_id, turn, role or None, text or None) for conv_id, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody")], TURNS).repartition(3)
        convs = spark.createDataFrame([(k,) for k in [*talks, None]], "conv_id long")
        got = prefixes.prefix_tree(turns, convs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _plain_prefix_tree(talks)


def test_prefix_tree_of_odd_tables(spark):
    assert prefixes.prefix_tree(spark.createDataFrame([], TURNS)).collect() == []
    # rows without a turn come first, repeated rows stay
    rows = [(1, 5, "a", "x"), (1, None, "b", "y"), (1, 5, "a", "x"), (2, 1, "b", "y")]
    turns = spark.createDataFrame(rows, TURNS).withColumn("skeleton", F.lit(dt.date(2025, 1, 1)))
    assert set(map(tuple, prefixes.prefix_tree(turns).collect())) == _plain_prefix_tree({1: [("b", "y"), ("a", "x"), ("a", "x")], 2: [("b", "y")]})


def _value(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def _plain_siblings(levels, at):
    for row in levels[:-1]:
        start = at - at % 16
        yield row[start:at], row[at + 1:start + 16]
        at //= 16


def _plain_manifest(rows, shown):
    sources = {}
    for row in sorted(rows, key=lambda row: (row[1] is not None, (row[1] or "").encode(), row[0])):
        sources.setdefault(row[1], []).append(row)
    trees = {source: _plain_levels([_digest(*map(_value, row)) for row in own]) for source, own in sources.items()}
    top, found = _plain_levels([tree[-1][0] for tree in trees.values()]), {}
    for number, (source, own) in enumerate(sources.items()):
        for at, row in enumerate(own):
            path = [*_plain_siblings(trees[source], at), *_plain_siblings(top, number)]
            digest = _digest(*map(_value, shown(row)))
            for left, right in path:
                digest = _digest(*left, digest, *right)
            found[row[0]] = (trees[source][0][at], trees[source][-1][0], top[-1][0],
                             _digest(*[text for left, right in path for text in left + right]), digest, digest == top[-1][0])
    return found


SIZES = {"a": 4200, "b": 17, None: 16, "é": 1, "z": 300} | {f"s{k}": 1 for k in range(20)}


@pytest.mark.parametrize("sizes", [SIZES, {"one": 1}, {None: 2}])
def test_manifest(spark, sizes):
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((number * 7 % 100_003, source, None if number % 3 else "en", number if number % 5 else None, [None, "", "Aé", "x" * 50][number % 4]))
            number += 1
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    got = manifest.hash_manifest(docs.withColumn("tree", F.lit("x")).withColumn("place", F.lit("y")), {"text": changed}).collect()
    want = _plain_manifest(rows, lambda r: (*r[:4], r[4].lower() if r[4] and r[0] % 5 == 0 else r[4]))
    assert len(got) == len(rows) and {r.doc_id: tuple(r)[1:7] for r in got} == want
    for row in got:  # a version copies nodes only if its row changed, and ends with its root
        assert row.verified == (row.copied == []) or sum(sizes.values()) == 1
        assert not row.copied or row.copied[-1] == row.folded_root


def test_manifest_of_repeated_and_no_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert manifest.hash_manifest(spark.createDataFrame([], schema)).collect() == []
    rows = manifest.hash_manifest(spark.createDataFrame([(1, None, None, None, "a")] * 3 + [(None, None, None, None, None)], schema)).collect()
    assert len(rows) == 4 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1
