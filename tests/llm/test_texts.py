"""Languages, toxicity, personal data, chat format, source mix, packing and the pipeline."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from possum.llm import chat, languages, mixing, packing, privacy, queries, stages, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_held_out_languages(spark, data_dir):
    found = queries.document_languages(spark, f"{data_dir}/sf0.001").where("held_out")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_texts(spark):
    model = languages.learn_languages(spark.createDataFrame(
        [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "de"), ("x", None)], "text string, lang string"))
    rows = languages.predict_languages(_docs(spark, [None, "", "12 !", "und der", "the dog"]), model).collect()
    assert [r.lang_pred for r in sorted(rows)] == ["und", "und", "und", "de", "en"]
    none = languages.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert languages.predict_languages(_docs(spark, ["abc"]), none).first().lang_pred == "und"


def test_held_out_toxicity(spark, data_dir):
    found = queries.toxic_documents(spark, f"{data_dir}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "toxic")
    rows = found.join(labels, "doc_id").where("toxic is not null").toPandas()
    toxic, flagged = rows["toxic"] == 1, rows["predicted"] == 1
    assert (toxic & flagged).sum() / toxic.sum() > 0.8
    assert (toxic & flagged).sum() / flagged.sum() > 0.8


def test_segments_against_all_sums():
    rng = np.random.default_rng(2)
    for _ in range(200):
        scores = np.where(rng.random(12) < 0.4, rng.integers(1, 6, 12), 0).astype(float)
        at = np.flatnonzero(scores)
        found = toxicity.segments(at, scores[at], 1.0)
        line = np.where(scores > 0, scores, -1.0)
        sums = [line[i:j].sum() for i in range(12) for j in range(i + 1, 13)]
        assert max((s for _, _, s in found), default=0) == max([*sums, 0])
        assert all(line[a:b + 1].sum() == s for a, b, s in found)


def _maximal(line, low, high):
    """The best segment of a stretch of scores, and those on both sides of it."""
    sums = {(i, j): line[i:j + 1].sum() for i in range(low, high) for j in range(i, high)}
    if not sums or max(sums.values()) <= 0:
        return []
    i, j = max(sums, key=sums.get)
    return [*_maximal(line, low, i), (i, j), *_maximal(line, j + 1, high)]


def test_every_maximal_segment_is_found():
    rng = np.random.default_rng(4)
    for _ in range(150):
        scores = np.where(rng.random(18) < 0.45, rng.random(18) * 4, 0)
        at = np.flatnonzero(scores)
        found = toxicity.segments(at, scores[at], 1.0)
        assert [(a, b) for a, b, _ in found] == _maximal(np.where(scores > 0, scores, -1.0), 0, 18)


def test_segments_of_a_very_long_text():
    """Neither falling nor rising sums make the search pass the same segments again."""
    at = np.arange(0, 1_500_000, 5)
    assert len(toxicity.segments(at, np.full(len(at), 1.0), 0.5)) == len(at)
    assert len(toxicity.segments(at, np.full(len(at), 3.0), 0.5)) == 1


def test_stages_keep_columns_of_any_name(spark):
    """Columns named like those that the stages use inside, on made-up texts."""
    names = ["_id", "_lang", "_score", "_key", "_spans", "_copy", "_copies", "_digest", "copies"]
    rows = [(k, "s", "en", f"letter {k} of a longer and longer text " * (k + 1), *[f"{k} {n}" for n in names]) for k in range(5)]
    rows.append((9, "s", None, "word " * 60_000, *[f"9 {n}" for n in names]))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, " + ", ".join(f"{n} string" for n in names))
    for stage in (stages.known_language, stages.without_exact_copies, stages.without_near_copies, stages.mixed_to_targets,
                  lambda spark, docs, _: privacy.without_private(docs)):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        kept = found.collect()
        assert kept and set(map(tuple, kept)) <= set(rows)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _private(text):
    """The spans by Python's own patterns."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in m[0].split(".")),
                     "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15}
            if valid[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_private_spans(spark):
    """Made-up addresses and numbers."""
    texts = [None, "", "a@b.cc_d@e.ff, x@y", "😀 mail é a.b+c@mail.example.com.", "1.2.3.4.5.6.7.8 300.1.1.1 007.0.0.255", "1.2.3.4\n",
             "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 555-0100 +12 +123456789012345678", "a@b.c " * 50, "9" * 5000]
    got = {r.doc_id: r.spans for r in privacy.find_private(_docs(spark, texts)).select("doc_id", privacy.spans_text(F.col("spans")).alias("spans")).collect()}
    assert got == {k: ",".join(_private(t or "")) for k, t in enumerate(texts)}


def test_private_data_is_replaced(spark):
    """Made-up addresses and numbers."""
    docs = _docs(spark, [None, "none", "😀 a@b.cc, 1.2.3.4!", "a@b.cc", "a@b.cc", "4111 1111 1111 1111 x", "1.2.3.4@b.cc."])
    named = {r.doc_id: r.text for r in privacy.without_private(docs).collect()}
    assert named == {0: None, 1: "none", 2: "😀 [email], [ip]!", 3: "[email]", 4: "[email]", 5: "[card] x", 6: "[email]."}
    gone = {r.doc_id: r.text for r in privacy.without_private(docs, generalise=False).collect()}
    assert gone == {0: None, 1: "none", 2: "😀 , !", 3: "", 4: "", 5: " x", 6: "."}


def test_disclosing_words(spark):
    """A made-up name that only stands next to one made-up address is marked too."""
    filler = ["alpha beta gamma delta", "one more thing entirely", "some other words here", "last of them all"]
    texts = [f"{f} Zorblatt writes from z@mail.example.com {f[::-1]}" for f in filler] + ["writes from home writes from work"] * 40
    texts += ["nothing else"] * 50 + ["Zorblatt again"]
    rows = privacy.find_private(_docs(spark, texts)).collect()
    terms = {r.doc_id: [s.value.lower() for s in r.spans if s.kind == "term"] for r in rows}
    assert terms[0] == ["zorblatt"] and terms[len(texts) - 1] == ["zorblatt"] and not terms[5]


def test_disclosing_words_of_copies_and_signatures(spark):
    """Made-up names beside made-up addresses: in a text with many copies, and in a fixed signature."""
    signature = "with the very best regards from all of us, Quixby q@mail.example.com at the office on the long road by the sea"
    fillers = [" ".join(f"{w}{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}" for w in ("north", "south", "east", "west")) for k in range(100)]
    texts = [f"{f} Zorblatt writes z@mail.example.com {f[::-1]}" for f in fillers[:5]]
    texts += texts[:1] * 200 + [f"{f} {signature}" for f in fillers[5:15]] + [f"{f} writes with the best of us" for f in fillers[15:]] * 5
    terms = {s.value.lower() for r in privacy.find_private(_docs(spark, texts)).collect() for s in r.spans if s.kind == "term"}
    assert {"zorblatt", "quixby"} <= terms and not terms & {"writes", "with", "best", *fillers[0].split()}


def test_chat_round_trip(spark):
    """Made-up turns, some of which hold the format's own markers."""
    turns = [(1, 1, "assistant", "<|end|> <\\|turn|> <\\\\| é😀"), (1, 0, "user", "a<"), (1, 2, "assistant", "|b"), (1, 2, "assistant", "|b"),
             (2, None, None, None), (None, 0, "<|text|>", "x\n")]
    rows = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert chat.read_turns(rows[1].formatted) == [("user", "a<"), ("assistant", turns[0][3]), ("assistant", "|b"), ("assistant", "|b")]
    assert [chat.unescaped(rows[1].formatted[s.start:s.end]) for s in rows[1].loss_spans] == [turns[0][3], "|b", "|b"]
    assert chat.read_turns(rows[2].formatted) == [("", "")]
    assert chat.read_turns(rows[None].formatted) == [("<|text|>", "x\n")]


def test_mix_meets_targets(spark):
    rows = [(k, " ".join(["w"] * (k % 37 + 1)), None if k % 4 == 3 else "abc"[k % 4]) for k in range(2000)] + [(5000, None, "a"), (5001, "", "zero")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(mixed) == len(rows) and (mixed["taken"] <= 2 * mixed["size"]).all()
    by = mixed.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((by["taken"] - by["target"]).abs() <= 2 + 0.001 * by["target"]).all()
    assert abs(by["target"].sum() - 1.5 * mixed["size"].sum()) < 1


def test_packing(spark):
    rng = np.random.default_rng(4)
    texts = [None, "", "<|endoftext|> it's  two\n\nlines ", "one  <|endoftext|><|endoftext|>\n two <|endoftext", *(" ".join(["word", "x1,"] * int(n)) for n in rng.integers(1, 90, 150))]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    packed = packing.pack_texts(_docs(spark, texts), TOKENIZER, 64).checkpoint()
    rows = queries.piece_checksums(packed).toPandas()
    pieces = {(r.doc_id, r.piece): r.ids for r in packed.collect()}
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = rows[rows["doc_id"] == k].sort_values("piece")
        assert [x for piece in own["piece"] for x in pieces[k, piece]] == ids.tolist()
        assert own["length"].sum() == len(ids) and (own["length"][1:] == 64).all()
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    used = rows.groupby("sequence_id")["length"].sum()
    assert used.max() <= 64 and len(used) <= 1.05 * rows["length"].sum() / 64 + 1


@pytest.mark.parametrize("operator", [
    privacy.find_private, lambda d: packing.pack_texts(d, TOKENIZER),
    lambda d: mixing.mix_sources(d.withColumn("source", F.lit("a"))),
    lambda d: toxicity.score_texts(d, toxicity.learn_words(d.withColumn("toxic", F.lit(1))))])
def test_empty_table(spark, operator):
    assert operator(_docs(spark, [])).collect() == []


@pytest.mark.parametrize("lang", [None, "und"])
def test_documents_without_language_labels_stay(spark, lang):
    docs = _docs(spark, ["the dog", None, "12 !", "", "é"]).withColumn("lang", F.lit(lang).cast("string"))
    assert sorted(r.doc_id for r in stages.known_language(spark, docs, "").collect()) == [0, 4]


def test_pipeline(spark, data_dir):
    import corpus_pipeline

    placed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert placed.where("size(ids) = length").count() == placed.count()
    assert placed.count() > 0 and placed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048


def test_languages_are_counted_in_small_slices(monkeypatch):
    sizes, count = [], languages.trigrams
    monkeypatch.setattr(languages, "trigrams", lambda data, offsets: sizes.append(len(data)) or count(data, offsets))
    batch = pa.RecordBatch.from_pydict({"text": ["made up text " * 1000] * 300, "lang": ["en"] * 300})
    found = list(languages._count_trigrams(iter([batch])))
    assert sum(found[0].column("seen").to_pylist()) == sum(sizes) == 300 * 13_000
    assert max(sizes) <= 1_000_000
