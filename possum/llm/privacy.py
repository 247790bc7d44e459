"""Personal data in texts, and the words around it that give it away.

Addresses, numbers and phones are found by patterns. The words next to them are then judged by
what they disclose, over the whole corpus: a word that stands next to one address or number in
several different texts, and seldom anywhere else, reveals it although it matches no pattern.
It is marked when its pointwise mutual information with the entity reaches ``DISCLOSURE`` of the
entity's own information content. Marked spans can be removed or generalised to their kind.

Everything is DataFrame functions. Spans are in code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.tables import keeping_columns, stored

#: Share of an entity's information content that a word may disclose.
DISCLOSURE = 0.8
#: Different texts in which word and entity must stand together.
TEXTS = 3
CONTEXT_CHARS = 40

# A match may start inside a run of its own characters only where the last match ended (\\G);
# possessive quantifiers (++) take no way back, as none could help. Both keep time linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to match at all.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
KINDS = [*PATTERNS, "term"]


def match_spans(text: Column, pattern: str | Column) -> Column:
    """Start, end and text of every match: the pieces between matches give the places."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    empty = F.expr("struct(0 as at, cast(array() as array<struct<start:int,end:int,value:string>>) as spans)")

    def add(sums: Column, pair: Column) -> Column:
        start = sums["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(sums["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return F.aggregate(pairs, empty, add, lambda sums: sums["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts double."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}\z")
    count = F.char_length(_digits(value))
    if kind == "card":
        return F.when(count.between(14, 19), _luhn(_digits(value))).otherwise(False)
    return count.between(10, 15) if kind == "phone" else F.lit(True)


def _checked(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def of_kind(kind: str) -> Callable[[Column], Column]:
    """Condition that a span is of this kind."""
    return lambda span: span["kind"] == kind


def pattern_spans(text: Column) -> Column:
    """All valid matches of all patterns in order: start, rank of the kind, end, kind, value."""
    every = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        possible = text.contains(_NEEDS[kind]) if kind in _NEEDS else text.rlike("[0-9]")
        spans = F.filter(match_spans(text, pattern), _checked(kind))
        every.append(F.when(possible, _ranked(spans, rank)).otherwise(F.array().cast(_SPANS)))
    return F.array_sort(F.concat(*every))


_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _ranked(spans: Column, rank: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
        F.lit(KINDS[rank]).alias("kind"), s["value"].alias("value"))).cast(_SPANS)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}+"), F.lit(0))


def disclosing_words(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Words, as ``term``, that reveal an entity of ``found`` (``key``, ``contexts``) within ``texts``.

    Words, entities and both together are all counted in documents, copies included, so copying
    a text leaves their relation as it is. Only different texts count towards ``TEXTS``.
    """
    near = (found.where(F.size("contexts") > 0).groupBy("key").agg(F.count("*").alias("copies"), F.first("contexts").alias("contexts"))
            .select("key", "copies", F.explode("contexts").alias("c")).select("key", "copies", "c.entity", "c.context"))
    entities = _documents(near, "entity").withColumnRenamed("documents", "holding")
    pairs = near.join(entities, "entity").withColumn("term", F.explode(F.array_distinct(_words(F.col("context")))))
    pairs = stored(_documents(pairs, "entity", "holding", "term").withColumnRenamed("documents", "together"), "entity-words")
    if pairs.isEmpty():
        return pairs.select("term")
    seen = texts.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("seen"))
    total = F.lit(float(found.count()))
    content = F.log2(total / F.col("holding"))
    shared = F.log2(F.col("together") * total / (F.col("holding") * F.greatest("seen", "together")))
    return stored(pairs.join(seen, "term").where((shared > 0) & (shared >= DISCLOSURE * content)).select("term").distinct(), "disclosing-words")


def _documents(near: DataFrame, *group: str) -> DataFrame:
    """Number of ``documents`` of each group that stands in at least ``TEXTS`` different texts."""
    return (near.groupBy(*group, "key").agg(F.first("copies").alias("copies"))
            .groupBy(*group).agg(F.sum("copies").alias("documents"), F.count("*").alias("texts"))
            .where(F.col("texts") >= TEXTS).drop("texts"))


def find_private(docs: DataFrame) -> DataFrame:
    """Spans of personal data of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``, an array in order of start with ``kind`` (``email``, ``ip``,
    ``card``, ``phone`` or ``term``), ``start``, ``end`` and ``value``. Null and empty texts have
    none. Kinds may overlap; matches of one kind don't. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    context = F.transform("spans", lambda s: F.struct(
        F.lower(s["value"]).alias("entity"),
        F.concat_ws(" ", F.substring("text", F.greatest(s["start"] - CONTEXT_CHARS + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT_CHARS))),
                    F.substring("text", s["end"] + 1, F.lit(CONTEXT_CHARS))).alias("context")))
    found = stored(texts.withColumn("spans", pattern_spans(F.col("text"))).select("doc_id", "key", "spans", context.alias("contexts")), "private-spans")
    terms = disclosing_words(found, texts)
    if terms.isEmpty():
        return found.select("doc_id", "spans")
    holding = (texts.select("key", F.explode(F.array_distinct(_words(F.col("text")))).alias("term")).join(terms, "term")
               .groupBy("key").agg(F.array_join(F.collect_set("term"), "|").alias("terms")))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("terms"), F.lit(r")(?!\p{L})"))
    more = (texts.select("key", "text").join(holding, "key").dropDuplicates(["key"])
            .select("key", _ranked(match_spans(F.col("text"), pattern), len(PATTERNS)).alias("more")))
    return found.join(more, "key", "left").select(
        "doc_id", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "more"))).alias("spans"))


def without_private(docs: DataFrame, generalise: bool = True) -> DataFrame:
    """The rows of ``docs`` with all their columns, personal data in ``text`` replaced by its kind.

    A span becomes ``[email]``, ``[ip]`` and so on, or nothing if ``generalise`` is false. Spans
    that overlap become one, named after the first.
    """
    def replace(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_key", F.xxhash64(F.coalesce("text", F.lit(""))))
        found = (find_private(keyed.select(F.col("_key").alias("doc_id"), "text")).where(F.size("spans") > 0)
                 .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("_key"), F.col("spans").alias("_spans")))
        text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(_replaced(F.col("text"), F.col("_spans"), generalise))
        return keyed.join(found, "_key", "left").withColumn("text", text).select(rows.columns)

    return keeping_columns(docs, replace)


def _replaced(text: Column, spans: Column, generalise: bool) -> Column:
    """``text`` with each of its ``spans``, in order of start, replaced."""
    def add(done: Column, span: Column) -> Column:
        name = F.concat(F.lit("["), span["kind"], F.lit("]")) if generalise else F.lit("")
        piece = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), name)
        pieces = F.when(span["start"] >= done["at"], F.concat(done["pieces"], F.array(piece))).otherwise(done["pieces"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), pieces.alias("pieces"))

    empty = F.expr("struct(0 as at, cast(array() as array<string>) as pieces)")
    return F.aggregate(spans, empty, add, lambda done: F.concat(
        F.array_join(done["pieces"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
