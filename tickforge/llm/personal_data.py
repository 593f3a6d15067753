"""Personal data: fixed patterns first, then identifiers learned from their contexts.

E-mail addresses, IP addresses, card and phone numbers that follow their formats are the
seeds. The words in front of them are candidate patterns. Patterns and the values behind
them form a graph that is scored in a few passes: a pattern is as good as the share of
known values behind it, and a value behind a good pattern becomes known. Values behind the
final good patterns are reported too, as the kind that the pattern announces. Everything
runs as DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.sources.store import materialize

KINDS = ("email", "ip", "card", "phone")
#: Java forms of the formats. Look-behinds and possessive repeats keep the search linear and change no match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NUMBER = r"[(+]*+[0-9]++(?:[().+/-]++[0-9]++)*+(?![^\s]*[\p{L}0-9@_])"
#: Runs of digit groups, words with a digit and words like addresses may be identifiers.
MENTION = rf"(?<![^\s])(?:{_NUMBER}(?:\)?+\x20{_NUMBER})*+|[^\s0-9]*+[0-9][^\s]*+|[^\s@]++@[^\s@][^\s]*+)"
#: A pattern needs so many different known values, and this share of all values behind it.
VALUES = 5
SHARE = 0.8
PASSES = 3
#: Letters in front of a mention that its pattern is taken from.
LEFT = 40

_SPAN = "struct<start:int,kind:int,end:int,value:string,left:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    digit = lambda i: F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when(digit(i) > 9, digit(i) - 9).otherwise(digit(i)))
    return F.length(digits).between(12, 19) & (F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0)


def _octets(value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: F.regexp_replace(x, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda x: (F.length(x) <= 3) & (F.substring(x, 1, 3).cast("int") <= 255))


_VALID = {
    "email": lambda x: F.lit(True),
    "ip": _octets,
    "card": _luhn,
    "phone": lambda x: F.length(_digits(x)).between(9, 15),
}


def _matches(text: Column, pattern: str, kind: int, may: Column) -> Column:
    """All matches with their code-point positions and the text right before them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["before"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"),
                        F.substring(pair["before"], -LEFT, LEFT).alias("left"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda value, before: F.struct(value.alias("value"), before.alias("before")))
    spans = F.aggregate(pairs, start, add, lambda state: state["spans"])
    return F.when(may, spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def base_spans(text: Column) -> Column:
    """Valid matches of the four formats in a text that is not null, by start and kind."""
    may = {"email": F.contains(text, F.lit("@")), "ip": text.rlike("[0-9]\\."), "card": text.rlike("[0-9]"), "phone": F.contains(text, F.lit("+"))}

    def valid(number: int, kind: str) -> Column:
        return F.filter(_matches(text, PATTERNS[kind], number, may[kind]), lambda x: _VALID[kind](x["value"]))

    return F.array_sort(F.concat(*[valid(number, kind) for number, kind in enumerate(KINDS)]))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def _found(docs: DataFrame) -> DataFrame:
    """doc_id, a key of the row's content, its base spans and its mentions."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).select("doc_id", F.xxhash64("doc_id", "text").alias("key"), base_spans(F.col("text")).alias("base"),
                                                           _matches(F.col("text"), MENTION, -1, F.col("text").rlike("[0-9@]")).alias("mentions"))
    return materialize(rows)


def discover(found: DataFrame) -> DataFrame:
    """(key, more): spans behind patterns that the known values have taught.

    Whole base spans are the known values; mentions that overlap none are the others. The
    pattern of a value is the word before it, in lower case, with what stands between.
    """
    others = F.filter("mentions", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"])))
    mentions = found.select("key", F.explode(F.concat("base", others)).alias("m")).select(
        "key", F.col("m.start").alias("start"), F.col("m.end").alias("end"), F.col("m.value").alias("value"),
        F.lower(F.regexp_extract("m.left", r"(?:^|\s)(\S+\s*)$", 1)).alias("pattern"), F.when(F.col("m.kind") >= 0, F.col("m.kind")).alias("seed"))
    mentions = materialize(mentions.where("pattern <> ''"))
    # One row for each edge of the graph, however often it occurs.
    edges = materialize(mentions.groupBy("pattern", "value").agg(F.min("seed").alias("seed")))
    known = edges.where("seed is not null").groupBy("value").agg(F.min("seed").alias("kind"))
    totals = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    good = None
    for _ in range(PASSES):
        hits = edges.join(known, "value").groupBy("pattern", "kind").agg(F.count("*").alias("hits")).where(F.col("hits") >= VALUES)
        good = materialize(hits.join(totals, "pattern").where(F.col("hits") >= SHARE * F.col("values")).select("pattern", "kind"))
        learned = edges.where("seed is null").join(good, "pattern").select("value", "kind")
        known = materialize(known.union(learned).groupBy("value").agg(F.min("kind").alias("kind")))
    new = mentions.where("seed is null").join(good, "pattern").select(
        "key", F.struct("start", "kind", "end", "value", F.lit("").alias("left")).alias("span")).distinct()
    return new.groupBy("key").agg(F.collect_list("span").alias("more"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (doc_id, text).

    Counts (``n_email``, ``n_ip``, ``n_card``, ``n_phone``) and ``base_sha256`` cover the
    fixed formats; ``spans`` lists all spans as kind:start:end in code points, the end
    exclusive, learned ones included. A null text counts as empty; equal rows get equal
    results.
    """
    found = _found(docs)
    both = found.join(discover(found), "key", "left")

    def count(number: int) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == number)).cast("long").alias(f"n_{KINDS[number]}")

    return both.select("doc_id", *map(count, range(len(KINDS))), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                       _joined(F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(f"array<{_SPAN}>"))))).alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span, or each run of overlapping spans, replaced by <KIND>."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, x: Column) -> Column:
        out = F.when(x["start"] >= state["at"], F.concat(state["out"], F.substring(text, state["at"] + 1, x["start"] - state["at"]), F.element_at(names, x["kind"] + 1)))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), out.otherwise(state["out"]).alias("out"))

    return F.aggregate(spans, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with personal data replaced by its kind; ``n_chars`` follows the text."""
    more = discover(_found(docs)).select(F.col("key").alias("_key"), F.col("more").alias("_more"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    both = docs.join(more, F.xxhash64(docs["doc_id"], text) == F.col("_key"), "left").withColumn(
        "_spans", F.array_sort(F.concat(base_spans(text), F.coalesce("_more", F.array().cast(f"array<{_SPAN}>")))))
    masked = both.withColumn("text", F.when(F.size("_spans") > 0, _masked(text, F.col("_spans"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return masked.select(*[F.col(f"`{c}`") for c in docs.columns])


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
