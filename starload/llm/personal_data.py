"""Finding personal data by patterns, and by the words around it.

Four kinds have a form of their own: e-mail addresses, IP addresses, card and
phone numbers. They also serve as seeds for the rest. The words next to them
form patterns ("call", "card no."), and a pattern scores higher the more of what
stands beside it is known personal data of one kind. Whatever holds digits and
stands between such patterns, blanks included, is taken as that kind too, and in
turn raises the patterns that it stands in.

Everything is built from DataFrame functions. Texts are read once; what follows
works on the matches alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.scratch import saved

KINDS = ("email", "ip", "card", "phone")
#: Possessive forms of the patterns: they match the same text without trying shorter runs.
#: The first element cheaply rejects texts that can't hold a match.
PATTERNS = {
    "email": ("@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){12}", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
    # Runs of words that each hold a digit, which may be identifiers of any form.
    "other": (r"[0-9]", r"(?<!\S)[^\s0-9]*+[0-9]\S*+(?:\x20[^\s0-9]*+[0-9]\S*+)*+"),
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Fewest digits of an identifier without a form of its own.
DIGITS = 4
#: Rounds of scoring patterns and instances.
ROUNDS = 3
#: Least score of an identifier found by its context, and least number of known values behind a pattern.
TRUST, SUPPORT = 0.9, 5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check that card numbers pass."""

    def term(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 1, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda sum_, i: sum_ + term(i))
    return total % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match of a kind's pattern is one; long runs of digits are cut off before the sum."""
    digits = _digits(value)
    count = F.length(digits)
    return (
        F.when(kind == "ip", value.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$"))
        .when(kind == "card", F.when(count.between(13, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", count.between(9, 15))
        .when(kind == "other", count >= DIGITS)
        .otherwise(True)
    )


def _matches(kind: str, text: Column) -> Column:
    """A text's matches of a kind, each with the length of what precedes it and that text's first and last word."""
    hint, pattern = PATTERNS[kind]
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.transform(
        F.arrays_zip(between.alias("gap"), found.alias("value")),
        lambda p, n: F.struct(
            F.lit(kind).alias("kind"),
            n.alias("n"),
            F.length(p["gap"]).cast("long").alias("gap"),
            F.lower(F.regexp_extract(p["gap"], r"^\s++(\S++)", 1)).alias("first"),
            F.lower(F.regexp_extract(p["gap"], r"(?<!\S)(\S++)\s++$", 1)).alias("last"),
            p["value"].alias("value"),
        ),
    )
    return F.when(text.rlike(hint), parts).otherwise(F.array())


def _marks(rows: DataFrame) -> DataFrame:
    """All matches of all kinds with their positions and the words before and after them."""
    each = [_matches(kind, F.col("text")) for kind in PATTERNS]
    # The number must be given before the matches become rows, or each match would get its own.
    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    found = numbered.select("row", "doc_id", "body", F.explode(F.concat(*each)).alias("part"))
    in_text = Window.partitionBy("row", "part.kind").orderBy("part.n")
    size = F.coalesce(F.length("part.value"), F.lit(0)).cast("long")
    return (
        found.select(
            "doc_id",
            "body",
            "part.kind",
            "part.value",
            (F.sum(F.col("part.gap") + size).over(in_text) - size).alias("start"),
            F.col("part.last").alias("before"),
            F.lead("part.first").over(in_text).alias("after"),
        )
        .where("value IS NOT NULL")
        # Punctuation after an identifier of no known form isn't part of it.
        .withColumn("value", F.when(F.col("kind") == "other", F.regexp_replace("value", r"[.,;:!?)\]}'\"]++$", "")).otherwise(F.col("value")))
        .withColumn("end", F.col("start") + F.length("value"))
        .where(_valid(F.col("kind"), F.col("value")))
    )


def _by_context(marks: DataFrame) -> DataFrame:
    """Identifiers of other forms that trusted patterns surround: ``doc_id``, ``body``, ``kind``, ``start``, ``end``."""
    seeds, others = marks.where("kind <> 'other'"), marks.where("kind = 'other'")
    # A word that holds or touches a known value is no new one.
    known = seeds.select("doc_id", "body", F.col("start").alias("from"), F.col("end").alias("to"))
    same = others["doc_id"].eqNullSafe(known["doc_id"]) & (others["body"] == known["body"])
    others = others.join(known, same & (F.col("start") < F.col("to")) & (F.col("from") < F.col("end")), "left_anti")

    sides = F.explode(F.array(F.concat(F.lit("< "), "before"), F.concat(F.lit("> "), "after"))).alias("pattern")
    edges = saved(
        seeds.union(others).select("kind", "value", sides).where("length(pattern) > 2").distinct(), "context-graph"
    )
    size = edges.groupBy("pattern").agg(F.countDistinct("value").alias("size"))
    certain = saved(edges.where("kind <> 'other'").select("value", "kind").distinct(), "context-seeds")
    scores = certain.withColumn("score", F.lit(1.0))
    for _ in range(ROUNDS):
        patterns = (
            edges.select("pattern", "value").distinct().join(scores, "value")
            .groupBy("pattern", "kind").agg(F.sum("score").alias("mass"))
            .join(size, "pattern")
            .where(F.col("mass") >= SUPPORT)
            .select("pattern", "kind", (F.col("mass") / (F.col("size") + 1)).alias("trust"))
        )
        # Many patterns make a score round to 1. Its logarithm, the doubt, still tells the surer kind.
        found = saved(
            edges.where("kind = 'other'").select("pattern", "value").join(patterns, "pattern")
            .groupBy("value", "kind").agg(F.sum(F.log1p(-F.col("trust"))).alias("doubt"))
            .withColumn("score", 1 - F.exp("doubt")),
            "context-scores",
        )
        # A known value may also stand among the others; it counts once.
        scores = certain.withColumn("score", F.lit(1.0)).union(found.join(certain, ["value", "kind"], "left_anti").drop("doubt"))
    best = found.where(F.col("score") >= TRUST).groupBy("value").agg(F.min_by("kind", F.struct("doubt", "kind")).alias("found_kind"))
    return others.join(best, "value").select("doc_id", "body", F.col("found_kind").alias("kind"), "start", "end")


def personal_data(docs: DataFrame) -> DataFrame:
    """Every piece of personal data in the texts of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    distinct rows of ``doc_id``, ``body`` (a hash of the text, which tells apart
    rows with the same id), ``kind``, ``start`` and ``end`` in characters, and
    ``by_form``: true if the kind's own pattern matched, false if only the
    context told. NULL and empty texts hold nothing.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("body"), "text")
    marks = saved(_marks(rows), "personal-data")
    place = ["doc_id", "body", "kind", "start", "end"]
    by_form = marks.where("kind <> 'other'").select(*place, F.lit(True).alias("by_form"))
    return by_form.union(_by_context(marks).withColumn("by_form", F.lit(False))).distinct()


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``: each row's personal data as an array ordered by kind, then start."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    entry = F.struct(rank.alias("rank"), "start", "end", "kind", "by_form")
    found = personal_data(docs).groupBy("doc_id", "body").agg(F.array_sort(F.collect_list(entry)).alias("found"))
    found = found.select(F.col("doc_id").alias("_doc"), F.col("body").alias("_body"), "found")
    same = docs["doc_id"].eqNullSafe(found["_doc"]) & (F.xxhash64(docs["text"]) == found["_body"])
    none = F.array().cast(found.schema["found"].dataType)
    return docs.join(found, same, "left").select(docs["*"], F.coalesce(found["found"], none).alias("_found"))


def clean_text() -> Column:
    """``text`` with every piece in ``_found`` replaced by its kind, as in ``[EMAIL]``.

    Pieces that overlap are replaced together, under the name of the first.
    """
    pieces = F.array_sort(F.transform("_found", lambda f: F.struct(f["start"], -f["end"], f["end"], f["kind"])))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, piece: Column) -> Column:
        """Take the text up to the piece and name it, unless an earlier piece covers its start."""
        kept = F.substr("text", (done["at"] + 1).cast("int"), (piece["start"] - done["at"]).cast("int"))
        named = F.concat(done["parts"], F.array(kept, F.concat(F.lit("["), F.upper(piece["kind"]), F.lit("]"))))
        at = F.greatest(done["at"], piece["end"])
        return F.struct(at.alias("at"), F.when(piece["start"] >= done["at"], named).otherwise(done["parts"]).alias("parts"))

    # Parts are put together once, so that many pieces don't copy a long text again and again.
    whole = F.aggregate(
        pieces, start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substr("text", (done["at"] + 1).cast("int")))
    )
    return F.when(F.size("_found") > 0, whole).otherwise(F.col("text"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every piece of personal data in ``text`` replaced by its kind; see :func:`clean_text`.

    All rows and other columns stay as they are.
    """
    return with_personal_data(docs).withColumn("text", clean_text()).drop("_found")
