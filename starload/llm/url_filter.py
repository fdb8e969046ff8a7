"""Allowing or blocking web pages by their address alone.

Listed rules decide first. For all other pages the host name is split into words
("cheappills" into "cheap pills"): the split whose words are together the most
likely, by how often each occurs in the addresses and texts of all pages. A
naive Bayes model then scores the words of host and path. It learns from pages
that are unwanted by a listed word in their host, or by several in their text. So
it finds the words that such addresses use, and knows them again on other hosts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.scratch import saved

#: Words that mark a host as unwanted from the start.
UNWANTED = ("adult", "ads", "bets", "casino", "pills", "porn", "poker", "spam", "viagra", "warez", "xxx")
#: Longest host label that names allow, and longest word looked for in it.
LABEL, WORD = 63, 20
#: What is no text in a page: comments, scripts, styles, tags and character references.
#: What isn't closed goes on to the end, so that no part of a page is searched twice.
MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)|</?[a-z!?][^>]*+(?:>|\z)|&#?[a-z0-9]++;"
#: Different listed words in a page's text that make it unwanted.
IN_TEXT = 3
#: What a word adds to its count on either side, so that a word seen on one side only has a finite weight.
PRIOR = 0.01
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*+", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def first_rule(rules: Sequence[UrlRule], pick) -> Column:
    """``pick(rule)`` of the longest rule that fits ``host`` and ``path``, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        found = F.when(host & F.startswith("path", F.lit(rule.path)), F.lit(pick(rule))).otherwise(found)
    return found


def split_label(label: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The cheapest split of a label into words (Viterbi).

    ``costs`` has the negative logarithm of each word's share. A character
    outside any word costs ``unknown`` and joins its neighbours.
    """
    best: list[tuple[float, int, bool]] = [(0.0, 0, True)]
    for end in range(1, len(label) + 1):
        options = [(best[end - 1][0] + unknown, end - 1, False)]
        for start in range(max(0, end - WORD), end):
            cost = costs.get(label[start:end])
            if cost is not None:
                options.append((best[start][0] + cost, start, True))
        best.append(min(options))
    words: list[str] = []
    end, loose = len(label), False
    while end:
        _, start, known = best[end]
        if known or not loose:
            words.append(label[start:end])
        else:
            words[-1] = label[start:end] + words[-1]
        end, loose = start, not known
    return words[::-1]


def _word_counts(pages: DataFrame) -> DataFrame:
    """How many pages and distinct hyphenated addresses hold each word: ``word``, ``n``."""
    bodies = pages.select(F.regexp_replace("html", MARKUP, " ").alias("text"))
    names = pages.where(F.col("host").contains("-")).select(F.col("host").alias("text"))
    paths = pages.select(F.regexp_replace("path", "[0-9]++", "0").alias("text"))
    texts = bodies.union(names.union(paths).distinct())
    words = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]++"))).alias("word"))
    return words.where(F.length("word").between(1, WORD)).groupBy("word").agg(F.count("*").alias("n"))


def host_words(pages: DataFrame) -> DataFrame:
    """The words of every distinct host: ``host`` and ``words``, without the last label.

    Every part of a host label is looked up in the word counts by a join, so the
    vocabulary may have any size. Parts longer than host names allow stay whole.
    """
    counts = saved(_word_counts(pages), "url-words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1
    hosts = pages.select("host").where("host <> ''").distinct()
    labels = F.split(F.regexp_replace("host", r"(?:\.[^.]*+|:[0-9]*+)$", ""), r"[^\p{L}]++")
    parts = saved(hosts.select("host", F.posexplode(labels).alias("at", "part")).where("part <> ''"), "host-parts")

    pieces = F.expr(
        f"flatten(transform(sequence(1, length(part)), i -> transform(sequence(1, least({WORD}, length(part) - i + 1)),"
        " n -> substr(part, i, n))))"
    )
    wanted = parts.select("part").distinct()
    known = wanted.where(F.length("part") <= LABEL).select("part", F.explode(F.array_distinct(pieces)).alias("word"))
    costs = F.map_from_entries(F.collect_list(F.struct("word", -F.log(F.col("n") / total))))
    vocabulary = known.join(counts, "word").groupBy("part").agg(costs.alias("costs"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            words = [split_label(part, dict(costs or ()), math.log(total) + 3) if len(part) <= LABEL else [part] for part, costs in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["part", "words"])

    words = wanted.join(vocabulary, "part", "left").select("part", "costs").mapInArrow(split, "part string, words array<string>")
    ordered = F.array_sort(F.collect_list(F.struct("at", "words")))
    return parts.join(words, "part").groupBy("host").agg(F.flatten(F.transform(ordered, lambda x: x["words"])).alias("words"))


def _weights(words: DataFrame) -> DataFrame:
    """Log-odds of every word for being on an unwanted page: ``word``, ``weight``."""
    on = [F.count_if(F.col("unwanted") == side).alias(name) for side, name in ((False, "good"), (True, "bad"))]
    counts = saved(words.groupBy("word").agg(*on), "word-counts")
    good, bad, n = counts.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0)), F.count("*")).first()
    shares = (F.col("bad") + PRIOR) / (bad + PRIOR * n + PRIOR), (F.col("good") + PRIOR) / (good + PRIOR * n + PRIOR)
    return counts.select("word", (F.log(shares[0]) - F.log(shares[1])).alias("weight"))


def judged_pages(pages: DataFrame, rules: Sequence[UrlRule], unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """Allow or block every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``, whose words only help to
    split host names. Returns ``page_id``, ``host``, ``path``, ``rule`` (the
    longest listed rule that fits, or NULL), ``verdict`` (the rule's, else the
    model's), ``words`` (of the host) and ``score`` (log-odds of being unwanted).
    A NULL address or one without ``://`` has an empty host and path and is
    judged on no words. Repeated rows each get a row.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    listed = F.array(*map(F.lit, unwanted))
    # Pages without any listed word are the rule, and need no look at their words.
    text_words = F.split(F.lower(F.regexp_replace("html", MARKUP, " ")), r"[^\p{L}]++")
    some = F.col("html").rlike("(?i)" + "|".join(map(re.escape, unwanted))) if unwanted else F.lit(False)
    in_text = F.when(some, F.size(F.array_intersect(text_words, listed)) >= IN_TEXT)
    words = saved(host_words(parts), "host-words")
    path_words = F.filter(F.split(F.lower(F.regexp_replace("path", "[0-9]++", " 0 ")), r"[^\p{L}0]++"), lambda w: w != "")
    host_tokens = F.coalesce("words", F.array().cast("array<string>"))
    tokens = F.concat(F.transform(host_tokens, lambda w: F.concat(F.lit("h "), w)), path_words)
    judged = saved(
        parts.withColumn("in_text", F.coalesce(in_text, F.lit(False)))
        .drop("html")
        .join(words, "host", "left")
        .select(
            F.monotonically_increasing_id().alias("row"), "page_id", "host", "path", host_tokens.alias("words"), tokens.alias("tokens"),
            (F.col("in_text") | F.arrays_overlap(host_tokens, listed)).alias("unwanted"),
        ),
        "page-words",
    )
    each = judged.select("row", "unwanted", F.explode("tokens").alias("word"))
    bad, good = judged.agg(F.count_if("unwanted"), F.count_if(~F.col("unwanted"))).first()
    # Added in a fixed order, so that a page's score doesn't depend on how rows are dealt.
    total = F.aggregate(F.array_sort(F.collect_list("weight")), F.lit(0.0), lambda a, b: a + b)
    sums = each.join(_weights(each), "word").groupBy("row").agg(total.alias("sum"))
    score = F.lit(math.log((bad + 1) / (good + 1))) + F.coalesce("sum", F.lit(0.0))

    verdict = F.coalesce(first_rule(rules, lambda r: r.verdict), F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.join(sums, "row", "left").withColumn("score", score).select(
        "page_id", "host", "path", first_rule(rules, lambda r: r.name).alias("rule"), verdict.alias("verdict"), "words", "score"
    )
