"""Scanning versioned texts for secrets, each content once per version of the rules.

Contents are addressed by their SHA-256. A ledger keeps which contents a version
of the rules has scanned, and what it found. A run scans only what the ledger
lacks, then joins the findings back to every path that holds the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.sources.store import TableStore

#: Each rule: its kind, its pattern, the group whose length counts and the least length.
RULES = (
    ("assign", r"""(?:[pP][aA][sS][sS](?:[wW][oO][rR][dD]|[wW][dD])|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
)
SCANNED = T.StructType([T.StructField("blob", T.StringType()), T.StructField("rules", T.StringType())])
FINDINGS = T.StructType(
    [T.StructField("blob", T.StringType()), T.StructField("rules", T.StringType()), T.StructField("kind", T.StringType())]
    + [T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
)


def rules_version(rules=RULES) -> str:
    """A name that changes whenever a rule does."""
    return hashlib.sha256(repr(tuple(rules)).encode()).hexdigest()[:16]


def _scanner(rules):
    schema = pa.schema([("blob", pa.string()), ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(kind, re.compile(pattern), group, least) for kind, pattern, group, least in rules]
        for batch in batches:
            rows = [
                (blob, kind, match.start(), match.end())
                for blob, text in zip(batch.column(0).to_pylist(), (t.as_py() for t in batch.column(1)), strict=True)
                for kind, pattern, group, least in compiled
                for match in pattern.finditer(text)
                if match.end(group) - match.start(group) >= least
            ]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return scan


def scan_new(versions: DataFrame, ledger: TableStore, rules=RULES) -> DataFrame:
    """Scan the contents that the ledger lacks for these rules, and return all findings by path.

    ``versions`` needs ``path`` and ``text``; other columns are ignored. A path
    may have many versions; a NULL text is an empty one, a NULL path a path
    like any other. Returns a row for every
    distinct ``path`` and content, ``blob``, with ``findings``: an array of
    ``(start, kind, end)``, in characters, ordered by start, then kind. It is
    empty where nothing was found.

    Findings are saved before the contents count as scanned: a run that stops in
    between repeats them, and readers drop the repetition.
    """
    version = rules_version(rules)
    held = versions.select("path", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    held = held.withColumn("blob", F.sha2("text", 256))
    paths = held.select("path", "blob").distinct()

    seen = ledger.read("scanned", SCANNED).where(F.col("rules") == version).select("blob")
    # One holder of each new content gives its text; its path is NULL if no holder has one.
    new = paths.groupBy("blob").agg(F.min("path").alias("path")).join(seen, "blob", "left_anti")
    texts = held.join(new, (held["blob"] == new["blob"]) & held["path"].eqNullSafe(new["path"]), "left_semi").select("blob", "text")
    found = texts.mapInArrow(_scanner(rules), "blob string, kind string, start long, end long")
    columns = ["blob", F.lit(version).alias("rules"), "kind", "start", "end"]
    ledger.append("findings", found.select(*columns))
    ledger.append("scanned", new.select("blob", F.lit(version).alias("rules")))

    known = ledger.read("findings", FINDINGS).where(F.col("rules") == version).drop("rules").distinct()
    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule[0], i)])
    entry = F.struct("start", order[F.col("kind")].alias("rank"), "end", "kind")
    by_blob = known.groupBy("blob").agg(F.array_sort(F.collect_list(entry)).alias("found"))
    spans = F.transform("found", lambda f: F.struct(f["start"], f["kind"], f["end"]))
    return (
        paths.join(by_blob, "blob", "left")
        .select("path", "blob", F.coalesce(spans, F.array().cast("array<struct<start:long,kind:string,end:long>>")).alias("findings"))
    )
