"""Each operator applied to the standard corpus tables of a folder.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages``,
``embeddings`` and ``conversations``, each a Parquet file or folder. Every job
takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.chat_tree import chat_tree
from starload.llm.decontaminate import benchmark_matches
from starload.llm.near_dedup import near_duplicates
from starload.llm.packing import packed_sequences
from starload.llm.personal_data import KINDS, clean_text, with_personal_data
from starload.llm.prefix_tokens import prefix_token_counts
from starload.llm.quality import fit_quality, quality_scores
from starload.llm.repeated_spans import without_repeats
from starload.llm.secret_ledger import scan_new
from starload.llm.token_alignment import aligned_tokens
from starload.llm.url_filter import UrlRule, judged_pages
from starload.llm.vector_clusters import clustered_vectors
from starload.llm.vector_search import nearest_vectors
from starload.session import new_run_dir
from starload.sources.store import TableStore

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _place(span: Column) -> Column:
    return F.concat_ws(":", span["kind"], span["start"], span["end"])


def _span_columns(spans: Column, kinds: Sequence[str], base: Column) -> list[Column]:
    """Counts per kind, a digest of the ``base`` spans and a list of all ``spans``."""
    found = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(found) - F.size(F.array_remove(found, k))).cast("long").alias(f"n_{k}") for k in kinds]
    digest = F.sha2(F.array_join(F.transform(base, _place), ","), 256)
    return [*counts, digest.alias("base_sha256"), F.array_join(F.transform(spans, _place), ",").alias("spans")]


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations as one token stream and report what can be read back of each.

    ``turns_sha256`` is taken over role, newline, text and newline of every turn,
    ``loss_sha256`` over the text under the loss mask.
    """
    read = chat_tree(turns).read_back()
    ordered = read.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("depth", "role", "text", "trained", "formatted_chars"))).alias("turns")
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("turns.trained", "")
    return ordered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.aggregate("turns.formatted_chars", F.lit(0).cast("long"), lambda a, b: a + b).alias("formatted_chars"),
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judged_pages(table(spark, folder, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by a similarity of at least 0.8 over pairs of words."""
    return near_duplicates(table(spark, folder, "documents"), words=2, percent=80)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and its text without; the digest covers what has a form of its own."""
    found = with_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    by_form = F.filter("_found", lambda s: s["by_form"])
    return found.select("doc_id", *_span_columns(F.col("_found"), KINDS, by_form), clean_text().alias("text"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by a ledger that starts empty."""
    versions = table(spark, folder, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_new(versions, TableStore(spark, new_run_dir(spark, "secret-ledger")))
    kinds = ("assign", "access", "hex")
    base = F.filter("findings", lambda s: s["kind"].isin(*kinds))
    return found.select(F.col("path").alias("doc_id"), *_span_columns(F.col("findings"), kinds, base))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, small edits included."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum for the tokens of each piece."""
    packed = packed_sequences(table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no label is learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_quality(docs.where(~is_held_out()), labels.where(~is_held_out()))
    scored = quality_scores(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all passages of 400 bytes and more that occur more than once; ``text`` is what is left.

    A cut can fall within a character. Its remaining bytes are replaced in
    ``text``; the digest covers them as they are.
    """
    cut = without_repeats(table(spark, folder, "documents"), length=400)
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    counted = prefix_token_counts(table(spark, folder, "documents"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def align_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens overlap in every document; the digest covers all groups."""
    aligned = aligned_tokens(table(spark, folder, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the vectors after ten rounds, with a digest of each final centroid."""
    found = clustered_vectors(table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)
