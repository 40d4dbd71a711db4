"""Queries that run each operator with its production parameters on a full table from a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    expr,
    sha2,
    size,
)

from filingmart.llm.decontamination import find_benchmark_overlaps
from filingmart.llm.language import fit_language_model
from filingmart.llm.line_dedup import drop_duplicate_lines
from filingmart.llm.near_dedup import find_near_duplicate_groups
from filingmart.llm.personal_data import fit_tagger
from filingmart.llm.personal_patterns import PATTERN_KINDS
from filingmart.llm.quality import score_quality
from filingmart.llm.secret_scan import BASE_RULES, scan_secrets
from filingmart.llm.segmentation import load_pieces, sample_segmentations
from filingmart.llm.tables import read_corpus_table
from filingmart.llm.top_k import top_k_inner_products
from filingmart.llm.warc import read_archives, write_archives
from filingmart.runtime.scratch import new_output_path


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each page's payload size, digest and revisit target."""
    files = write_archives(
        read_corpus_table(spark, data_dir, "pages"), new_output_path(spark, "archives")
    )
    captures = read_archives(files, payloads=False).captures()
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents for secrets with a new ledger; return base-rule counts and a digest, plus all spans."""
    scan = scan_secrets(
        read_corpus_table(spark, data_dir, "documents"),
        new_output_path(spark, "ledger"),
        ["doc_id"],
    )
    kinds = [rule.kind for rule in BASE_RULES]
    findings = scan.findings.withColumn(
        "base", F.filter("spans", lambda span: span["kind"].isin(kinds))
    )
    return findings.select("doc_id", *_span_summary_columns(kinds), "blob")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and count the lines removed from each document."""
    return drop_duplicate_lines(
        read_corpus_table(spark, data_dir, "documents"), count_as="n_removed"
    )


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with inclusion scores and a round-trip check."""
    return sample_segmentations(
        read_corpus_table(spark, data_dir, "documents"), load_pieces()
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: matched word count, matched items and longest matches."""
    overlaps = find_benchmark_overlaps(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids = array_sort(
        array_distinct(array_compact(col("matches.item_id").cast("array<string>")))
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "matches",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 embeddings by inner product for each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return top_k_inner_products(embeddings.filter("vec_id % 100 = 0"), embeddings)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one third of the documents ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    prediction = fit_language_model(docs.filter(~held_out)).identify("text")
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "found.language AS lang_pred",
        "found.score",
        "found.rejected",
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in all documents; return counts and a digest of the pattern spans, plus all spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tagged = docs.select("doc_id", fit_tagger(docs).spans("text").alias("spans"))
    findings = tagged.withColumn(
        "base", F.filter("spans", lambda span: ~span["learned"])
    )
    return findings.select("doc_id", *_span_summary_columns(PATTERN_KINDS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with the labels of one fifth of the documents ``held_out`` from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(5) == 0
    predicted = col("accepted").cast("int").alias("predicted")
    scored = score_quality(docs, labels.filter(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "strength"
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _span_summary_columns(kinds: Sequence[str]) -> list[Column]:
    """Build per-kind counts and a digest of the ``base`` spans, and serialise all ``spans`` as kind:start:end."""

    def serialize_spans(column: str) -> Column:
        return expr(
            f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    counts = [
        expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in kinds
    ]
    return [
        *counts,
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    ]
