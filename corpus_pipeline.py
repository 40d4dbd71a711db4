"""A five-stage pipeline that turns raw documents into training tokens.

Each stage is a function of ``(spark, docs, data_dir)``. All but the last preserve the columns of ``docs``, and empty
input gives empty output. See each operator for its handling of null and empty texts, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from filingmart.llm.decontamination import drop_contaminated
from filingmart.llm.line_dedup import drop_duplicate_lines
from filingmart.llm.near_dedup import drop_near_duplicates
from filingmart.llm.quality import drop_low_quality
from filingmart.llm.segmentation import load_pieces, sample_segmentations
from filingmart.llm.tables import read_corpus_table
from filingmart.runtime.scratch import IterationCheckpointer, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranking model trained on the ``labels`` table. Null text is scored as empty."""
    return drop_low_quality(docs, read_corpus_table(spark, data_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line, then null and blank texts. Recompute ``n_chars`` if present."""
    deduped_df = drop_duplicate_lines(docs).filter(col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are never duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, one per row. Null text yields null ids."""
    return sample_segmentations(docs, load_pieces())


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, checkpointing each stage's output as Parquet.

    A checkpoint is deleted once the next one is complete, so at most two copies of the corpus are staged at a time.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with checkpointer.next():
            docs = materialize(stage(spark, docs, data_dir))
    return docs
