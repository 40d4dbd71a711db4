"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

from filingmart.llm.tables import read_corpus_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "edition",
    "removed",
    "lines",
    "node",
    "size",
    "score",
    "strength",
    "found",
    "spans",
    "key",
    "blob",
)


def generate_text(seed, num_words=60):
    """Generate sentences of random pseudo-words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    syllables = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "es"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_documents_df(spark, texts, ids=None, **columns):
    """Build a three-partition DataFrame that includes all ``CONFLICTING_COLUMNS``. IDs start at 0 by default."""
    ids = range(len(texts)) if ids is None else ids
    data = {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, ["extra"] * len(texts)) | columns
    data |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(data)).repartition(3)


def load_sample_documents(spark, data_dir):
    return read_corpus_table(spark, data_dir, "documents").toPandas()


def collect_by_doc_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
