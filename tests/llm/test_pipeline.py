from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from filingmart.llm.segmentation import decode_ids, load_pieces
from filingmart.runtime.files import HadoopFolder
from filingmart.runtime.scratch import materialize, get_scratch_root
from tests.llm.support import collect_by_doc_id, make_documents_df, generate_text

CLEAN_TEXTS = [generate_text(seed, 100) for seed in range(12)]
JUNK_TEXTS = [f"BUY{seed}!! " * 50 for seed in range(4)]
BENCHMARK_ITEM = generate_text("item", 20)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"doc_id": range(15), "quality": [1] * 12 + [0] * 3}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, data_dir):
    injected_texts = [
        CLEAN_TEXTS[0],
        f"{CLEAN_TEXTS[1]}\n{generate_text(50, 100)}",
        f"{CLEAN_TEXTS[2]} two more",
        f"{generate_text(51, 80)} {BENCHMARK_ITEM}",
    ]
    docs = make_documents_df(
        spark,
        [*CLEAN_TEXTS, *JUNK_TEXTS, *injected_texts, None, "", CLEAN_TEXTS[3]],
        [*range(22), 3],
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    remaining_ids = set(range(20))
    removed_by_stage = {}
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        docs = filtered_df
        texts = collect_by_doc_id(filtered_df, "text")
        removed_by_stage[name], remaining_ids = remaining_ids - set(
            texts
        ), remaining_ids & set(texts)
    assert removed_by_stage == {
        "quality": {12, 13, 14, 15},
        "line_dedup": {16},
        "near_dedup": {18},
        "decontamination": {19},
    }
    decoded_df = tokenize(spark, docs, data_dir).withColumn(
        "text", decode_ids("ids", load_pieces())
    )
    assert collect_by_doc_id(decoded_df, "text") == {
        **dict(enumerate(CLEAN_TEXTS)),
        17: generate_text(50, 100),
    }


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_results(
    spark, data_dir
):
    pq.write_table(
        make_documents_df(spark, []).toArrow(), Path(data_dir) / "documents.parquet"
    )
    scratch_dir = HadoopFolder(spark, get_scratch_root(spark))
    names_before = set(scratch_dir.names())
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
    assert len(set(scratch_dir.names()) - names_before) == 1
