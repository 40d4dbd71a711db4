"""SentencePiece encoding and decoding, with segmentations sampled without replacement.

Each text gets several distinct segmentations for subword regularisation, along with their inclusion probabilities.
For unbiased estimates of sums over segmentations, weight each sample by exp(``log_prob`` - ``log_inclusion``).
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from filingmart.llm.arrays import (
    BLOCK_BYTES,
    from_byte_buffer,
    iter_block_slices,
    expand_runs,
    limit_arrow_batch_size,
    make_list_array,
    counts_to_offsets,
    to_byte_buffer,
    iter_text_block_slices,
)
from filingmart.llm.lattice import Pieces, sample_text_segmentations

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"


def load_pieces(model_path: str | None = None) -> Pieces:
    """Load a SentencePiece model with byte fallback, by default from the ``TOKENIZER_DIR`` directory.

    Unigram scores are log-probabilities and are used as is. BPE scores only encode merge order, so BPE pieces are
    assigned probabilities from their ranks using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            "the model has no byte fallback, so it cannot encode every text"
        )
    ids = range(model.vocab_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    is_normal = np.array(
        [not any(check(piece) for check in special_checks) for piece in ids]
    )
    surfaces = [
        model.id_to_piece(piece).replace(_SPACE_MARKER, " ").encode()
        * int(is_normal[piece])
        for piece in ids
    ]
    if any(b" " in surface.lstrip(b" ") for surface in surfaces):
        raise ValueError("the model has pieces that span words")
    for byte, piece in enumerate(byte_ids):
        surfaces[piece] = bytes([byte])
    scores = np.array([model.get_score(piece) for piece in ids])
    if np.all(scores == np.round(scores)):
        scores = -np.log1p(np.cumsum(is_normal))
        scores -= np.logaddexp.reduce(scores[is_normal])
    return Pieces.of(
        surfaces, np.where(is_normal, scores, scores[is_normal].min()), byte_ids
    )


def sample_segmentations(
    docs: DataFrame, pieces: Pieces, k: int = 2, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample ``k`` distinct segmentations of each full text, with probabilities raised to the power ``alpha``.

    Returns ``doc_id``, ``draw`` (1-based sampling order), ``ids``, ``log_prob``, ``log_inclusion`` and ``round_trip``
    (whether decoding the ids in the same task reproduces the text exactly). Sampling is seeded by ``seed`` and
    ``doc_id``, so results are deterministic across duplicate rows, task retries and repartitioning.

    Texts are not normalised. A text with fewer than ``k`` segmentations gets all of them. Empty text yields one sample
    with empty ids and null text one with null ids; both count as successful round trips. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    limit_arrow_batch_size(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_text_block_slices(batch["text"]):
                yield _encode_block(batch[block_slice], pieces, k, alpha)

    # Prepend a space, as SentencePiece does, so the first word is segmented like any other.
    text = (
        when(col("text") != "", concat(lit(" "), "text"))
        .otherwise(col("text"))
        .cast("binary")
    )
    seeded = docs.select(
        "doc_id", xxhash64(lit(seed), "doc_id").alias("seed"), text.alias("text")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, draw int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
    return seeded.mapInArrow(encode, schema)


def decode_ids(ids: Column | str, pieces: Pieces) -> Column:
    """Decode an array of token ids to text, returning null for null input.

    Control, null and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        decoded = (
            _decode_block(id_lists[block], counts[block], pieces)
            for block in iter_block_slices(counts + 1, BLOCK_BYTES)
        )
        return pc.if_else(id_lists.is_valid(), pa.concat_arrays(list(decoded)), None)

    return make_valid_utf8(arrow_udf(decode, "binary")(ids).cast("string"))


def _encode_block(
    block: pa.RecordBatch, pieces: Pieces, k: int, alpha: float
) -> pa.RecordBatch:
    texts = block["text"].fill_null(b"")
    samples_by_row = sample_text_segmentations(
        texts, block["seed"].to_numpy().view(np.uint64), pieces, k, alpha
    )
    row_ids, draw_indices = expand_runs(list(map(len, samples_by_row)))
    ids, log_probs, log_inclusions = zip(
        *(sample for samples in samples_by_row for sample in samples)
    )
    counts = np.array(list(map(len, ids)))
    id_lists = make_list_array(counts_to_offsets(counts), np.concatenate(ids))
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(row_ids),
            "draw": pa.array(draw_indices + 1, pa.int32()),
            "ids": pa.ListArray.from_arrays(
                id_lists.offsets,
                id_lists.values,
                mask=block["text"].is_null().take(row_ids),
            ),
            "log_prob": pa.array(log_probs, pa.float64()),
            "log_inclusion": pa.array(log_inclusions, pa.float64()),
            "round_trip": pc.equal(
                _concat_piece_bytes(id_lists, counts, pieces),
                texts.take(row_ids).cast(pa.large_binary()),
            ),
        }
    )


def _decode_block(id_lists: pa.Array, counts: np.ndarray, pieces: Pieces) -> pa.Array:
    return pa.array(
        [
            text.removeprefix(b" ")
            for text in _concat_piece_bytes(id_lists, counts, pieces).to_pylist()
        ],
        pa.binary(),
    )


def _concat_piece_bytes(
    id_lists: pa.Array, counts: np.ndarray, pieces: Pieces
) -> pa.Array:
    """Concatenate the bytes of each row's pieces, keeping the leading space."""
    surfaces = pa.concat_arrays([pieces.surfaces, pa.array([b""])])
    empty_id = len(pieces.surfaces)
    ids = id_lists.flatten().fill_null(empty_id).to_numpy()
    data, offsets = to_byte_buffer(
        surfaces.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
    )
    return from_byte_buffer(data, offsets[counts_to_offsets(counts)])
