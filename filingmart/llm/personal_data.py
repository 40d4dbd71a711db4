"""PII detection in full documents, combining regex patterns with a skip-chain conditional random field (CRF).

The CRF labels every token that contains an uppercase letter, a digit or an ``@``, plus all other mentions of it. The
remaining tokens are fixed as ordinary and only provide context, unless one is annotated, in which case the CRF labels
all tokens. Mentions are tokens that are equal ignoring case and punctuation. Skip edges link them across the document,
so a name introduced once, or part of a phone number given in full once, is also detected wherever else it occurs.
Checksum failure is a token feature, so the CRF learns to ignore order numbers and similar false positives.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from filingmart.llm.arrays import (
    Words,
    make_byte_mask,
    to_line_buffer,
    lower_ascii,
    mix,
    apply_in_blocks,
    run_start_mask,
)
from filingmart.llm.bounded import sample_rows
from filingmart.llm.personal_patterns import (
    NAME_PREFIX_PATTERN,
    PATTERN_KINDS,
    PatternMatches,
    Span,
    find_prefixed_names,
    match_patterns,
)
from filingmart.llm.skip_chain import TokenGraph, SkipChainCRF, fit_crf
from filingmart.runtime.scratch import materialize

PII_KINDS = (*PATTERN_KINDS, "name")

_LABELS = ("ordinary", *PII_KINDS)
_NUM_FEATURES = 1 << 16
# One- and two-digit numbers repeat by chance, so they are not grouped as mentions of the same entity.
_SMALL_NUMBER_PATTERN = r"^\+?[0-9]([@._%+-]?[0-9])?$"
_ALPHANUMERIC_MASK = make_byte_mask(lambda byte: byte.isalnum() or not byte.isascii())
_JOINER_MASK = make_byte_mask(lambda byte: byte in b"@._%+-")
_CANDIDATE_BYTE_MASK = make_byte_mask(
    lambda byte: byte.isupper() or byte.isdigit() or byte == b"@" or not byte.isascii()
)
_NON_NEWLINE_MASK = make_byte_mask(lambda byte: byte != b"\n")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)


class _TokenPositions(NamedTuple):
    """Each token's ``row`` index and its ``start`` and ``end`` offsets in code points."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def overlapping(self, row: int, span: Span) -> slice:
        """Return the slice of tokens in ``row`` that overlap ``span``."""
        first, last = self.row.searchsorted([row, row + 1])
        return slice(
            first + self.end[first:last].searchsorted(span.start, "right"),
            first + self.start[first:last].searchsorted(span.end),
        )


class _TokenizedBlock(NamedTuple):
    """The graph, positions and mention group ids of a block's candidate tokens, plus each row's pattern matches."""

    graph: TokenGraph
    places: _TokenPositions
    mention: np.ndarray
    matches: list[PatternMatches]


@dataclass(frozen=True)
class PersonalDataTagger:
    """A trained CRF (``field``), the minimum probability to accept a label, and whether to label ``every_token``."""

    field: SkipChainCRF
    min_probability: float = 0.5
    every_token: bool = False

    def spans(self, text: Column | str) -> Column:
        """Return PII spans with ``kind``, ``start``, ``end`` (code points, end exclusive) and a ``learned`` flag.

        Spans are sorted by start, then kind. Pattern spans are always kept; a learned span is a run of adjacent tokens
        outside them that share a label. Null or empty text has no spans, and identical texts get identical spans.
        """
        return apply_in_blocks(
            text,
            self._tag_block,
            "array<struct<kind:string,start:bigint,end:bigint,learned:boolean>>",
        )

    def _tag_block(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts, self.every_token)
        marginals = self.field.marginals(tokens.graph)
        labels = marginals.argmax(axis=0) * (
            marginals.max(axis=0) >= self.min_probability
        )
        spans_by_row, positions = [], tokens.places
        for row, matches in enumerate(tokens.matches):
            for span in matches.valid:
                labels[positions.overlapping(row, span)] = 0
            spans_by_row.append([(*span, False) for span in matches.valid])

        left, right = tokens.graph.chain
        same_label = labels[left] == labels[right]
        labelled = np.flatnonzero(labels)
        for first, last in zip(
            np.setdiff1d(labelled, right[same_label]),
            np.setdiff1d(labelled, left[same_label]),
        ):
            spans_by_row[positions.row[first]].append(
                (
                    _LABELS[labels[first]],
                    positions.start[first],
                    positions.end[last],
                    True,
                )
            )
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
            _SPANS_TYPE,
        )


def fit_tagger(
    docs: DataFrame,
    spans: str | None = None,
    max_docs: int = 1000,
    max_bytes: int = 4 << 20,
) -> PersonalDataTagger:
    """Train a tagger on a sample of at most ``max_docs`` full texts totalling at most ``max_bytes``.

    ``spans`` names an annotation column (``kind``, ``start``, ``end``). If omitted, the sample is weakly labelled using
    the regex patterns and name prefixes, and those labels are propagated to other mentions. Half of the sample is drawn
    from texts likely to contain PII. Null texts and other columns are ignored; with no training text, the tagger adds
    no learned spans.
    """
    texts_df = docs.select(
        make_valid_utf8("text").alias("text"),
        (col(spans) if spans else lit(0)).alias("spans"),
    )
    sample = _sample_texts(texts_df.filter("text != ''"), max_docs, max_bytes)
    texts = sample["text"].combine_chunks()
    tokens, every_token = _tokenize(texts), False
    if spans:
        non_null_spans = (
            filter(None, row_spans or ()) for row_spans in sample["spans"].to_pylist()
        )
        annotations = [
            [Span(*map(span.get, Span._fields)) for span in row_spans]
            for row_spans in non_null_spans
        ]
        all_tokens = _tokenize(texts, every_token=True)
        allowed = _allowed_labels(tokens, annotations)
        all_allowed = _allowed_labels(all_tokens, annotations)
        if all_allowed[1:].sum() > allowed[1:].sum():
            tokens, allowed, every_token = all_tokens, all_allowed, True
    else:
        rule_spans = [
            find_prefixed_names(text) + matches.valid
            for text, matches in zip(texts.to_pylist(), tokens.matches)
        ]
        allowed = _propagate_mention_labels(tokens, _allowed_labels(tokens, rule_spans))
    return PersonalDataTagger(
        fit_crf(tokens.graph, allowed, _NUM_FEATURES), every_token=every_token
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each of the sorted ``spans`` with its kind in brackets, merging overlapping spans into the first."""

    def replace(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return arrow_udf(replace, "string")(make_valid_utf8(text), spans)


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, position = [], 0
    for span in spans or ():
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join(parts) + text[position:]


def _sample_texts(df: DataFrame, max_docs: int, max_bytes: int) -> pa.Table:
    """Sample by hash and size before collecting any text, so that neither limit is exceeded."""
    df = df.withColumn("key", xxhash64("text"))
    may_contain_pii = (
        col("text").rlike(f"[0-9@]|{NAME_PREFIX_PATTERN}").alias("promising")
    )
    metadata_df = materialize(
        df.select("key", octet_length("text").alias("size"), may_contain_pii)
    ).distinct()
    strata = [
        sample_rows(metadata_df.filter(col("promising") == flag), max_docs // 2, "key")
        for flag in (True, False)
    ]
    keys = []
    for key, size, _ in sorted(strata[0].union(strata[1]).collect()):
        if size <= max_bytes:
            keys.append(key)
            max_bytes -= size
    return (
        df.filter(col("key").isin(keys))
        .dropDuplicates(["key"])
        .toArrow()
        .sort_by("key")
    )


def _allowed_labels(
    tokens: _TokenizedBlock, annotations: list[list[Span]]
) -> np.ndarray:
    """Build the (label, token) mask of allowed labels. Unknown kinds allow all; later spans override earlier ones."""
    allowed = np.zeros((len(_LABELS), len(tokens.mention)), bool)
    allowed[0] = True
    for row, spans in enumerate(annotations):
        for span in spans:
            if None not in span[1:]:
                label_mask = [
                    [span.kind == label or span.kind not in PII_KINDS]
                    for label in _LABELS
                ]
                allowed[:, tokens.places.overlapping(row, span)] = label_mask
    return allowed


def _propagate_mention_labels(
    tokens: _TokenizedBlock, allowed: np.ndarray
) -> np.ndarray:
    """Copy rule-assigned labels to unlabelled mentions of the same token within each text."""
    labelled = np.flatnonzero(~allowed[0])
    source_by_group = np.full(len(tokens.mention), -1)
    source_by_group[tokens.mention[labelled]] = labelled
    source = source_by_group[tokens.mention]
    return np.where(allowed[0] & (source >= 0), allowed[:, source], allowed)


def _tokenize(texts: pa.Array, every_token: bool = False) -> _TokenizedBlock:
    """Tokenize texts into alphanumeric runs, allowing single inner joiner characters and a leading plus sign."""
    data, text_starts = to_line_buffer(texts)
    is_alnum = _ALPHANUMERIC_MASK.take(data)
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        # These UTF-8 lead bytes start the non-ASCII quotation marks, dashes, spaces and symbols.
        is_alnum[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    is_joiner = (
        _JOINER_MASK.take(data)
        & np.roll(is_alnum, -1)
        & (np.roll(is_alnum, 1) | (data == ord("+")))
    )
    words = Words.marked(data, text_starts, is_alnum | is_joiner)

    keys = _mention_keys(words, is_joiner | (is_alnum & (data >= 0x80)))
    nodes = np.arange(len(keys))
    if not every_token:
        prefiltered = _find_words_containing(
            words, _CANDIDATE_BYTE_MASK.take(data) & (is_alnum | is_joiner)
        )
        is_candidate = pc.match_substring_regex(
            _select_word_strings(words, prefiltered), r"[\p{Lu}0-9@]"
        )
        is_candidate_mention = pc.is_in(
            pa.array(keys), pa.array(keys[prefiltered]).filter(is_candidate)
        )
        nodes = nodes[is_candidate_mention.to_numpy(zero_copy_only=False)]
    strings = _select_word_strings(words, nodes)

    row_ids = words.offsets.searchsorted(nodes, "right") - 1
    byte_starts = words.starts[nodes]
    byte_ends = words.ends[nodes]
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    start, end, origin = (
        offsets - continuations.searchsorted(offsets)
        for offsets in (byte_starts, byte_ends, text_starts[row_ids])
    )
    mention_ids, skip_edges = _group_mentions(strings, row_ids, keys[nodes])
    is_adjacent = (
        (np.diff(nodes) == 1)
        & (np.diff(row_ids) == 0)
        & (byte_starts[1:] - byte_ends[:-1] <= 2)
    )
    has_valid_gap = np.isin(data[byte_ends[:-1]], list(b" )")) & np.isin(
        data[byte_starts[1:] - 1], list(b" ()")
    )
    left = np.flatnonzero(is_adjacent & has_valid_gap)
    positions = _TokenPositions(row_ids, start - origin, end - origin)
    matches = list(map(match_patterns, texts.fill_null("").to_pylist()))
    features = _extract_features(
        words, nodes, row_ids, strings, _rejected_token_mask(positions, matches)
    )
    return _TokenizedBlock(
        TokenGraph(features, np.stack([left, left + 1]), skip_edges),
        positions,
        mention_ids,
        matches,
    )


def _rejected_token_mask(
    positions: _TokenPositions, matches: list[PatternMatches]
) -> np.ndarray:
    """Flag tokens in matches that failed validation, unless they belong to a valid match of another kind."""
    mask = np.zeros(len(positions.row), bool)
    for row, row_matches in enumerate(matches):
        for spans, is_rejected in (
            (row_matches.refuted, True),
            (row_matches.valid, False),
        ):
            for span in spans:
                mask[positions.overlapping(row, span)] = is_rejected
    return mask


def _select_words(words: Words, indices: np.ndarray) -> Words:
    return Words(
        words.data,
        words.starts[indices],
        words.ends[indices],
        np.array([0, len(indices)]),
    )


def _select_word_strings(words: Words, indices: np.ndarray) -> pa.Array:
    return _select_words(words, indices).strings().cast(pa.string())


def _find_words_containing(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    """Return the indices of words with a byte flagged in ``byte_mask``. Every flagged byte must be inside a word."""
    word_indices = words.ends.searchsorted(np.flatnonzero(byte_mask), "right")
    return word_indices[run_start_mask(word_indices)]


def _mention_keys(words: Words, special_byte_mask: np.ndarray) -> np.ndarray:
    """Hash each word's row index together with its normalised form (lowercased, joiner characters removed).

    Only words with bytes flagged in ``special_byte_mask`` need more than ASCII lowercasing.
    """
    keys = Words(
        lower_ascii(words.data), words.starts, words.ends, words.offsets
    ).hashes()
    to_normalize = _find_words_containing(words, special_byte_mask)
    keys[to_normalize] = _hash_strings(
        pc.replace_substring_regex(
            pc.utf8_lower(_select_word_strings(words, to_normalize)), "[@._%+-]", ""
        )
    )
    return keys + mix(words.owners())


def _hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string. Strings must be non-empty and contain no newlines."""
    data, offsets = to_line_buffer(strings)
    return Words.marked(data, offsets, _NON_NEWLINE_MASK.take(data)).hashes()


def _extract_features(
    words: Words,
    nodes: np.ndarray,
    row_ids: np.ndarray,
    strings: pa.Array,
    is_rejected: np.ndarray,
) -> np.ndarray:
    """Hash each token's text, shape, context words and adjacent punctuation into feature indices.

    Tokens flagged in ``is_rejected`` get a separate shape, so they don't share shape weights with similar valid tokens.
    """
    encoded = strings.dictionary_encode()
    shapes = encoded.dictionary
    for pattern, symbol in (
        (r"[^\p{Lu}0-9@._%+-]+", "x"),
        (r"\p{Lu}+", "X"),
        ("[0-9]{9,}", "#"),
        ("[0-9]+", "9"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shape = _hash_strings(shapes)[encoded.indices.to_numpy()] + is_rejected
    n_digits = pc.count_substring_regex(encoded.dictionary, "[0-9]").to_numpy()[
        encoded.indices.to_numpy()
    ]

    lowercased = Words(lower_ascii(words.data), words.starts, words.ends, words.offsets)
    context = {}
    for shift in (-2, -1, 0, 1):
        in_bounds = (words.offsets[row_ids] <= nodes + shift) & (
            nodes + shift < words.offsets[row_ids + 1]
        )
        context[shift] = (
            _select_words(lowercased, nodes + shift * in_bounds).hashes() * in_bounds
        )
    delimiters = (
        256 * words.data[words.starts[nodes] - 1].astype(np.uint64)
        + words.data[words.ends[nodes]]
    )
    values = np.array(
        [
            np.zeros_like(shape),
            shape,
            shape + mix(n_digits),
            shape + mix(delimiters),
            context[0],
            context[-1],
            context[1],
            context[-1] + mix(context[-2]),
            context[-1] + mix(shape),
        ]
    )
    return (
        mix(mix(values) + np.arange(len(values), dtype=np.uint64)[:, None])
        % _NUM_FEATURES
    ).astype(np.intp)


def _group_mentions(
    strings: pa.Array, row_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's mention group id, and skip edges linking each multi-token group to an entity node.

    The entity node keeps all mentions equidistant with one edge per token; linking all pairs would be quadratic.
    """
    is_small_number = pc.match_substring_regex(strings, _SMALL_NUMBER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    order = np.lexsort((keys, row_ids))
    is_group_start = (
        run_start_mask(keys[order])
        | run_start_mask(row_ids[order])
        | is_small_number[order]
    )
    mention_ids = np.empty(len(row_ids), np.intp)
    mention_ids[order] = np.cumsum(is_group_start) - 1
    is_linked = ~(is_group_start & np.roll(is_group_start, -1))
    return mention_ids, np.stack(
        [order[is_linked], len(row_ids) + np.cumsum(is_group_start[is_linked]) - 1]
    )
