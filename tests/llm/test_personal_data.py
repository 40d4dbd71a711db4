"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from filingmart.llm.personal_data import fit_tagger, redact
from filingmart.llm.personal_patterns import match_patterns
from filingmart.llm.queries import document_personal_data
from filingmart.llm.skip_chain import TokenGraph, SkipChainCRF
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    load_sample_documents,
)


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = [
    (
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([\x20-]?[0-9])+",
        lambda match, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match, digits: 9 <= len(digits) <= 15,
    ),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def pattern_spans(text):
    return match_patterns(text).valid


def generate_card_number(seed, valid):
    """Generate a 16-digit number that passes the Luhn check if ``valid`` is true and fails it otherwise."""
    prefix = str(random.Random(seed).randrange(10**14, 10**15))
    return next(
        prefix + digit for digit in "0123456789" if passes_luhn(prefix + digit) == valid
    )


def generate_letter(seed):
    """Return a text and the person it names. The person is titled once, a place never; both recur in the same context."""
    rng = random.Random(seed)
    person, place = ("".join(rng.choices("bcdfgklmouy", k=7)).title() for _ in range(2))
    filler = (generate_text(f"{seed}/{part}", 6).replace(".", "") for part in range(5))
    template = "{} Dr. {person} {} to {place} {} with {person} {} with {place} {}"
    return template.format(*filler, person=person, place=place), person


def tag_texts(spark, tagger, texts):
    spans_by_doc_id = collect_by_doc_id(
        make_documents_df(spark, texts).withColumn("tags", tagger.spans("text")), "tags"
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in spans_by_doc_id[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_pattern_spans_match_reference_regexes():
    fragments = [
        *"a_@.10+- ٣😀",
        "b.c",
        "255.",
        "256.",
        "1.2.3",
        "+1 ",
        "(5)",
        "4242 4242",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(4000)]
    assert list(map(pattern_spans, texts)) == list(map(reference_spans, texts))
    assert {span.kind for text in texts for span in pattern_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert pattern_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1") == []


def test_message_passing_is_exact_on_chain_and_approximate_on_loop():
    rng = np.random.default_rng(1)
    crf = SkipChainCRF(rng.normal(size=(3, 4)), rng.normal(size=(2, 3, 3)))
    for skip_edges, tolerance in (([], 1e-9), ([(0, 3)], 0.03)):
        edges = [
            (0, 0, 1),
            (0, 1, 2),
            (0, 2, 3),
            *((1, *skip_edge) for skip_edge in skip_edges),
        ]
        exact = np.zeros((3, 4))
        for labels in itertools.product(range(3), repeat=4):
            score = crf.unary[labels, range(4)].sum()
            score += sum(
                crf.pairwise[edge_type, labels[src], labels[dst]]
                for edge_type, src, dst in edges
            )
            exact[labels, range(4)] += np.exp(score)
        graph = TokenGraph(
            np.arange(4)[None],
            np.array([[0, 1, 2], [1, 2, 3]]),
            np.array(skip_edges, int).reshape(-1, 2).T,
        )
        assert crf.marginals(graph) == pytest.approx(
            exact / exact.sum(axis=0), abs=tolerance
        )


def test_skip_edges_propagate_name_label_to_distant_mentions_in_held_out_texts(spark):
    tagger = fit_tagger(
        make_documents_df(spark, [generate_letter(seed)[0] for seed in range(300)])
    )
    texts, people = zip(*map(generate_letter, range(1000, 1050)))

    def accuracy(model):
        return np.mean(
            [
                spans == [("name", person)] * 2
                for spans, person in zip(tag_texts(spark, model, texts), people)
            ]
        )

    chain_only_crf = replace(
        tagger.field,
        pairwise=tagger.field.pairwise * np.array([1, 0], "f4")[:, None, None],
    )
    assert accuracy(tagger) >= 0.9
    assert accuracy(replace(tagger, field=chain_only_crf)) <= 0.5


def test_one_titled_mention_propagates_to_any_number_of_mentions(spark):
    tagger = fit_tagger(
        make_documents_df(spark, [generate_letter(seed)[0] for seed in range(300)])
    )
    mention_counts = (3, 40, 400, 5000)
    mentions = [
        f"{generate_text(seed, 5)} with Kovac {generate_text(-seed, 5)} with Bolmuk"
        for seed in range(1, max(mention_counts))
    ]
    texts = [
        " ".join(["an Dr. Kovac", *mentions[: count - 1], "on"])
        for count in mention_counts
    ]
    *tags_with_title, tags_without_title = map(
        Counter, tag_texts(spark, tagger, [*texts, " ".join(mentions)])
    )
    assert tags_with_title == [{("name", "Kovac"): count} for count in mention_counts]
    assert not tags_without_title


def test_name_propagation_is_case_insensitive_and_handles_short_names(spark):
    tagger = fit_tagger(
        make_documents_df(spark, [generate_letter(seed)[0] for seed in range(300)])
    )
    case_variants = [
        (name, name.lower(), name.upper(), name) for name in ("Kovac", "Šimić", "Li")
    ]
    texts = [
        "an Dr. {} he with {} on with {} re with {} at with bolmuk es".format(*variants)
        for variants in case_variants
    ]
    expected = [
        [("name", variant) for variant in variants] for variants in case_variants
    ]
    assert tag_texts(spark, tagger, [*texts, "he with kovac on"]) == [*expected, []]


def test_messages_propagate_along_long_chain():
    crf = SkipChainCRF(np.array([[0.0, 0], [0, 9]]), np.array([12 * np.eye(2)] * 2))
    nodes = np.arange(300)
    graph = TokenGraph(
        (nodes == 0).astype(int)[None],
        np.stack([nodes[:-1], nodes[1:]]),
        np.empty((2, 0), int),
    )
    assert crf.marginals(graph)[1].min() > 0.99


def test_message_passing_terminates_on_frustrated_loop():
    crf = SkipChainCRF(np.array([[0.0, 0], [0, 1]]), np.array([-30 * np.eye(2)] * 2))
    graph = TokenGraph(
        np.array([[1, 0, 0]]), np.array([[0, 1], [1, 2]]), np.array([[0], [2]])
    )
    assert crf.marginals(graph).sum(axis=0) == pytest.approx(1)


def test_ignores_invalid_candidates_and_detects_card_adjacent_to_another_number(spark):
    def add_context(seed, value):
        return f"{generate_text(seed, 8)} {value} {generate_text(-seed, 8)} in {seed}"

    tagger = fit_tagger(
        make_documents_df(
            spark,
            [
                add_context(seed, generate_card_number(seed, seed % 2 == 0))
                for seed in range(1, 120)
            ],
        )
    )
    card = generate_card_number(500, True)
    texts = [
        add_context(501, generate_card_number(501, False)),
        add_context(502, "300.1.2.999"),
        add_context(503, f"{card} 2031"),
    ]
    assert not any(map(pattern_spans, texts))
    assert tag_texts(spark, tagger, texts) == [[], [], [("card", card)]]


def test_learns_spans_missed_by_patterns_from_annotations(spark):
    rows = [
        (f"é call {n}-0{n} on day {n}", [("phone", 7, 15), None])
        for n in range(100, 160)
    ] + [("Nothing", None)]
    annotated_df = spark.createDataFrame(
        rows, "text string, gold array<struct<kind:string,start:int,end:int>>"
    )
    assert tag_texts(
        spark, fit_tagger(annotated_df, "gold"), ["“😀” call 555-0199 on day 321"]
    ) == [[("phone", "555-0199")]]


@pytest.mark.parametrize("alphabet", ["bcdfgklmouy", "אבגדהוזחטי"])
def test_learns_uncapitalized_names_from_annotations(spark, alphabet):
    def make_signed_text(seed):
        name, place = (
            "".join(random.Random(f"{seed}/{part}").choices(alphabet, k=6))
            for part in range(2)
        )
        return f"signed by {name} near {place} today"

    rows = [(make_signed_text(seed), [("name", 10, 16)]) for seed in range(60)]
    annotated_df = spark.createDataFrame(
        rows, "text string, gold array<struct<kind:string,start:int,end:int>>"
    )
    assert tag_texts(
        spark, fit_tagger(annotated_df, "gold"), [make_signed_text(99)]
    ) == [[("name", make_signed_text(99)[10:16])]]


def test_untrained_tagger_preserves_pattern_spans_in_edge_case_texts(spark):
    tagger = fit_tagger(make_documents_df(spark, []))
    texts = [
        None,
        "",
        "…",
        "Word " * 100_000 + "a@b.invalid",
        "é 1.2.3.4@b.invalid, +1 555 010 0199",
        "…",
    ]
    overlapping_spans = [
        ("email", "1.2.3.4@b.invalid"),
        ("ip", "1.2.3.4"),
        ("phone", "+1 555 010 0199"),
    ]
    assert tag_texts(spark, tagger, texts) == [
        [],
        [],
        [],
        [("email", "a@b.invalid")],
        overlapping_spans,
        [],
    ]
    redacted_df = make_documents_df(spark, [None, texts[4]]).withColumn(
        "text", redact("text", tagger.spans("text"))
    )
    assert collect_by_doc_id(redacted_df, "text") == {0: None, 1: "é [EMAIL], [PHONE]"}


def test_sample_documents_include_all_pattern_spans_and_clean_documents_have_none(
    spark, sample_dir
):
    results = (
        document_personal_data(spark, sample_dir)
        .toPandas()
        .merge(load_sample_documents(spark, sample_dir))
    )
    for row in results.itertuples():
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            str(base_spans).count(kind) for kind, *_ in REFERENCE_RULES
        ]
        assert set(base_spans) <= set(row.spans.split(","))
        assert base_spans or not row.spans
