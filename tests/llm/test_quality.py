"""Tests for quality measures against a Python reference and for cascade planning and short-circuiting on synthetic text."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.measures import MEASURES, Measures
from skytally.llm.quality import RULES, CascadeStep, apply_cascade, plan_cascade
from tests.helpers import collect_rows, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_clashing_columns,
    words_of,
)


def random_alphabetic_words(seed, n_words):
    return [
        word.translate(str.maketrans("0123456789", "aeioutnsrl"))
        for word in random_words(seed, n_words)
    ]


TEXTS = st.lists(st.sampled_from(["a ", "b ", "\n", "\r", " ", "é", "#|"])).map("".join)
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(random_alphabetic_words(1, 49)),
    "repeated_phrases": " ".join(random_alphabetic_words(1, 30) * 2),
    "repeated_lines": "\n".join(
        [" ".join(random_alphabetic_words(1, 80)), *["home", "next"] * 4]
    ),
    "odd_word_length": " ".join(word * 3 for word in random_alphabetic_words(1, 60)),
    "many_symbols": " | ".join(random_alphabetic_words(1, 60)),
    "few_letters": " ".join(random_words(1, 60)),
    "shouting": " ".join(random_alphabetic_words(1, 60)).upper(),
    "broken_encoding": "� ".join(random_alphabetic_words(1, 60)),
    "only_bullets": "\n- ".join(random_alphabetic_words(1, 60)),
    "cut_off_lines": "…\n".join(random_alphabetic_words(1, 60)),
}


@settings(deadline=None)
@given(st.lists(st.none() | TEXTS, min_size=1))
def test_measures_match_python_reference(texts):
    measures = Measures(pa.array(texts, pa.string()))
    for row_idx, text in enumerate(texts):
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
            for offset in range(3)
        }
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated_positions),
        }
        assert {name: measures[name][row_idx] for name in expected} == expected


def test_each_rule_rejects_its_sample_and_kept_rows_are_independent_of_rule_order(
    spark,
):
    clean_texts = [
        " ".join(random_alphabetic_words(2, 50)),
        " ".join(random_alphabetic_words(3, 100_000)),
    ]
    docs = with_clashing_columns(
        make_documents(
            spark, [*LOW_QUALITY_TEXTS.values(), *clean_texts, *EDGE_CASE_TEXTS]
        ),
        "kept",
        "n_words",
    )
    baseline_df = apply_cascade(
        docs,
        [CascadeStep(name, rule, 0, 0) for name, rule in RULES.items()],
        report=list(MEASURES),
    )
    assert values(baseline_df, "failed_rule")[: len(LOW_QUALITY_TEXTS) + 3] == [
        *RULES,
        None,
        None,
        "too_short",
    ]
    assert values(apply_cascade(docs, plan_cascade(docs)), "kept") == values(
        baseline_df, "kept"
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_rule(cost, predicate):
        return lambda measures: predicate(measures["n_words"] + 0 * sum(range(cost)))

    rules = {
        "useless": make_rule(200_000, lambda n_words: n_words < 0),
        "dear": make_rule(8_000_000, lambda n_words: n_words >= 30),
        "overlapping": make_rule(800_000, lambda n_words: n_words < 20),
        "cheap": make_rule(200_000, lambda n_words: n_words < 25),
    }
    cascade = plan_cascade(
        make_documents(spark, ["a " * count for count in range(100)]).coalesce(2), rules
    )
    assert [(step.name, step.selectivity) for step in cascade[:2]] == [
        ("cheap", 0.25),
        ("dear", 70 / 75),
    ]
    assert {step.name: step.selectivity for step in cascade[2:]} == {
        "useless": 0,
        "overlapping": 0,
    }


def test_cascade_short_circuits_on_rejected_rows(spark):
    def raise_on_short_text(measures):
        if min(map(len, measures.texts.to_pylist())) < 3:
            raise ValueError("a rejected text came through")
        return np.zeros(len(measures.texts), bool)

    cascade = [
        CascadeStep("short", lambda m: m["n_words"] < 2, 0, 0),
        CascadeStep("strict", raise_on_short_text, 0, 0),
    ]
    result_df = apply_cascade(
        make_documents(spark, ["a", "a b", None, "a b"] * 5, [None, 1, 2, 1] * 5),
        cascade,
    )
    assert Counter(values(result_df, "failed_rule")) == {"short": 10, None: 10}


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    cascade = plan_cascade(docs)
    assert [step.name for step in cascade] == list(RULES) and collect_rows(
        apply_cascade(docs, cascade)
    ) == []
