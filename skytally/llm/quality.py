"""Filter documents with a short-circuit cascade of quality rules.

Evaluation stops at the first rule that rejects a document. Rule order affects only the cost, never which documents
are kept, so it can safely be planned on a sample.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.llm.blocks import Columns, annotate_in_blocks, text_blocks
from skytally.llm.measures import Measures

# A rule maps the measures of a batch of texts to a boolean mask of the rejected ones.
Rule = Callable[[Measures], np.ndarray]

# Mostly based on Rae et al., "Scaling language models" (2021), appendix A, excluding the English-specific rules.
RULES: dict[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 2 * m["n_repeat_words"] > m["n_words"],
    "repeated_lines": lambda m: m["n_dup_lines"] > 0.5 * m["n_lines"],
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"])
    | (m["word_chars"] > 12 * m["n_words"]),
    "many_symbols": lambda m: m["n_symbols"] > 0.1 * m["n_words"],
    "few_letters": lambda m: m["n_digits_and_marks"] > 0.3 * m["word_chars"],
    "shouting": lambda m: m["n_capitals"] > 0.3 * m["word_chars"],
    "broken_encoding": lambda m: m["n_replacement_chars"] > 0.01 * m["word_chars"],
    "only_bullets": lambda m: m["n_bullet_lines"] > 0.9 * m["n_lines"],
    "cut_off_lines": lambda m: m["n_ellipsis_lines"]
    > np.maximum(0.3 * m["n_lines"], 2),
}


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its CPU seconds per document and its rejection rate among documents that reach it."""

    name: str
    rule: Rule
    cost: float
    selectivity: float


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 5000
) -> list[CascadeStep]:
    """Profile the rules on a sample of about `sample_rows` documents and order them by rejections per unit cost.

    Rules are chosen greedily by their rejection rate on the documents that pass the earlier rules, so only one of two
    redundant rules is ranked early. Ties are broken by lower cost, then by input order.
    """
    sample = docs.select("text").sample(
        sample_rows / max(sample_rows, docs.count()), seed=0
    )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                yield _profile_rules(batch["text"][block], list(rules.values()))

    profiles = sample.mapInArrow(
        profile_batches, "rule int, seconds double, rejects array<boolean>"
    ).toArrow()
    cpu_seconds = np.bincount(
        profiles["rule"].to_numpy(), profiles["seconds"].to_numpy(), len(rules)
    )
    block_masks = profiles["rejects"].combine_chunks()
    reject_masks = np.array(
        [block_masks[i :: len(rules)].flatten().to_pylist() for i in range(len(rules))],
        bool,
    )
    return _order_rules(
        rules, cpu_seconds / max(1, reject_masks.shape[-1]), reject_masks
    )


def apply_cascade(
    docs: DataFrame, cascade: Sequence[CascadeStep], report: Sequence[str] = ()
) -> DataFrame:
    """Add `kept` and `failed_rule` (the first rule in the cascade that rejects the text, or null).

    The measures named in `report` are also added, and are therefore computed for all documents. A null text is treated
    as empty, which the default rules reject as too short.
    """
    rule_names = pa.array([step.name for step in cascade] + [None], pa.string())

    def evaluate_rules(texts: pa.Array) -> Columns:
        measures, remaining_rows, failed_step = (
            Measures(texts),
            np.arange(len(texts)),
            np.full(len(texts), len(cascade)),
        )
        report_columns = {name: measures[name] for name in report}
        for i, step in enumerate(cascade):
            if len(remaining_rows):
                rejected = step.rule(measures)
                failed_step[remaining_rows[rejected]] = i
                measures, remaining_rows = (
                    measures.only(~rejected),
                    remaining_rows[~rejected],
                )
        return report_columns | {
            "kept": failed_step == len(cascade),
            "failed_rule": rule_names.take(failed_step),
        }

    return annotate_in_blocks(
        docs,
        evaluate_rules,
        "".join(f"{name} bigint, " for name in report)
        + "kept boolean, failed_rule string",
    )


def _profile_rules(texts: pa.Array, rules: Sequence[Rule]) -> pa.RecordBatch:
    """Return one row per rule, in order, with its CPU time and rejection mask. Rules do not share cached measures."""
    cpu_seconds, reject_masks = [], []
    for rule in rules:
        start_time = time.thread_time()
        reject_masks.append(rule(Measures(texts)))
        cpu_seconds.append(time.thread_time() - start_time)
    return pa.record_batch(
        {
            "rule": np.arange(len(rules), dtype=np.int32),
            "seconds": cpu_seconds,
            "rejects": reject_masks,
        }
    )


def _order_rules(
    rules: Mapping[str, Rule], costs: np.ndarray, reject_masks: np.ndarray
) -> list[CascadeStep]:
    remaining_rules = dict(enumerate(rules.items()))
    cascade = []
    while remaining_rules:
        reject_rates = reject_masks.sum(axis=1) / max(1, reject_masks.shape[1])
        best = max(
            remaining_rules,
            key=lambda i: (reject_rates[i] / max(costs[i], 1e-12), -costs[i]),
        )
        cascade.append(
            CascadeStep(
                *remaining_rules.pop(best),
                float(costs[best]),
                float(reject_rates[best]),
            )
        )
        reject_masks = reject_masks[:, ~reject_masks[best]]
    return cascade
