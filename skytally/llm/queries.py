"""Corpus operators with production settings, as functions of `(spark, data_dir)` over a directory of Parquet tables.

Each returns a compact report with digests in place of the operator's output texts and token ids. Where a report can
be expressed in plain SQL, `sql/<report>.sql` holds a DuckDB reference query, and the tests compare the two.
"""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.chat import format_conversations, parse_turns, extract_loss_text
from skytally.llm.decontamination import find_contamination
from skytally.llm.language import fit_languages, identify_languages
from skytally.llm.likelihood import fit_subword_model, score_likelihood
from skytally.llm.near_duplicates import group_near_duplicates
from skytally.llm.packing import pack_documents
from skytally.llm.quality import apply_cascade, plan_cascade
from skytally.llm.substrings import remove_repeats
from skytally.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
VOCABULARY_FILE = "piece_bpe_32k.model"
# (number of folds, held-out fold) for each model.
_LIKELIHOOD_FOLD = (7, 2)
_TOXICITY_FOLD = (4, 2)
_LANGUAGE_FOLD = (3, 1)


def reference_sql() -> dict[str, str]:
    """Return the available reference SQL queries, keyed by report name."""
    sql_dir = files(__package__) / "sql"
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_dir.iterdir()
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC-32 of its id and independent of its text."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out a quarter for evaluation."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("label")
    )
    return fit_toxicity(
        read_table(spark, data_dir, "documents"),
        labels.filter(~in_fold(*_TOXICITY_FOLD)),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, with a digest of the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the 4,096-token sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER_FILE), END_ID
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document repeat an earlier 20-gram, with a digest of the remaining words."""
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def subword_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under subword and whole-word models trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(*_LIKELIHOOD_FOLD)
    model = fit_subword_model(docs.filter(~held_out), tokenizer_file(VOCABULARY_FILE))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_likelihood(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether it is at least 0.3."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(*_TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, linking documents with a similarity of at least 0.85."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity=0.85
    ).drop("n_rows")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main measures, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_table(spark, data_dir, "documents")
    measure_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    evaluated = apply_cascade(docs, plan_cascade(docs), measure_names)
    return evaluated.select(
        "doc_id", *measure_names, base_failed.alias("base_failed"), "kept"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, using models trained on two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*_LANGUAGE_FOLD)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def formatting_audit(turns: DataFrame) -> DataFrame:
    """Format conversations and report, for each one, what can be parsed back from its text and loss mask."""
    part_loss_text = extract_loss_text(F.col("text"), F.col("loss_spans"))
    part = F.struct(F.isnull("part"), "part", "text", part_loss_text.alias("learnt"))
    conversations = (
        format_conversations(turns)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .withColumn("turns", parse_turns(F.array_join("parts.text", "")))
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join("parts.learnt", "")
    return conversations.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
