"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the directory of
the `documents`, `labels` and `benchmark` tables. Every stage except the last preserves its input columns, regardless
of their names. Empty input gives empty output. Null text stays null until packing, which treats it as empty.
"""

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.blocks import column
from skytally.llm.decontamination import find_contamination
from skytally.llm.near_duplicates import drop_near_duplicates
from skytally.llm.packing import assemble_sequences, pack_documents
from skytally.llm.queries import (
    END_ID,
    TOKENIZER_FILE,
    read_table,
    tokenizer_file,
    toxicity_model,
)
from skytally.llm.substrings import remove_repeats
from skytally.llm.toxicity import score_toxicity
from skytally.session import build_session
from skytally.sources.files import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Each row is scored on its text only."""
    scored = score_toxicity(_nest_columns(docs), toxicity_model(spark, sf_dir))
    return _unnest_columns(
        scored.filter(F.col("predicted") == 0), docs.columns, was_cut=F.lit(False)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle similarity >= 0.8), keeping a single row with the lowest id per group."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 20-word span that occurs earlier. Drop a document only if this removes all its words."""
    return _drop_emptied_docs(
        remove_repeats(_nest_columns(docs)), docs.columns, F.col("n_removed")
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 10-word span found in the benchmark. Drop a document only if this removes all its words."""
    cleaned = find_contamination(
        _nest_columns(docs), read_table(spark, sf_dir, "benchmark"), cut=True
    )
    return _drop_emptied_docs(cleaned, docs.columns, F.col("n_hit"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return their chunks with token ids and positions in 4,096-token sequences."""
    return pack_documents(docs, tokenizer_file(TOKENIZER_FILE), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared work directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on a directory of tables and write one row of token ids per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    assemble_sequences(run(spark, options.tables)).write.parquet(options.output)


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the non-text columns in a struct so that columns added by an operator cannot overwrite them."""
    passthrough = F.struct(*(column(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", passthrough.alias("others"))


def _unnest_columns(
    df: DataFrame, column_names: list[str], was_cut: Column
) -> DataFrame:
    columns = {name: F.col("others")[name] for name in column_names} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(was_cut, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return df.select(*(expr.alias(name) for name, expr in columns.items()))


def _drop_emptied_docs(
    cleaned: DataFrame, column_names: list[str], n_removed: Column
) -> DataFrame:
    return _unnest_columns(
        cleaned.filter((n_removed == 0) | (n_removed < F.col("n_words"))),
        column_names,
        n_removed > 0,
    )


if __name__ == "__main__":
    main()
