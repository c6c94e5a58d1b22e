"""Tests for the built-in reports, using reference SQL where available and held-out rows otherwise."""

import pytest
from pyspark.sql import functions as F

from skytally.llm import queries
from tests.helpers import assert_same_rows, connect_duckdb, collect_rows


@pytest.mark.parametrize("name", sorted(queries.reference_sql()))
def test_report_matches_reference_sql(spark, data_root, name):
    result_df = getattr(queries, name)(spark, str(data_root / "sf0.01"))
    expected = connect_duckdb(data_root / "sf0.01").execute(
        queries.reference_sql()[name]
    )
    assert result_df.columns == [column for column, *_ in expected.description]
    assert_same_rows(collect_rows(result_df), expected.fetchall())


def test_detects_held_out_toxic_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02


def test_quality_rules_keep_clean_and_reject_low_quality_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    verdicts_df = queries.quality_verdicts(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates_df = verdicts_df.groupBy("base_failed", "quality").agg(
        F.avg(F.col("kept").cast("int"))
    )
    pass_rates = {row[:2]: row[2] for row in collect_rows(pass_rates_df)}
    assert pass_rates[True, 0] == pass_rates[True, 1] == 0
    assert pass_rates[False, 1] > 0.99 and pass_rates[False, 0] < 0.1


def test_identifies_language_of_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.97
    )
