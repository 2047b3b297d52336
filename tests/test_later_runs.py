"""Tests for jobs that reuse saved models or published outputs from a previous run."""

import datetime
import shutil
from pathlib import Path

import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    records,
    rows,
    run_sql,
    get_reference_sql,
    write_input_tables,
)
from tests.odd_shop import generate_edge_case_tables
from tillworks import cli
from tillworks.plans import batch, incremental, products, revenue
from tillworks.sources.tables import Outputs, UnusableModelError


def list_part_files(directory):
    return set(Path(directory).rglob("part-*"))


def stop(*_):
    raise OSError("stopped for the test")


def test_saved_trend_is_reused_without_refitting_on_new_data(
    spark, small_data, odd_data, tmp_path
):
    cli.main(
        [
            "revenue_trend",
            "--input",
            small_data,
            "--output",
            f"{tmp_path}/fit",
            "--cutoff",
            "2024-07-01",
        ]
    )
    model_files = list_part_files(tmp_path / "fit")
    forecast = revenue.forecast_from_earlier_run(
        spark, odd_data, model_dir=tmp_path / "fit", horizon=1
    )
    expected_sql = f"SELECT * EXCLUDE (actual, covered) FROM ({get_reference_sql('forecast_from_earlier_run')})"
    assert_matches_sql(forecast.drop("actual", "covered"), small_data, expected_sql)
    assert list_part_files(tmp_path / "fit") == model_files


def test_one_customer_is_scored_from_saved_similarities_without_refitting(
    spark, odd_data, tmp_path, monkeypatch
):
    cli.main(["product_similarity", "--input", odd_data, "--output", f"{tmp_path}/fit"])
    monkeypatch.setattr(products.similarity, "co_occurrences", stop)
    recommendations_sql = get_reference_sql("recommend_from_earlier_run")
    customer_id = max(
        row["customer_id"] for row in records(run_sql(odd_data, recommendations_sql))
    )
    options = [
        "--model-dir",
        f"{tmp_path}/fit",
        "--top-n",
        "2",
        "--customer-ids",
        str(customer_id),
        str(customer_id),
    ]
    cli.main(
        [
            "recommend_from_earlier_run",
            "--input",
            odd_data,
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    expected_sql = f"FROM ({recommendations_sql}) WHERE customer_id = {customer_id} AND rank_no <= 2"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/customer_recommendations"),
        odd_data,
        expected_sql,
    )


def test_wrong_or_incomplete_model_raises_error_with_model_name(
    spark, odd_data, tmp_path
):
    revenue.revenue_trend(spark, odd_data, tmp_path)
    shutil.copytree(tmp_path / "revenue_trend", tmp_path / "product_similarity")
    with pytest.raises(
        UnusableModelError, match="product_similarity is another kind of model"
    ):
        products.recommend_from_earlier_run(spark, odd_data, model_dir=tmp_path)
    (tmp_path / "revenue_trend/_SUCCESS").unlink()
    with pytest.raises(
        UnusableModelError, match="revenue_trend is not a complete model"
    ):
        revenue.forecast_from_earlier_run(spark, odd_data, model_dir=tmp_path)


def test_backfill_matches_run_on_historical_snapshot(spark, odd_data, tmp_path):
    tables = generate_edge_case_tables()
    as_of = datetime.date(2024, 10, 15)
    future_order_ids = {
        order[0] for order in tables["shop_orders"] if order[2] and order[2] > as_of
    }
    tables["order_items"] = [
        line for line in tables["order_items"] if line[1] not in future_order_ids
    ]
    for name, date_index in [("shop_orders", 2), ("reviews", 4), ("web_sessions", 2)]:
        tables[name] = [
            row for row in tables[name] if str(row[date_index] or "")[:10] <= str(as_of)
        ]
    snapshot_dir = write_input_tables(tmp_path / "then", **tables)

    result = batch.backfill_analytics_runs(
        spark, odd_data, tmp_path, as_of=[as_of, as_of], horizon=3, min_customers=20
    )
    actual = {row[1:4]: row[4] for row in rows(result)}
    expected = {
        row[:3]: row[3]
        for row in rows(
            run_sql(snapshot_dir, get_reference_sql("insight_summary_json"))
        )
    }
    expected |= {
        (phase, "row_count", name): n
        for phase, name, n in rows(
            run_sql(snapshot_dir, get_reference_sql("full_analytics_run"))
        )
    }
    expected |= {
        ("q7", "row_count", "all"): 10,
        ("analyze", "row_count", "top_stockout_risk"): 10,
    }
    expected["analyze", "row_count", "revenue_forecast"] = 3
    assert {key: actual[key] for key in expected} == pytest.approx(expected) and len(
        actual
    ) == len(expected) + 3
    saved_params = Outputs(spark, tmp_path / f"as_of_{as_of}").read("parameters")
    assert rows(saved_params) == [("2024-10-15", "3", "10", "20", "2024-04-01")]


@pytest.mark.parametrize("wrong", [{"horizon": 0}, {"as_of": []}])
def test_backfill_validates_parameters_before_writing(spark, odd_data, tmp_path, wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        batch.backfill_analytics_runs(spark, odd_data, tmp_path / "out", **wrong)
    assert not (tmp_path / "out").exists()


def test_incremental_updates_recover_from_failure_and_match_full_recompute(
    spark, odd_data, tmp_path
):
    def compute_reference_metrics(data_dir):
        query = f"{get_reference_sql('cleaning_phase')} UNION ALL {get_reference_sql('analysis_phase')}"
        return {row[0]: row[1:] for row in rows(run_sql(data_dir, query))}

    tables = generate_edge_case_tables()
    output_dir = tmp_path / "out"
    updated_tables = {
        "shop_orders": [
            row[:5]
            for row in rows(run_sql(odd_data, get_reference_sql("upsert_orders")))
        ],
        "supplier_catalog": [
            row[:6]
            for row in rows(incremental.upsert_supplier_catalog(spark, odd_data))
        ],
        "legacy_customers": [
            *tables["legacy_customers"],
            ("Ana", "ana@mail.example", "1/1/2030", None, None),
        ],
    }
    before = compute_reference_metrics(odd_data)
    after = compute_reference_metrics(
        write_input_tables(tmp_path / "changed", **tables | updated_tables)
    )

    without_legacy = {
        "feed_files": [file for file in tables["feed_files"] if file[1] != "legacy"]
    }
    incremental.update_published_analytics(
        spark,
        write_input_tables(tmp_path / "in", **tables | without_legacy),
        output_dir,
    )
    published_files = {name: list_part_files(output_dir / name) for name in before}
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(batch.legacy, "clean_legacy_customers", stop)
        incremental.update_published_analytics(spark, odd_data, output_dir)
    for _ in range(2):
        result = incremental.update_published_analytics(spark, odd_data, output_dir)
        assert_rows_equal(
            result, [(name, *before[name], *after[name]) for name in before]
        )
    assert [
        name
        for name in before
        if list_part_files(output_dir / name) != published_files[name]
    ] == ["clean_legacy_customers"]
    assert Outputs(spark, output_dir).read("updated_inputs/legacy_feed").count() == 1


def test_update_does_not_reload_newly_cleaned_order_items(
    spark, odd_data, tmp_path, monkeypatch
):
    reloaded_tables = []
    original_use_saved = batch.Views.use_saved

    def use_saved_spy(views, outputs, *tables):
        reloaded_tables.extend(tables)
        return original_use_saved(views, outputs, *tables)

    monkeypatch.setattr(batch.Views, "use_saved", use_saved_spy)
    incremental.update_published_analytics(spark, odd_data, tmp_path)
    assert (
        reloaded_tables.count("category_month_revenue") == 2
        and "clean_order_items" not in reloaded_tables
    )
