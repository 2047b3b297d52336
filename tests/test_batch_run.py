import csv
import json
from pathlib import Path

import pytest

from tests.helpers import assert_matches_sql, records, rows, run_sql, get_reference_sql
from tillworks import cli
from tillworks.plans import batch, summary
from tillworks.plans.registry import JOBS
from tillworks.plans.views import Parameters, Views
from tillworks.sources.exports import load_shop_from_exports
from tillworks.sources.shop import MissingInputError, Shop
from tillworks.sources.tables import Outputs


def list_output_files(output_dir, name):
    return sorted(Path(output_dir, name).glob("part-*"))


def raise_test_error(*_):
    raise OSError("stopped for the test")


@pytest.mark.parametrize(
    ("inputs", "resume"), [("same", True), ("changed", True), ("same", False)]
)
def test_run_resumes_only_with_same_inputs(spark, tmp_path, inputs, resume):
    batch.RunJournal(Outputs(spark, tmp_path), "same", resume=True).record("clean")
    assert batch.RunJournal(Outputs(spark, tmp_path), inputs, resume).has("clean") == (
        resume and inputs == "same"
    )


def test_resume_requires_unchanged_exports_or_run_id_for_dataframes(spark, tmp_path):
    def try_resume(source, run_id=None, **parameters):
        fingerprint = batch._build_run_fingerprint(
            spark, Views(spark, source, Parameters(**parameters)), run_id
        )
        journal = batch.RunJournal(
            Outputs(spark, tmp_path / "out"), fingerprint, resume=True
        )
        return journal.has("clean") or bool(journal.record("clean"))

    files = [tmp_path / name for name in ("shop #1.db", "legacy.csv", "catalog.csv")]
    for file in files:
        file.touch()
    export_source = load_shop_from_exports(spark, *files)
    dataframe_source = Shop.from_frames({})
    assert [
        try_resume(export_source),
        try_resume(export_source),
        try_resume(export_source, top_n=9),
    ] == [False, True, False]
    files[2].write_text("changed")
    assert not try_resume(export_source, top_n=9)
    assert [
        try_resume(dataframe_source, run_id) for run_id in (None, None, "a", "a", "b")
    ] == [False, False, False, True, False]


def test_run_writes_nothing_when_input_is_missing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="missing table customers"):
        batch.full_analytics_run(spark, str(tmp_path / "nowhere"), tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_analysis_phase_reads_saved_cleaning_outputs(spark, small_data, tmp_path):
    batch.cleaning_phase(spark, small_data, tmp_path)
    raw_shop = Shop.from_parquet(spark, small_data)
    shop_without_items = Shop.from_frames(
        {
            name: raw_shop.table(name)
            for name in ("shop_orders", "products", "supplier_catalog")
        }
    )
    assert_matches_sql(
        batch.analysis_phase(spark, shop_without_items, tmp_path),
        small_data,
        get_reference_sql("analysis_phase"),
    )


def test_summary_is_single_json_document_with_all_result_columns(
    spark, odd_data, tmp_path
):
    summary.insight_summary_json(spark, odd_data, tmp_path)
    (file,) = list_output_files(tmp_path, summary.DOCUMENT)
    document = json.loads(file.read_text())
    assert list(document) == [f"q{number}" for number in range(1, 9)]
    assert document["q7"]["top_stockout_risk"] == records(
        JOBS["top_stockout_risk"](spark, odd_data)
    )
    for name, actual in (
        item
        for section in document.values()
        for item in section.items()
        if get_reference_sql(item[0])
    ):
        expected = run_sql(odd_data, get_reference_sql(name))
        assert len(actual) == expected.num_rows and set(actual[0]) >= set(
            expected.column_names
        )


def test_cli_runs_job_and_writes_result(spark, small_data, tmp_path, capsys):
    cli.main(
        [
            "order_status_mix",
            "--input",
            small_data,
            "--output",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    assert "completed" in capsys.readouterr().out
    assert_matches_sql(
        Outputs(spark, tmp_path).read("results/order_status_mix"),
        small_data,
        get_reference_sql("order_status_mix"),
    )


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}\n" in help_text for name in JOBS) and "%%" not in help_text
