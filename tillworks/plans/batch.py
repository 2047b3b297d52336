"""Orchestration of the batch pipeline phases: reports, cleaning, analysis and summary."""

import datetime
import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.distributed.concurrency import map_concurrently, run_concurrently
from tillworks.functions.money import as_doubles
from tillworks.operators import cleaning, legacy, timeseries
from tillworks.plans import products, reports, summary
from tillworks.plans.views import Parameters, Source, Views
from tillworks.sources.files import Location
from tillworks.sources.schemas import BATCH_INPUTS
from tillworks.sources.scratch import scratch_scope
from tillworks.sources.tables import Outputs

# Each phase's outputs, mapped to the expression that is summed for the control total.
CLEANING_OUTPUTS = {
    "clean_customers": "age",
    "clean_legacy_customers": "int(signup_date IS NOT NULL)",
    "clean_products": "stock_units",
    "clean_order_items": "CAST(net_revenue AS DECIMAL(28,4))",
    "clean_reviews_full": "rating",
    "clean_reviews_with_text": "rating",
    "category_month_revenue": "aggregate(array(0, * EXCEPT (category)), 0D, (so_far, cell) -> so_far + cell)",
    "weekly_active_customers": "active_customers",
}
ANALYSIS_OUTPUTS = {
    "rfm_segments": "rfm_score",
    "product_similarity": "similarity",
    "revenue_trend": "slope",
    "revenue_forecast": "point_forecast",
    "stockout_risk": "stock",
    "top_stockout_risk": None,
}

YEAR_ENDS = (datetime.date(2023, 12, 31), datetime.date(2024, 12, 31))


def compute_control_totals(
    outputs: Outputs, control_exprs: Mapping[str, str | None]
) -> DataFrame:
    """Read back each output and return its ``(output, row_count, control_total)``."""

    def aggregate_output(name: str, sum_expr: str | None) -> DataFrame:
        total_expr = f"coalesce(sum({sum_expr}), 0)" if sum_expr else "NULL"
        return outputs.read(name).selectExpr(
            f"'{name}' AS output",
            "count(*) AS row_count",
            f"double({total_expr}) AS control_total",
        )

    return reduce(
        DataFrame.union,
        (aggregate_output(name, sum_expr) for name, sum_expr in control_exprs.items()),
    )


class Phases:
    """Writes each phase's outputs, optionally restricted to those in ``only``. Use within a single scratch scope.

    The cleaned order lines, by far the largest output, are passed between phases as Parquet. Their CSV export is parsed
    at most once, and only if a previous run wrote it.
    """

    def __init__(
        self,
        shop: Views,
        outputs: Outputs,
        only: Collection[str] = (*CLEANING_OUTPUTS, *ANALYSIS_OUTPUTS),
    ):
        self._shop = Views(outputs.spark, shop)
        self._outputs = outputs
        self._only = only
        self._has_items = self._has_lines = False

    def after_changes(self, shop: Views, only: Collection[str]) -> "Phases":
        """Return phases for an updated ``shop`` with unchanged order items, reusing the items if already cleaned."""
        updated_phases = Phases(shop, self._outputs, only)
        if self._has_items:
            updated_phases._shop.items, updated_phases._has_items = (
                self._shop.items,
                True,
            )
        return updated_phases

    def _export(
        self, name: str, rows: Callable[[], DataFrame], file_format: str = "csv"
    ) -> None:
        if name in self._only:
            self._outputs.table(name, file_format).replace(rows())

    def _lines_and_revenue(self, anew: Collection[str] = ()) -> None:
        """Load the two outputs that all analyses depend on, rebuilding any that are missing or listed in ``anew``."""
        shop, outputs = self._shop, self._outputs
        items, revenue = (
            outputs.table(name, "csv")
            for name in ("clean_order_items", "category_month_revenue")
        )
        reuse_items = "clean_order_items" not in anew and items.exists()
        if not self._has_items:
            (
                shop.use_saved(outputs, "clean_order_items") if reuse_items else shop
            ).share("items")
            self._has_items = True

        def export_items() -> None:
            if not reuse_items:
                items.replace(as_doubles(shop.items, "net_revenue"))

        def export_revenue() -> None:
            shop.share_lines()
            if "category_month_revenue" in anew or not revenue.exists():
                revenue.replace(timeseries.to_wide(shop.share("cells").cells))

        run_concurrently(outputs.spark, export_items, export_revenue)
        shop.use_saved(outputs, "category_month_revenue")
        self._has_lines = True

    def clean(self) -> None:
        shop = self._shop
        exports = {
            "clean_customers": lambda: shop.cleaned_customers,
            "clean_legacy_customers": lambda: legacy.clean_legacy_customers(
                shop.legacy
            ),
            "clean_products": lambda: shop.merged_products,
            "clean_reviews_full": lambda: shop.reviews,
            "clean_reviews_with_text": lambda: cleaning.reviews_with_text(shop.reviews),
            "weekly_active_customers": lambda: timeseries.weekly_active_customers(
                shop.sessions
            ),
        }
        jobs = [
            partial(self._export, name, build_df) for name, build_df in exports.items()
        ]
        if {"clean_order_items", "category_month_revenue"} & set(self._only):
            jobs.insert(0, partial(self._lines_and_revenue, anew=self._only))
        run_concurrently(self._outputs.spark, *jobs)

    def analyze(self) -> None:
        shop, outputs = self._shop, self._outputs
        if not self._has_lines:
            self._lines_and_revenue()

        def export_similarities() -> None:
            if "product_similarity" in self._only:
                products.save_similarities(outputs, shop.matrix)

        def export_segments() -> None:
            self._export("rfm_segments", lambda: as_doubles(shop.segments, "monetary"))

        def export_trend_and_forecast() -> None:
            self._export("revenue_trend", lambda: shop.trend, "parquet")
            self._export(
                "revenue_forecast",
                lambda: shop.use_saved(outputs, "revenue_trend").forecast,
            )

        def export_stockout_risk() -> None:
            self._export("stockout_risk", lambda: shop.risk)
            self._export(
                "top_stockout_risk",
                lambda: shop.use_saved(outputs, "stockout_risk").top_risk,
            )

        run_concurrently(
            outputs.spark,
            export_similarities,
            export_segments,
            export_trend_and_forecast,
            export_stockout_risk,
        )

    def summarize(self) -> None:
        if not self._has_lines:
            self._lines_and_revenue()
        saved_names = (
            name for name in summary.SAVED_RESULTS if name != "clean_order_items"
        )
        summary.write_summary(
            self._shop.use_saved(self._outputs, *saved_names), self._outputs
        )


@scratch_scope()
def cleaning_phase(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Clean and integrate all raw inputs into eight CSV tables, and return their row counts and control totals."""
    outputs = Outputs(spark, output_dir)
    Phases(Views(spark, source).require(BATCH_INPUTS), outputs).clean()
    return compute_control_totals(outputs, CLEANING_OUTPUTS)


@scratch_scope()
def analysis_phase(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    horizon: int = 2,
    top_n: int = 5,
) -> DataFrame:
    """Write segments, similarities, trend, forecast and stockout risk, and return their row counts and control totals.

    Reads the cleaned order lines and the revenue table from ``output_dir``, building them first if they are missing.
    """
    outputs = Outputs(spark, output_dir)
    Phases(Views(spark, source, Parameters(horizon, top_n)), outputs).analyze()
    return compute_control_totals(outputs, ANALYSIS_OUTPUTS)


class RunJournal:
    """Tracks the completed steps of a run. An unfinished run resumes only if its inputs are known and unchanged."""

    def __init__(self, outputs: Outputs, fingerprint: Any, resume: bool):
        runs_dir = Location(outputs.spark, outputs.path) / "_runs"
        previous_runs = runs_dir.names()
        fingerprint = json.loads(json.dumps(fingerprint, default=str))
        self.run = runs_dir / (previous_runs[-1] if previous_runs else "none")
        is_unfinished = self.has("inputs") and not self.has("finished")
        if not (
            resume
            and fingerprint
            and is_unfinished
            and (self.run / "inputs").read_json() == fingerprint
        ):
            self.run = (
                runs_dir / f"{int(previous_runs[-1]) + 1 if previous_runs else 1:06d}"
            )
            self.run.add_json("inputs", fingerprint)

    def has(self, step: str) -> bool:
        return (self.run / step).exists()

    def record(self, step: str, result: Any = None) -> None:
        self.run.add_json(step, result)


def _build_run_fingerprint(
    spark: SparkSession, shop: Views, run_id: str | None
) -> dict | None:
    """Identify a run by its parameters, input file metadata and ``run_id``. Return None without files or a run id."""
    inputs = [Location(spark, path) for path in shop.origins]
    files = [
        [location.path, location.size(), location.modified()] for location in inputs
    ]
    return (
        {"files": files, "run_id": run_id, **asdict(shop.parameters)}
        if files or run_id
        else None
    )


@scratch_scope()
def _run_phases(
    shop: Views, outputs: Outputs, journal: RunJournal
) -> dict[str, str | None]:
    """Run the steps not yet recorded in the journal, and return each report's error (None on success)."""

    def run_report_phase() -> dict[str, str | None]:
        # An interruption can look like a report failure, so record each report separately and only on success.
        pending_reports = {
            name: export
            for name, export in reports.EXPORTS.items()
            if not journal.has(name)
        }
        errors = reports.write_reports(shop, outputs, pending_reports)
        for name, error in errors.items():
            if error is None:
                journal.record(name)
        return {name: errors.get(name) for name in reports.EXPORTS}

    def run_dependent_phases() -> None:
        phases = Phases(shop, outputs)
        for phase, run in {
            "clean": phases.clean,
            "analyze": phases.analyze,
            "insights": phases.summarize,
        }.items():
            if not journal.has(phase):
                run()
                journal.record(phase)

    _, errors = run_concurrently(outputs.spark, run_dependent_phases, run_report_phase)
    journal.record("finished")
    return errors


def _list_outputs(outputs: Outputs, errors: Mapping[str, str | None]) -> DataFrame:
    phase_stats = {
        "extract": reports.describe_exports(outputs, errors).withColumnRenamed(
            "report", "output"
        ),
        "clean": compute_control_totals(outputs, dict.fromkeys(CLEANING_OUTPUTS)),
        "analyze": compute_control_totals(outputs, dict.fromkeys(ANALYSIS_OUTPUTS)),
        "insights": compute_control_totals(outputs, {summary.DOCUMENT: None}),
    }
    row_counts = (
        df.select(lit(phase).alias("phase"), "output", "row_count")
        for phase, df in phase_stats.items()
    )
    return reduce(DataFrame.union, row_counts)


def full_analytics_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    resume: bool = True,
    run_id: str | None = None,
    horizon: int = 2,
    top_n: int = 5,
    min_customers: int = 20,
    active_since: datetime.date = Parameters.active_since,
) -> DataFrame:
    """Run the full pipeline from raw inputs to summary, and list the 25 outputs with their row counts.

    An interrupted run resumes after its completed phases, unless ``resume`` is False or an input file or parameter has
    changed. Non-file inputs cannot be checked for changes, so they resume only with the same ``run_id``. Rerunning a
    completed run overwrites every output. A failed report has a null ``row_count`` and does not block other outputs.
    """
    shop = Views(
        spark, source, Parameters(horizon, top_n, min_customers, active_since)
    ).require(BATCH_INPUTS)
    outputs = Outputs(spark, output_dir)
    journal = RunJournal(outputs, _build_run_fingerprint(spark, shop, run_id), resume)
    return _list_outputs(outputs, _run_phases(shop, outputs, journal))


def _quarter_start_two_quarters_before(day: datetime.date) -> datetime.date:
    year, quarter = divmod(4 * day.year + (day.month - 1) // 3 - 2, 4)
    return datetime.date(year, 3 * quarter + 1, 1)


def backfill_analytics_runs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    resume: bool = True,
    run_id: str | None = None,
    as_of: Sequence[datetime.date] = YEAR_ENDS,
    horizon: int = 6,
    top_n: int = 10,
    min_customers: int = 50,
) -> DataFrame:
    """Run the full pipeline as of each reporting date, and return each date's headline metrics and row counts.

    Each run excludes later orders, reviews and sessions. Its outputs and ``parameters`` are written to a per-date
    directory, leaving other dates untouched. An interrupted backfill resumes like ``full_analytics_run``.
    """
    if not as_of:
        raise ValueError("as_of must name at least one date.")
    shop = Views(spark, source, Parameters(horizon, top_n, min_customers)).require(
        BATCH_INPUTS
    )
    outputs = Outputs(spark, output_dir)
    journal = RunJournal(outputs, _build_run_fingerprint(spark, shop, run_id), resume)

    def run_as_of(day: datetime.date) -> DataFrame:
        day_outputs = Outputs(spark, f"{outputs.path}/as_of_{day}")
        if not journal.has(str(day)):
            snapshot = Views(
                spark,
                shop.as_of(day),
                replace(
                    shop.parameters,
                    active_since=_quarter_start_two_quarters_before(day),
                ),
            )
            errors = _run_phases(
                snapshot, day_outputs, RunJournal(day_outputs, journal.run.path, resume)
            )
            param_cols = {
                name: lit(str(value))
                for name, value in {"as_of": day, **asdict(snapshot.parameters)}.items()
            }
            day_outputs.publish(
                "parameters",
                spark.range(1, numPartitions=1).withColumns(param_cols).drop("id"),
                "json",
            )
            journal.record(str(day), errors)
        row_counts = _list_outputs(day_outputs, (journal.run / str(day)).read_json())
        metrics = summary.extract_headline_metrics(
            day_outputs.read(summary.DOCUMENT)
        ).withColumnRenamed("question", "section")
        combined = metrics.union(
            row_counts.selectExpr("phase", "'row_count'", "output", "double(row_count)")
        )
        return combined.selectExpr(f"DATE '{day}' AS as_of", "*")

    results = map_concurrently(spark, run_as_of, sorted(set(as_of)))
    journal.record("finished")
    return reduce(DataFrame.union, results)
