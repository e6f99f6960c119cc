"""Standard jobs over a folder of filing tables (see the package docstring)."""

from __future__ import annotations

import hashlib
import os
import posixpath

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal import schema as S
from quintal import config
from quintal.config import DEFAULT_CONFIG as CFG
from quintal.models import drift, estimators, evaluation, features, production, selection, training
from quintal.models import metrics as model_metrics
from quintal.operators import cleaning, comparables, filings, gates, market, price_studies, profiling, requests, splits
from quintal.plans import processed as processed_table
from quintal.plans import reports
from quintal.session import fresh_path, work_path
from quintal.sources import sheets, tables, workbooks
from quintal.streaming import jobs as streams

# The market slice of the overview page used by the standard slice jobs.
STANDARD_SLICE = market.MarketSlice(
    min_area=50.0, max_area=150.0, months=(2, 3), patterns=(22, 23), prefixes=(), band="R$ 500 mil–1 mi"
)


def interim(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_transfers(spark, folder)


def stored_processed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored processed table with its period column; built when missing or outdated."""
    source = tables.table_path(folder, "transfers")
    return processed_table.current_processed(spark, source, interim(spark, folder), work_path(spark, "processed", _folder_key(folder)), CFG)


def processed(spark: SparkSession, folder: str) -> DataFrame:
    return stored_processed(spark, folder).drop(processed_table.PERIOD)


def valid(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.valid_records(processed(spark, folder))


# -- cleaning -----------------------------------------------------------------

def scope_filter(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.scope_filter(interim(spark, folder), CFG)


def year_filter(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.year_filter(cleaning.scope_filter(interim(spark, folder), CFG), CFG)


def derive_features(spark: SparkSession, folder: str) -> DataFrame:
    rows = cleaning.derive_features(year_filter(spark, folder), CFG)
    return rows.select(*S.ROW_IDENTITY, "postal_norm", "postal_prefix", "property_age", "value_per_m2", "value_to_reference")


def quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    rows = cleaning.quality_flags(cleaning.derive_features(year_filter(spark, folder), CFG), CFG)
    return rows.select(*S.ROW_IDENTITY, *S.FLAG_COLUMNS)


def valid_records(spark: SparkSession, folder: str) -> DataFrame:
    return valid(spark, folder)


def date_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    rows = stored_processed(spark, folder)
    return tables.date_range(rows, CFG.year_start, CFG.month_start(12), partition_column=processed_table.PERIOD).drop(processed_table.PERIOD)


# -- market -------------------------------------------------------------------

def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return market.monthly_trend(valid(spark, folder))


def price_by_location_month(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_by_location_month(valid(spark, folder))


def approx_monthly_median(spark: SparkSession, folder: str) -> DataFrame:
    return market.approx_monthly_median(valid(spark, folder))


def price_bands(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_bands(valid(spark, folder), CFG).select(
        *S.ROW_IDENTITY, "declared_value", "band_right_ordinal", "band_right", "band_left_ordinal", "band_left"
    )


def band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return market.band_distribution(valid(spark, folder), CFG)


def slice_filter(spark: SparkSession, folder: str) -> DataFrame:
    return market.slice_filter(valid(spark, folder), STANDARD_SLICE, CFG).select(
        *S.ROW_IDENTITY, "built_area", "declared_value", "transaction_month", "pattern_code", "postal_prefix"
    )


def slice_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return market.slice_kpis(valid(spark, folder), STANDARD_SLICE, CFG)


def sliced_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return market.sliced_monthly_trend(valid(spark, folder), STANDARD_SLICE, CFG)


def market_overview(spark: SparkSession, folder: str) -> DataFrame:
    return market.market_overview(valid(spark, folder), STANDARD_SLICE, CFG)


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    return market.filter_domains(valid(spark, folder))


def postal_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    return market.postal_prefixes(valid(spark, folder))


def postal_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return requests.postal_normalize(tables.read_price_requests(spark, folder))


def pattern_labels(spark: SparkSession, folder: str) -> DataFrame:
    return market.pattern_labels(tables.read_pattern_types(spark, folder))


def pattern_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return market.pattern_dictionary(valid(spark, folder))


def locale_format(spark: SparkSession, folder: str) -> DataFrame:
    return market.locale_format(monthly_trend(spark, folder))


def repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    return price_studies.repeat_sales_index(valid(spark, folder))


def assessment_ratio_study(spark: SparkSession, folder: str) -> DataFrame:
    return price_studies.assessment_ratio_study(valid(spark, folder))


def late_filing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return price_studies.late_filing_forecast(valid(spark, folder))


def local_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return price_studies.local_price_outliers(processed(spark, folder))


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar recorded sales for every accepted price request."""
    return comparables.comparable_sales(accepted_requests(spark, folder), valid(spark, folder))


# -- filings across sheets ------------------------------------------------------------

def duplicate_filings(spark: SparkSession, folder: str) -> DataFrame:
    return filings.duplicate_filings(interim(spark, folder), CFG)


def property_register(spark: SparkSession, folder: str) -> DataFrame:
    return filings.property_register(interim(spark, folder), CFG)


def neighbourhood_fill(spark: SparkSession, folder: str) -> DataFrame:
    return filings.neighbourhood_fill(interim(spark, folder))


# -- profiling ------------------------------------------------------------------

def record_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.record_funnel(interim(spark, folder), CFG)


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.completeness(processed(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.numeric_summary(processed(spark, folder))


def quantile_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.quantile_profile(processed(spark, folder), ("declared_value", "value_per_m2"))


def approx_quantile_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_quantile_profile(interim(spark, folder), ("declared_value", "built_area"))


def cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.cardinality(processed(spark, folder))


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_cardinality(interim(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.threshold_sweep(scope_filter(spark, folder), CFG)


def price_floor_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.price_floor_sweep(scope_filter(spark, folder))


def group_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.group_size_profile(scope_filter(spark, folder))


def sheet_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.sheet_row_counts(interim(spark, folder))


def flag_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.flag_overlap(processed(spark, folder))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.source_audit(processed(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_categories(processed(spark, folder))


def extreme_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.extreme_rows(processed(spark, folder))


def suspicious_labels(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.suspicious_labels(scope_filter(spark, folder))


# -- gates and splits -------------------------------------------------------------

def interim_gate(spark: SparkSession, folder: str) -> DataFrame:
    return gates.interim_gate(interim(spark, folder))


def processed_gate(spark: SparkSession, folder: str) -> DataFrame:
    return gates.processed_gate(cleaning.processed_rows(interim(spark, folder), CFG), CFG)


def feature_gate(spark: SparkSession, folder: str) -> DataFrame:
    return gates.feature_gate(cleaning.with_transaction_month(processed(spark, folder)), CFG)


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The model columns of the usable rows (building block of the model jobs)."""
    return splits.model_dataset(processed(spark, folder), CFG)


def model_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows, after writing the feature gate and the excluded-row counts."""
    base = work_path(spark, "model_dataset", _folder_key(folder))
    rows = processed(spark, folder)
    tables.write_table(gates.feature_gate(cleaning.with_transaction_month(rows), CFG), posixpath.join(base, "feature_gate"))
    tables.write_table(splits.excluded_rows(rows, CFG), posixpath.join(base, "excluded_rows"))
    return model_rows(spark, folder)


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    return splits.temporal_split(model_rows(spark, folder), CFG)


def split_gate(spark: SparkSession, folder: str) -> DataFrame:
    return gates.split_gate(temporal_split(spark, folder), CFG)


def selection_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train and validation rows (December excluded at the read), after writing
    the split gate of the two parts."""
    rows = splits.selection_split(processed(spark, folder), CFG)
    report = gates.split_gate(rows, CFG, splits=("train", "validation"))
    tables.write_table(report, work_path(spark, "selection_split", _folder_key(folder), "split_gate"))
    return rows


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    return splits.expanding_folds(model_rows(spark, folder), CFG)


def period_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.period_distribution(model_rows(spark, folder))


# -- features and models ------------------------------------------------------------

def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Temporal split rows, persisted and evenly partitioned for training.

    Rows kept from an earlier job are dropped first, so replaced input files are seen.
    """
    spark.catalog.refreshByPath(tables.table_path(folder, "transfers"))
    return training.training_frame(temporal_split(spark, folder))


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return training.only(split_rows(spark, folder), "train")


def rare_onehot(spark: SparkSession, folder: str) -> DataFrame:
    counts = features.category_counts(_train(spark, folder), CFG.categorical_features)
    return counts.select(
        "column_name", "category", F.col("train_rows").cast("long"),
        F.when(F.col("train_rows") >= CFG.rare_min_count, "own").otherwise("infrequent").alias("bucket"),
    ).orderBy("column_name", "category")


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    cols = list(CFG.numeric(True))
    model = features.PopulationScaler(inputCols=cols, outputCols=[c + "__scaled" for c in cols]).fit(_train(spark, folder))
    return spark.createDataFrame(model.statistics(), "column_name string, mean double, scale double")


def feature_assembly(spark: SparkSession, folder: str) -> DataFrame:
    rows = split_rows(spark, folder)
    pipe = features.feature_pipeline(CFG.categorical_features, CFG.numeric(True), CFG.rare_min_count)
    model = pipe.fit(training.only(rows, "train"))
    return model.transform(rows).select(
        vector_to_array("features").alias("features"), F.col(CFG.target).alias("label"), "split"
    )


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    rows = split_rows(spark, folder)
    scored = model_metrics.unit_value_predictor(training.only(rows, "train"), rows)
    return model_metrics.regression_metrics(scored, by=["split"]).orderBy("split")


def median_baseline(spark: SparkSession, folder: str) -> DataFrame:
    rows = split_rows(spark, folder)
    train = training.only(rows, "train")
    model = training.fit(estimators.median_pipeline(CFG), train, training.key_for("median", CFG, True, "train"))
    row = training.model_row("median", train, model.transform(training.only(rows, "validation")))
    return row.select("train_rows", "validation_rows", F.lit(model.stages[-1].getMedian()).alias("prediction"), "mae", "rmse", "r2")


def _one_model(spark: SparkSession, folder: str, name: str) -> DataFrame:
    rows = split_rows(spark, folder)
    pipeline, train, key = training.candidate_jobs(rows, CFG)[name]
    model = training.fit(pipeline, train, key)
    return training.model_row(name, train, model.transform(training.only(rows, "validation")))


def linear_model(spark: SparkSession, folder: str) -> DataFrame:
    return _one_model(spark, folder, "linear")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _one_model(spark, folder, "random_forest")


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _one_model(spark, folder, "boosted_trees")


def baseline_models(spark: SparkSession, folder: str) -> DataFrame:
    return selection.compare_models(split_rows(spark, folder), CFG, names=["median", "linear"])


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return selection.compare_models(split_rows(spark, folder), CFG).select("model", "validation_rows", "mae", "rmse", "r2")


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    return selection.feature_ablation(split_rows(spark, folder), CFG)


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    return selection.grid_search(split_rows(spark, folder), CFG)


def backtest(spark: SparkSession, folder: str) -> DataFrame:
    # The split rows carry the same model rows; folds select by date only, so the
    # November fold trains on exactly the grid's training rows and shares its fits.
    return selection.backtest(split_rows(spark, folder), CFG)


def backtest_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return selection.backtest_ranking(backtest(spark, folder))


def _holdout(spark: SparkSession, folder: str):
    path = fresh_path(spark, "holdout", _folder_key(folder), "december_predictions")
    return evaluation.holdout_evaluation(spark, split_rows(spark, folder), CFG, predictions_path=path)


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout(spark, folder)[0]


def december_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout(spark, folder)[1]


def residual_summary(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.residual_summary(december_predictions(spark, folder))


def error_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.error_by_segment(december_predictions(spark, folder), CFG)


def worst_errors(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.worst_errors(december_predictions(spark, folder))


def error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.error_quantiles(december_predictions(spark, folder))


def final_error_report(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.final_error_report(december_predictions(spark, folder), CFG)


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    _, preds, model = _holdout(spark, folder)
    return evaluation.permutation_importance(model, preds)


# -- production ---------------------------------------------------------------------

def production_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable sale of the study year (anomalies excluded)."""
    return model_rows(spark, folder)


def _publication(folder: str) -> str:
    return _folder_key(folder)


def production_fit(spark: SparkSession, folder: str) -> DataFrame:
    # Both fits can take long, so they run side by side; the steps below load them from the fit store.
    trains = training.only(split_rows(spark, folder), "train", "validation"), production_rows(spark, folder)
    training.fit_many([training.boosting_fit_job(config.FINAL_BOOSTING, rows, CFG, False, "final") for rows in trains])
    holdout = holdout_evaluation(spark, folder)
    return production.production_fit(spark, production_rows(spark, folder), holdout, CFG, name=_publication(folder))


def _published(spark: SparkSession, folder: str):
    """The saved production model, publishing it first when it is missing or was
    trained on other rows."""
    rows = production_rows(spark, folder)
    name = _publication(folder)
    if not production.is_current(spark, rows, name):
        production_fit(spark, folder)
    return production.load_model(spark, name), rows


def model_manifest(spark: SparkSession, folder: str) -> DataFrame:
    _published(spark, folder)
    return production.read_manifest(spark, _publication(folder))


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    model, rows = _published(spark, folder)
    return production.batch_score(model, training.spread(rows), CFG)


def estimate_requests(spark: SparkSession, folder: str) -> DataFrame:
    model, rows = _published(spark, folder)
    requests = training.spread(tables.read_price_requests(spark, folder))
    return production.estimate_requests(model, requests, valid(spark, folder).select("pattern_code"), rows.select("postal_prefix"), CFG)


def accepted_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Price requests that pass all checks, with their model features (building block of the request jobs)."""
    checked = production.request_checks(tables.read_price_requests(spark, folder), valid(spark, folder).select("pattern_code"), CFG)
    return production.accepted_requests(checked, CFG)


def estimate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Answered requests with an 80% price range learned from the held-out December sales."""
    return production.estimate_intervals(estimate_requests(spark, folder), december_predictions(spark, folder))


def request_drift(spark: SparkSession, folder: str) -> DataFrame:
    return drift.request_drift(accepted_requests(spark, folder), production_rows(spark, folder), CFG)


def production_gate(spark: SparkSession, folder: str) -> DataFrame:
    _published(spark, folder)
    return production.production_gate(spark, training.spread(production_rows(spark, folder)), CFG, name=_publication(folder))


# -- ingestion, processed table, reports and streams --------------------------------------

def _folder_key(folder: str) -> str:
    return hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]


def sheet_conformance(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.sheet_conformance(tables.read_sheet_headers(spark, folder), CFG)


def _delivered_workbooks(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Workbooks to read and a new folder for what is read from them."""
    return spark.read.parquet(tables.table_path(folder, "workbooks")), fresh_path(spark, "workbooks", _folder_key(folder))


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Filings read straight from the delivered workbooks."""
    return sheets.workbook_filings(*_delivered_workbooks(spark, folder), CFG)


def sheet_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns change cell type between monthly sheets, and the type that stacking gives them."""
    cells = sheets.decode_workbooks(*_delivered_workbooks(spark, folder))
    return sheets.stacked_types(sheets.column_types(sheets.monthly_cells(cells, CFG)))


def union_relaxed(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted monthly sheets, cell by cell, in the types they were delivered in."""
    cells = sheets.decode_workbooks(*_delivered_workbooks(spark, folder))
    return sheets.stack_relaxed(cells.join(sheets.accepted_sheets(cells, CFG)[0], list(sheets.SHEET), "left_semi"))


def union_diagonal(spark: SparkSession, folder: str) -> DataFrame:
    """All monthly sheets stacked by column name, those with wrong headers included."""
    cells = sheets.decode_workbooks(*_delivered_workbooks(spark, folder))
    return sheets.stack_diagonal(sheets.monthly_cells(cells, CFG), CFG)


def ingest_interim(spark: SparkSession, folder: str) -> DataFrame:
    """Write the interim table (and quarantine), gate it, return it from storage."""
    base = fresh_path(spark, "interim", _folder_key(folder))
    out = workbooks.ingest_interim(
        spark, tables.read_transfers(spark, folder), tables.read_sheet_headers(spark, folder),
        posixpath.join(base, "rows"), posixpath.join(base, "quarantine"), CFG,
    )
    tables.write_table(gates.interim_gate(out), posixpath.join(base, "gate_report"))
    return out


def build_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Processed table built from the filing rows, written and read back."""
    base = fresh_path(spark, "processed", _folder_key(folder))
    processed_table.build_processed(spark, interim(spark, folder), base, CFG, enforce=False)
    return processed_table.read_processed(spark, base)


def processed_partition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The processed table after the sheets of the last two months were added to that of the first ten.

    Only the transaction periods that the added sheets touch are built anew.
    """
    table, rows = fresh_path(spark, "refresh", _folder_key(folder)), interim(spark, folder)
    processed_table.build_processed(spark, rows.where(F.col("source_month") <= 10), table, CFG)
    processed_table.refresh_processed(spark, rows, table, CFG)
    return processed_table.read_processed(spark, table)


def apartment_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.apartment_profile_report(interim(spark, folder), CFG)


def quality_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quality_profile_report(interim(spark, folder), CFG)


def model_dataset_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.model_dataset_audit(interim(spark, folder), CFG)


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Filing files arriving in ``folder`` appended to the interim table."""
    base = work_path(spark, "streams", _folder_key(folder), "ingest")
    stream = streams.read_stream(spark, folder, "transfers", S.INTERIM_SCHEMA)
    return streams.incremental_ingest(
        spark, stream, tables.read_sheet_headers(spark, folder), posixpath.join(base, "interim"),
        posixpath.join(base, "quarantine"), posixpath.join(base, "checkpoint"), CFG,
    )


def stream_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    base = work_path(spark, "streams", _folder_key(folder), "monthly_trend")
    stream = streams.read_stream(spark, folder, "transfers", S.INTERIM_SCHEMA)
    return streams.stream_monthly_trend(
        spark, stream, posixpath.join(base, "store"), posixpath.join(base, "published"), posixpath.join(base, "checkpoint"), CFG
    )


def stream_estimate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answers are written once per request and per published model: a newly
    published model starts a new answers table with its own checkpoint."""
    model, rows = _published(spark, folder)
    m = production.read_manifest(spark, _publication(folder)).first()
    tag = hashlib.sha1(f"{m['trained_at']}|{m['training_rows']}|{sorted(m['hyperparameters'].items())}".encode()).hexdigest()[:12]
    base = work_path(spark, "streams", _folder_key(folder), "estimates", tag)
    stream = streams.read_stream(spark, folder, "price_requests", S.PRICE_REQUESTS_SCHEMA)
    return streams.stream_estimate_requests(
        spark, stream, model, valid(spark, folder).select("pattern_code"), rows.select("postal_prefix"),
        posixpath.join(base, "answers"), posixpath.join(base, "checkpoint"), CFG,
    )
