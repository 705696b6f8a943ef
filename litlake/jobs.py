"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (one ``<name>.parquet`` per table) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Silver tables
are built lazily from the raw tables inside each job, so every report reads
the whole raw data and its cost grows with it; Catalyst prunes what a report
does not need (for example, only network-3 result rows and municipal
targets reach the target comparison).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake import schemas
from litlake.config import DEFAULT
from litlake.plans import (
    analytics, audits, corrections, expectations, gold, groups, housekeeping, levels, models, named, profiling, publish, quality, scorecard, silver, students, volumes,
)
from litlake.plans import lake_run as lake
from litlake.session import lake_root, new_run_id
from litlake.sources import bronze, catalog
from litlake.sources.lake import point_table, write_snapshot
from litlake.sources.tables import read_catalog_tables, read_first_available, read_table, read_tables
from litlake.streaming import attainment as stream_attainment
from litlake.streaming import corrections as stream_corrections
from litlake.streaming import students as stream_students


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _indicator(spark, root, *years: int):
    """Conformed municipal results; with ``years``, only those, filtered on
    the raw year so that the filter reaches the Parquet scan."""
    raw = _read(spark, root, "municipios")
    return silver.fact_indicator_municipality(raw.where(F.col("ano").isin(*years)) if years else raw)


def _students(spark, root, *years: int):
    """Conformed students; with ``years``, the raw year filter is applied
    before conforming so it reaches the Parquet scan (row-group skipping,
    partition pruning) instead of sitting on the conformed cast."""
    raw = _read(spark, root, "alunos")
    return silver.fact_student(raw.where(F.col("ano").isin(*years)) if years else raw)


def _history(spark, root):
    return silver.target_history(
        _read(spark, root, "metas_municipios"), _read(spark, root, "metas_uf"), _read(spark, root, "metas_brasil")
    )


def _targets(spark, root):
    return silver.fact_target(_history(spark, root))


def _comparison(spark, root, *years: int):
    return silver.target_vs_result(_indicator(spark, root, *years), _targets(spark, root))


def _replaced(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a Silver table, point the catalog at the new copy in place of the
    previous one, and return it as written."""
    path = f"{lake_root(spark)}/silver/{new_run_id()}/{name}"
    write_snapshot(df, path)
    point_table(spark, f"silver.{name}", path, schema=df.schema)
    return spark.read.schema(df.schema).parquet(path)


# ---- Silver tables ---------------------------------------------------------

def dim_territory(spark: SparkSession, root: str) -> DataFrame:
    """Territory dimension from the municipal results."""
    return silver.dim_territory(_read(spark, root, "municipios"))


def dim_network(spark: SparkSession, root: str) -> DataFrame:
    """The network code dimension (a fixed code list)."""
    return silver.dim_network(spark)


def fact_indicator_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Conformed municipal results."""
    return _indicator(spark, root)


def fact_indicator_state(spark: SparkSession, root: str) -> DataFrame:
    """Conformed state results."""
    return silver.fact_indicator_state(_read(spark, root, "alfabetizacao"))


def fact_student(spark: SparkSession, root: str) -> DataFrame:
    """Conformed student tests."""
    return _students(spark, root)


def target_history(spark: SparkSession, root: str) -> DataFrame:
    """Every target vintage of the three levels in long form."""
    return _history(spark, root)


def fact_target(spark: SparkSession, root: str) -> DataFrame:
    """Targets resolved to their newest vintage."""
    return _targets(spark, root)


def target_vs_result(spark: SparkSession, root: str) -> DataFrame:
    """Municipal-network results against resolved municipal targets."""
    return _comparison(spark, root)


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Anomalous target-versus-result rows with their reason."""
    return _replaced(spark, silver.quarantine_rows(_comparison(spark, root)), "quarentena")


# ---- Reports ---------------------------------------------------------------

def attainment_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Share of comparable municipalities meeting the 2024 target per region."""
    return analytics.attainment_by_region(_comparison(spark, root, DEFAULT.first_target_year), DEFAULT.first_target_year)


def attainment_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of comparable municipalities meeting the 2024 target per state."""
    return analytics.attainment_by_state(_comparison(spark, root, DEFAULT.first_target_year), DEFAULT.first_target_year)


def band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Valid 2024 students per proximity band."""
    return analytics.band_distribution(_students(spark, root, 2024), 2024)


def furthest_from_target(spark: SparkSession, root: str) -> DataFrame:
    """The 30 comparable 2024 results furthest below target."""
    return analytics.furthest_from_target(_comparison(spark, root, 2024), 2024, DEFAULT.furthest_k)


def year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean municipal-network rate per state, 2023 against 2024."""
    return analytics.year_over_year(_indicator(spark, root, 2023, 2024), DEFAULT.municipal_network)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per reason."""
    return analytics.quarantine_summary(silver.quarantine_rows(_comparison(spark, root)))


def status_composition(spark: SparkSession, root: str) -> DataFrame:
    """Target-versus-result rows per status."""
    return analytics.status_composition(_comparison(spark, root))


def attainment_rate(spark: SparkSession, root: str) -> DataFrame:
    """Overall attainment among comparable rows."""
    return analytics.attainment_rate(_comparison(spark, root))


def weighted_rate(spark: SparkSession, root: str) -> DataFrame:
    """Naive against weighted literacy rate."""
    return analytics.weighted_rate(_students(spark, root))


def school_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-school literacy measures from microdata."""
    return analytics.school_rates(_students(spark, root))


def microdata_vs_published(spark: SparkSession, root: str) -> DataFrame:
    """Microdata rate beside the published municipal rate."""
    return analytics.microdata_vs_published(_students(spark, root), _indicator(spark, root))


def attainment_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Share of comparable municipalities meeting the 2024 target per target
    literacy level."""
    return analytics.attainment_by_level(_comparison(spark, root, DEFAULT.first_target_year), DEFAULT.first_target_year)


def microdata_vs_published_state(spark: SparkSession, root: str) -> DataFrame:
    """Microdata rate beside the published state rate, public network
    included."""
    return analytics.microdata_vs_published_state(
        _students(spark, root), silver.fact_indicator_state(_read(spark, root, "alfabetizacao")))


def required_yearly_gain(spark: SparkSession, root: str) -> DataFrame:
    """Yearly gain needed to reach the 2030 target against the gain observed
    from 2023 to 2024, per municipality."""
    return analytics.required_yearly_gain(_indicator(spark, root, 2023, 2024), _targets(spark, root),
                                          DEFAULT.municipal_network, 2024, 2030)


def near_cutoff_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Valid 2024 students just below the cutoff per municipality."""
    return analytics.near_cutoff_by_municipality(_students(spark, root, 2024), 2024)


def balanced_panel(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities with a municipal-network rate in 2023 and 2024."""
    return analytics.balanced_panel(_indicator(spark, root, 2023, 2024), DEFAULT.municipal_network)


def stalled_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """Panel municipalities per state whose rate did not rise."""
    return analytics.stalled_municipalities(analytics.balanced_panel(_indicator(spark, root, 2023, 2024)))


def dispersion_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Spread of municipal-network rates per state and year."""
    return analytics.dispersion_by_state(_indicator(spark, root), DEFAULT.municipal_network)


def indicator_with_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Conformed results flagged by published municipal target."""
    return analytics.indicator_with_coverage(_indicator(spark, root), _targets(spark, root))


def target_vs_result_state(spark: SparkSession, root: str) -> DataFrame:
    """State public-network results against resolved state targets."""
    return analytics.target_vs_result_state(
        silver.fact_indicator_state(_read(spark, root, "alfabetizacao")), _targets(spark, root)
    )


def score_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate score quartiles of valid students per state and year."""
    return analytics.score_quantiles_by_state(_students(spark, root))


def approx_distinct_students(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct students per state and year."""
    return analytics.approx_distinct_students(_students(spark, root))


def target_vs_result_national(spark: SparkSession, root: str) -> DataFrame:
    """The national rate of each year against its target and the microdata."""
    return audits.target_vs_result_national(_read(spark, root, "metas_brasil"), _targets(spark, root), _students(spark, root))


def student_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Students per pair of states in 2023 and 2024."""
    return audits.student_transitions(_students(spark, root, 2023, 2024), 2023, 2024)


def reidentification_risk(spark: SparkSession, root: str) -> DataFrame:
    """Smallest groups in which a child could be recognised."""
    return audits.reidentification_risk(_read(spark, root, "alunos"))


def published_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every published municipal value with its corrections as versions."""
    return audits.published_value_history(_read(spark, root, "municipios"), _read(spark, root, "retificacoes"))


def attainment_certainty(spark: SparkSession, root: str) -> DataFrame:
    """Municipal rates from student tests with their margin of error, against
    the year's target."""
    return students.attainment_certainty(ml_features(spark, root), _students(spark, root))


def inequality_sources(spark: SparkSession, root: str) -> DataFrame:
    """The spread of scores between regions, states, municipalities, schools
    and students, per year."""
    return students.inequality_sources(_students(spark, root))


def student_release(spark: SparkSession, root: str) -> DataFrame:
    """Student results pooled until no child can be recognised, written as a
    table without student ids."""
    return _replaced(spark, students.student_release(_students(spark, root)), "alunos_publicacao")


def disputed_values(spark: SparkSession, root: str) -> DataFrame:
    """Published values on which sources contradict each other."""
    return corrections.disputed_values(_read(spark, root, "retificacoes"))


def level_distribution_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distribution over proficiency levels, for both years."""
    return levels.level_distribution_estimate(_indicator(spark, root))


# ---- Quality rules -----------------------------------------------------------

def _territory(spark, root):
    return silver.dim_territory(_read(spark, root, "municipios"))


def rule_referential(spark: SparkSession, root: str) -> DataFrame:
    """Q1: target-versus-result rows missing from the territory dimension."""
    return quality.rule_referential(_comparison(spark, root), _territory(spark, root)).select(
        "id", "severidade", "observado", "aprovado")


def rule_id_format(spark: SparkSession, root: str) -> DataFrame:
    """Q2: municipal ids typed as text with seven characters."""
    return quality.rule_id_format(_indicator(spark, root)).select("id", "severidade", "tipo", "observado", "aprovado")


def rule_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Q3: repeated (ano, id_municipio, rede_codigo) groups."""
    return quality.rule_unique_key(_indicator(spark, root)).select("id", "severidade", "observado", "aprovado")


def rule_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Q4: territory rows without state or region."""
    return quality.rule_hierarchy(_territory(spark, root)).select("id", "severidade", "observado", "aprovado")


def rule_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Q5: raw literacy flags against the cutoff."""
    return quality.rule_cutoff(_read(spark, root, "alunos")).select(
        "id", "severidade", "observado", "testados", "aprovado")


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Q6 (warning): municipalities and years covered."""
    return quality.rule_coverage(_indicator(spark, root)).select("id", "severidade", "municipios", "anos", "aprovado")


def rule_structural_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Q7 (warning): level distribution only in 2024 rows."""
    return quality.rule_structural_nulls(_indicator(spark, root)).select("id", "severidade", "observado", "aprovado")


def rule_volume(spark: SparkSession, root: str) -> DataFrame:
    """Q8: raw and conformed municipal results have equal row counts."""
    written = _replaced(spark, _indicator(spark, root), "fato_indicador_municipio")
    return quality.rule_volume(_read(spark, root, "municipios"), written).select(
        "id", "severidade", "bronze", "silver", "aprovado")


# ---- Bronze expectations -------------------------------------------------------

def _expectation_inputs(spark, root):
    return {n: _read(spark, root, n) for n in ("municipios", "metas_municipios", "alunos")}


def expect_unique(spark: SparkSession, root: str) -> DataFrame:
    """Declared compound keys of results and targets are unique."""
    return expectations.unique_checks(_expectation_inputs(spark, root))


def expect_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Identifier and year columns have no NULL."""
    return expectations.not_null_checks(_expectation_inputs(spark, root))


def expect_between(spark: SparkSession, root: str) -> DataFrame:
    """Rates, targets and scores lie within inclusive ranges."""
    return expectations.between_checks(_expectation_inputs(spark, root))


def expect_in_parent(spark: SparkSession, root: str) -> DataFrame:
    """Target and student municipality ids occur in the results."""
    return expectations.in_parent_checks(_expectation_inputs(spark, root))


# ---- Profiling -----------------------------------------------------------------

def _raw(spark, root, names=profiling.RAW_TABLES):
    return {n: _read(spark, root, n) for n in names}


def profile_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and surplus duplicates per raw table."""
    return profiling.profile_inventory(_raw(spark, root))


def profile_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Code meanings per table and column."""
    return profiling.profile_dictionary(_read(spark, root, "dicionario"))


def profile_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct network and year values per raw table."""
    return profiling.profile_domains(_raw(spark, root, profiling.RAW_TABLES[:-1]))


def profile_vintage_drift(spark: SparkSession, root: str) -> DataFrame:
    """Targets revised between vintages."""
    return profiling.profile_vintage_drift({
        "metas_municipios": (_read(spark, root, "metas_municipios"), "id_municipio"),
        "metas_uf": (_read(spark, root, "metas_uf"), "sigla_uf"),
        "metas_brasil": (_read(spark, root, "metas_brasil"), None),
    }, DEFAULT.target_prefix)


def profile_presence_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Municipal results per year with and without level distribution."""
    return profiling.profile_presence_crosstab(_read(spark, root, "municipios"), list(DEFAULT.level_columns))


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and share of every raw column."""
    return profiling.profile_nulls(_raw(spark, root))


def profile_absent_labels(spark: SparkSession, root: str) -> DataFrame:
    """Absent students and their not-literate flags."""
    return profiling.profile_absent_labels(_read(spark, root, "alunos"))


def profile_candidate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows per candidate key."""
    return profiling.profile_candidate_keys(_raw(spark, root, profiling.RAW_TABLES[:-1]))


def key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Municipality key sets of results and targets."""
    return profiling.key_coverage_of(_read(spark, root, "municipios"), _read(spark, root, "metas_municipios"),
                                     DEFAULT.universe_size)


def key_difference(spark: SparkSession, root: str) -> DataFrame:
    """States with targets but no state result."""
    return profiling.key_difference_of(_read(spark, root, "metas_uf"), _read(spark, root, "alfabetizacao"))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """A handful of municipal result rows."""
    return profiling.preview_rows(_read(spark, root, "municipios"), 20)


def ml_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature table per municipality and year."""
    return analytics.ml_features(_indicator(spark, root), _targets(spark, root), _students(spark, root))


# ---- Models ----------------------------------------------------------------------

def _prior_features(spark, root):
    return models.prior_year_features(_indicator(spark, root, 2023), _history(spark, root), 2023, 2024)


def predict_municipal_rate(spark: SparkSession, root: str) -> DataFrame:
    """Predicted 2024 municipal-network rate for held-out municipalities."""
    panel = analytics.balanced_panel(_indicator(spark, root, 2023, 2024))
    return models.predict_rate(panel, _prior_features(spark, root))


def target_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk of missing the 2024 target for held-out municipalities."""
    return models.miss_risk(_comparison(spark, root, 2024), _prior_features(spark, root), 2024)


def vulnerability_groups(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities grouped by educational profile."""
    return groups.vulnerability_groups(ml_features(spark, root))


def intervention_priority(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities by their risk of missing the 2025 target and their size."""
    return models.intervention_priority(ml_features(spark, root), _targets(spark, root))


# ---- Lake jobs: landing, catalog, Silver, quality, exports -------------------------

def _run_folder(spark: SparkSession, kind: str) -> tuple[str, str]:
    run_id = new_run_id()
    return run_id, f"{lake_root(spark)}/{kind}/{run_id}"


def _bronze_inputs(spark, root):
    return {n: _read(spark, root, n) for n in publish.BRONZE_INPUTS}


def _written_silver(spark, bronze_tables):
    _, folder = _run_folder(spark, "silver_runs")
    return publish.written_silver(spark, bronze_tables, folder)


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the seven raw tables unchanged in Bronze and count their rows."""
    return bronze.ingest(spark, root, f"{lake_root(spark)}/bronze")


def catalog_discover(spark: SparkSession, root: str) -> DataFrame:
    """Register the project's raw tables and the corrections feed found
    under the root in the bronze database, in place, and list their
    columns."""
    return catalog.discover(spark, root, "bronze", [*schemas.BRONZE_SOURCES, "retificacoes"])


def catalog_audit(spark: SparkSession, root: str) -> DataFrame:
    """Register the seven raw tables in place, then audit the bronze
    database."""
    catalog.register_sources(spark, root, schemas.BRONZE_SOURCES)
    return catalog.audit(spark, "bronze")


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the eight Silver tables; rows of inputs and outputs."""
    return publish.build_and_write(spark, _bronze_inputs(spark, root), f"{lake_root(spark)}/silver")


def _landed(spark, bronze_root):
    return read_tables(spark, bronze_root, publish.BRONZE_INPUTS, layout="folder")


def silver_from_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Build and publish Silver from the newest landed Bronze tables."""
    return publish.build_and_write(spark, _landed(spark, bronze_root), f"{lake_root(spark)}/silver")


def gate_published(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Evaluate the quality rules on the published Silver tables."""
    published = read_catalog_tables(spark, "silver", schemas.SILVER)
    return quality.run_gate(spark, published, _landed(spark, bronze_root), f"{lake_root(spark)}/reports", raise_on_block=False)


def query_published(spark: SparkSession, name: str = "all") -> DataFrame:
    """Run saved queries on the published Silver tables."""
    return named.run_saved(spark, name, f"{lake_root(spark)}/exports")


def lake_run(spark: SparkSession, root: str) -> DataFrame:
    """Run all layers of the lake once. A blocked run is reported with its
    failed rules; ``plans.lake_run.run_lake`` fails it instead."""
    return lake.run_lake(spark, root, lake_root(spark), raise_on_block=False)


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the Gold consumption tables derived from Silver built from the
    raw tables; rows per table."""
    built = _written_silver(spark, _bronze_inputs(spark, root))
    return gold.build_gold(spark, built, f"{lake_root(spark)}/gold")


def silver_staged_publish(spark: SparkSession, root: str) -> DataFrame:
    """Stage Silver, gate it, publish only a clean run. A blocked run is
    logged and reported with publicada false; use
    ``publish.staged_publish(..., raise_on_block=True)`` to fail instead."""
    return publish.staged_publish(spark, _bronze_inputs(spark, root), lake_root(spark), raise_on_block=False)


def silver_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Build and write Silver from the raw tables, evaluate the eight rules on
    what was written and save the report. Returns the rule table;
    ``quality.run_gate`` with ``raise_on_block=True`` fails the run instead."""
    bronze_tables = _bronze_inputs(spark, root)
    built = _written_silver(spark, bronze_tables)
    return quality.run_gate(spark, built, bronze_tables, f"{lake_root(spark)}/reports", raise_on_block=False)


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Expected and observed values of all Bronze expectations and of the rules
    on Silver as written, saved as a report as well."""
    bronze_tables = _bronze_inputs(spark, root)
    built = _written_silver(spark, bronze_tables)
    return scorecard.run_scorecard(spark, built, bronze_tables, f"{lake_root(spark)}/reports")


def bronze_expectations(spark: SparkSession, root: str) -> DataFrame:
    """Run the three Bronze suites, saving definitions and results as JSON."""
    tables = {n: read_first_available(spark, [f"{root}/{n}.parquet"]) for n in ("municipios", "metas_municipios", "alunos")}
    _, out = _run_folder(spark, "expectativas")
    return expectations.run_suites(spark, tables, out)


def named_query(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish Silver once, run every saved query on it and save
    each result as CSV."""
    silver_build(spark, root)
    return query_published(spark)


def corrections_merge(spark: SparkSession, root: str) -> DataFrame:
    """Municipal results with the latest correction of each value applied."""
    merged = corrections.merge_corrections(_read(spark, root, "municipios"), _read(spark, root, "retificacoes"))
    return _replaced(spark, merged, "municipios_retificados")


def corrections_merge_targets(spark: SparkSession, root: str) -> DataFrame:
    """Municipal targets with the latest correction of each value applied
    (events of table metas_municipios, addressed by vintage, municipality
    and network text)."""
    return corrections.merge_corrections(_read(spark, root, "metas_municipios"), _read(spark, root, "retificacoes"),
                                         "metas_municipios", corrections.TARGET_ADDRESS)


def target_vs_result_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Target-versus-result after applying the corrections feed to both the
    municipal results and the municipal targets."""
    events = _read(spark, root, "retificacoes")
    results = corrections.merge_corrections(_read(spark, root, "municipios"), events)
    wide_targets = corrections.merge_corrections(_read(spark, root, "metas_municipios"), events,
                                                 "metas_municipios", corrections.TARGET_ADDRESS)
    history = silver.target_history(wide_targets, _read(spark, root, "metas_uf"), _read(spark, root, "metas_brasil"))
    return silver.target_vs_result(silver.fact_indicator_municipality(results), silver.fact_target(history))


def corrections_feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Delivery quality of the corrections feed per source and type."""
    return corrections.feed_profile(_read(spark, root, "retificacoes"))


def _stream_folder(spark: SparkSession, feed: str, root: str) -> str:
    """Where the stream over one source folder keeps its progress and output,
    the same at every call, so a later call goes on where the last one ended."""
    return f"{lake_root(spark)}/streams/{feed}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def corrections_landing(spark: SparkSession, root: str) -> DataFrame:
    """Stream the corrections feed into Bronze, each event once."""
    folders = stream_corrections.CorrectionsFolders(_stream_folder(spark, "retificacoes", root))
    stream_corrections.run_corrections_stream(spark, root, folders)
    return stream_corrections.landed_events(spark, folders)


def tidy_lake(spark: SparkSession, root: str) -> DataFrame:
    """Archive older copies of the tables that ``bronze_ingest`` landed, and
    merge the small files that ``corrections_landing`` wrote."""
    corrections = stream_corrections.CorrectionsFolders(_stream_folder(spark, "retificacoes", root))
    return housekeeping.tidy(spark, f"{lake_root(spark)}/bronze", corrections)


def stream_corrections_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stream the corrections feed into per-day counts and worst delays."""
    folders = stream_corrections.CorrectionsFolders(_stream_folder(spark, "retificacoes", root))
    stream_corrections.run_corrections_stream(spark, root, folders)
    return stream_corrections.daily_counts(spark, folders)


def stream_attainment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the corrections feed into the list of municipal results whose
    target verdict changed, and write the list as a table."""
    folders = stream_attainment.AttainmentFolders(_stream_folder(spark, "mudancas_meta", root))
    stream_attainment.run_attainment_stream(spark, root, root, folders)
    return _replaced(spark, stream_attainment.current_changes(spark, folders), "mudancas_meta")


def volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Replay the lake month by month and flag runs with implausible counts."""
    published = {n: _read(spark, root, n) for n in stream_attainment.PUBLISHED}
    return volumes.replay(spark, published, _read(spark, root, "retificacoes"), _stream_folder(spark, "volumes", root))


def stream_student_rates(spark: SparkSession, root: str) -> DataFrame:
    """Stream student files into running counts and weighted rates."""
    folders = stream_students.StudentRateFolders(_stream_folder(spark, "alunos", root))
    stream_students.run_student_stream(spark, root, folders)
    return stream_students.current_rates(spark, folders)
