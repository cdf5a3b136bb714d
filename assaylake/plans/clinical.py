"""Reports on cancer incidence, survival, trials and drug safety."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators.clinical import incidence, questions, safety, survival, trials
from assaylake.operators.memory.writes import final_memories
from assaylake.plans.search import search_by_bitstring
from assaylake.sources.inputs import read_table, stream_table
from assaylake.sources.tables import Warehouse
from assaylake.streaming.monitoring import SafetyAlertOutbox


def _read_current_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidence.current_cases(read_table(spark, data_dir, "cancer_cases"))


def _read_cases_and_populations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_current_cases(spark, data_dir), read_table(
        spark, data_dir, "populations"
    )


def _read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trials")


def incidence_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases per 100,000 people by country, year and cancer type."""
    return incidence.incidence_rate(*_read_cases_and_populations(spark, data_dir))


def mortality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths per 100,000 people by country, year and cancer type."""
    return incidence.mortality_rate(*_read_cases_and_populations(spark, data_dir))


def country_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's incidence with the pooled rate for each cancer type."""
    return incidence.country_comparison(*_read_cases_and_populations(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by incidence for each cancer type."""
    return incidence.top_countries(*_read_cases_and_populations(spark, data_dir))


def answer_incidence_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries for each incidence or mortality question, applying that question's filters."""
    research_questions = read_table(spark, data_dir, "research_questions")
    return questions.answer_incidence_questions(
        research_questions, *_read_cases_and_populations(spark, data_dir)
    )


def answer_trial_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest matching trials per trial question, with efficacy and safety totals across all matches."""
    trial_questions = read_table(spark, data_dir, "research_questions").filter(
        "measure = 'trials'"
    )
    return questions.answer_trial_questions(
        trial_questions,
        _read_trials(spark, data_dir),
        read_table(spark, data_dir, "adverse_events"),
    )


def age_standardized_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-standardized incidence rates by country."""
    return incidence.age_standardized_incidence(
        *_read_cases_and_populations(spark, data_dir)
    )


def demographic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual incidence by cancer type, sex and age band."""
    return incidence.demographic_trend(*_read_cases_and_populations(spark, data_dir))


def survival_5y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-year survival rate by cancer type and country."""
    return survival.survival_share(_read_current_cases(spark, data_dir))


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival at one to five years for each cancer type."""
    return survival.survival_curve(_read_current_cases(spark, data_dir))


def trials_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials by indication and phase."""
    return trials.trials_by_phase(_read_trials(spark, data_dir))


def drug_efficacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled response rate and median survival times by drug and indication."""
    return trials.drug_efficacy(_read_trials(spark, data_dir))


def pooled_hazard_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's pooled hazard ratio across trials, with a confidence interval."""
    return trials.pooled_hazard_ratio(_read_trials(spark, data_dir))


def enrollment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trial enrollment by phase and start year."""
    return trials.enrollment_summary(_read_trials(spark, data_dir))


def sponsor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trials, distinct drugs and total enrollment per sponsor."""
    return trials.sponsor_portfolio(_read_trials(spark, data_dir))


def latest_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest phase III trials for each indication and drug."""
    return trials.latest_trials(_read_trials(spark, data_dir), phase="III")


def burden_versus_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cases and deaths with trial activity by country and cancer type."""
    return trials.burden_versus_trials(
        _read_current_cases(spark, data_dir), _read_trials(spark, data_dir)
    )


def similar_compound_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trials of the compounds nearest to each query fingerprint."""
    return trials.trials_of_hits(
        search_by_bitstring(spark, data_dir).filter("rank > 0"),
        _read_trials(spark, data_dir),
    )


def remembered_focus_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest phase III trials matching the research focus in each user's long-term memory."""
    return trials.trials_in_focus(
        final_memories(read_table(spark, data_dir, "memory_ops")),
        _read_trials(spark, data_dir),
    )


def adverse_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and severe adverse events per 100 enrolled patients by drug and phase."""
    return safety.adverse_event_rates(
        _read_trials(spark, data_dir), read_table(spark, data_dir, "adverse_events")
    )


def safety_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect disproportionately reported adverse events for each drug."""
    return safety.safety_signals(
        _read_trials(spark, data_dir), read_table(spark, data_dir, "adverse_events")
    )


def stream_safety_alerts(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Process pending reports and return the alert outbox of trials with three severe adverse events in a month."""
    tables = Warehouse(spark, warehouse)
    alerts = SafetyAlertOutbox(tables, "safety_alerts")
    event_stream = stream_table(spark, data_dir, "adverse_events")
    alerts.follow(
        event_stream,
        _read_trials(spark, data_dir),
        tables.stream_checkpoint("safety_alerts"),
    ).awaitTermination()
    return alerts.read()
