"""Plant-level health scores, findings and recommendations, derived from the results of other analyses."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    map_from_entries,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from heliofleet.functions.clock import truncate_to_day
from heliofleet.functions.numeric import clip, is_true, fill_null, percent
from heliofleet.operators.performance import mean_positive_pr
from heliofleet.schemas import STRING_KEYS
from heliofleet.toolkit.joins import lookup_join
from heliofleet.workspace import materialize

HEALTHY_PR = 0.85
LOW_PR = 0.75
MIN_AVAILABILITY_PCT = 80.0
MAX_CLIPPING_PCT = 5.0


def join_plant_metrics(plants: DataFrame, metric_dfs: Iterable[DataFrame]) -> DataFrame:
    """Left-join metric tables onto ``plants``. Each table must have at most one row per plant."""
    return reduce(
        lambda acc, metric_df: acc.join(metric_df, "plant_id", "left"),
        metric_dfs,
        plants,
    )


def get_quality_scores(
    availability: DataFrame, name: str = "quality_score"
) -> DataFrame:
    """Return one quality score per plant from the output of ``dataset_availability``."""
    return availability.groupBy("plant_id").agg(avg("availability_pct").alias(name))


def string_fault_days(string_days: DataFrame) -> DataFrame:
    """Count the faulty rows per plant in the output of ``string_underperformance``."""
    return string_days.groupBy("plant_id").agg(
        count_if("faulty").alias("string_fault_days")
    )


def metered_kwh() -> Column:
    """Return an aggregate over ``monthly_summary`` that sums metered energy, or is null if there is no meter."""
    return F.sum(when(col("dataset") == "meter", col("amount")))


def pr_factor(mean_monthly_pr: Column) -> Column:
    """Return PR as a percentage of ``HEALTHY_PR``, clipped to the range 0 to 100."""
    return clip(mean_monthly_pr / HEALTHY_PR * 100, 0.0, 100.0)


def health_score(*factors: Column) -> Column:
    """Return the mean of the non-null factors, or 0 if all are null."""
    non_null_count = sum(factor.isNotNull().cast("int") for factor in factors)
    return fill_null(
        try_divide(sum(fill_null(factor, 0.0) for factor in factors), non_null_count),
        0.0,
    )


def compute_plant_health_score(
    plants: DataFrame, availability: DataFrame, pr_df: DataFrame, strings: DataFrame
) -> DataFrame:
    """Score each plant from 0 to 100 using ``dataset_availability``, monthly ``plant_pr`` and ``working_strings``."""
    monthly_pr = pr_df.filter(col("resolution") == "month")
    factors = join_plant_metrics(
        plants.select("plant_id"),
        [
            get_quality_scores(availability, "availability_factor"),
            monthly_pr.groupBy("plant_id").agg(pr_factor(avg("pr")).alias("pr_factor")),
            strings.groupBy("plant_id").agg(
                percent(count_if("works"), count("*")).alias("string_factor")
            ),
        ],
    )
    return factors.withColumn(
        "health_score", health_score(*map(col, factors.columns[1:]))
    )


def compute_monthly_health(
    plants: DataFrame, summaries: DataFrame, pr_df: DataFrame, availability: DataFrame
) -> DataFrame:
    """Compute energy and PR per plant and month, with the plant's overall mean PR, availability and health score.

    Takes the outputs of ``monthly_summary``, daily and monthly ``plant_pr``, and ``dataset_availability``.
    """
    is_month = col("resolution") == "month"
    month_entry = when(is_month, struct(truncate_to_day("period_start"), "pr"))
    performance = pr_df.groupBy("plant_id").agg(
        map_from_entries(collect_list(month_entry)).alias("pr_by_month"),
        mean_positive_pr("day").alias("mean_daily_pr"),
        mean_positive_pr("month").alias("mean_monthly_pr"),
        pr_factor(avg(when(is_month, col("pr")))).alias("pr_factor"),
    )
    plant_metrics = join_plant_metrics(
        plants, [performance, get_quality_scores(availability, "availability_pct")]
    )
    monthly_energy = summaries.groupBy("plant_id", "month_start").agg(
        fill_null(metered_kwh(), 0.0).alias("energy_kwh")
    )
    return monthly_energy.join(plant_metrics, "plant_id").select(
        *monthly_energy.columns,
        try_element_at("pr_by_month", "month_start").alias("month_pr"),
        "mean_daily_pr",
        "mean_monthly_pr",
        "availability_pct",
        health_score(col("availability_pct"), col("pr_factor")).alias("health_score"),
    )


def fleet_comparison(
    plants: DataFrame,
    pr_df: DataFrame,
    availability: DataFrame,
    faults: DataFrame,
    string_days: DataFrame,
) -> DataFrame:
    """Compare all plants on daily ``plant_pr``, availability, ``summarize_faults`` counts and string fault days."""
    daily_pr_stats = (
        pr_df.filter(col("resolution") == "day")
        .groupBy("plant_id")
        .agg(
            count("*").alias("n_days"),
            avg("pr").alias("mean_pr"),
            F.min("pr").alias("min_pr"),
            F.max("pr").alias("max_pr"),
            stddev_samp("pr").alias("std_pr"),
        )
    )
    fault_counts = faults.filter(col("kind") == "all").select(
        "plant_id", col("n_periods").alias("inverter_faults")
    )
    metric_dfs = [
        daily_pr_stats,
        get_quality_scores(availability, "availability_pct"),
        fault_counts,
        string_fault_days(string_days),
    ]
    comparison = join_plant_metrics(
        plants.select("plant_id", "plant_name", "country"), metric_dfs
    )
    return comparison.fillna(0, ["n_days", "inverter_faults", "string_fault_days"])


def find_low_pr_plants(pr_df: DataFrame, threshold: float = LOW_PR) -> DataFrame:
    """Return the plants whose mean positive monthly ``plant_pr``, reported as ``amount``, is below ``threshold``."""
    return (
        pr_df.groupBy("plant_id")
        .agg(mean_positive_pr("month").alias("amount"))
        .filter(col("amount") < threshold)
    )


def find_performance_deviations(pr_df: DataFrame, string_days: DataFrame) -> DataFrame:
    """Return plant-level ``low_pr`` (severity ``high``) and ``string_faults`` (``medium``) findings with amounts."""

    def to_findings(
        rows: DataFrame, kind: str, amount_col: str, severity: str
    ) -> DataFrame:
        return rows.select(
            "plant_id",
            lit(kind).alias("kind"),
            col(amount_col).cast("double").alias("amount"),
            lit(severity).alias("severity"),
        )

    string_faults = to_findings(
        string_fault_days(string_days.filter("faulty")),
        "string_faults",
        "string_fault_days",
        "medium",
    )
    return to_findings(
        find_low_pr_plants(pr_df), "low_pr", "amount", "high"
    ).unionByName(string_faults)


def maintenance_recommendations(
    plants: DataFrame,
    quality: DataFrame,
    clipping: DataFrame,
    pr_df: DataFrame,
    string_days: DataFrame,
) -> DataFrame:
    """Build rule-based maintenance recommendations for each plant.

    Takes the outputs of ``data_quality_report``, ``clipping_shares``, ``plant_pr`` and ``string_underperformance``.
    A plant that triggers no rule gets a single ``no_issues`` row.
    """

    def to_recommendations(
        rows: DataFrame, recommendation: Column, subject: Column, amount: Column
    ) -> DataFrame:
        return rows.select(
            "plant_id",
            recommendation.alias("recommendation"),
            subject.cast("string").alias("subject"),
            amount.cast("double").alias("amount"),
        )

    low_quality = quality.filter(col("clean_pct") < MIN_AVAILABILITY_PCT)
    high_clipping = clipping.filter(col("clipped_pct") > MAX_CLIPPING_PCT)
    rule_results = [
        to_recommendations(
            low_quality,
            lit("data_quality"),
            concat_ws(".", "origin", "dataset"),
            col("clean_pct"),
        ),
        to_recommendations(
            high_clipping, lit("clipping"), col("inverter_id"), col("clipped_pct")
        ),
        to_recommendations(
            find_performance_deviations(pr_df, string_days),
            col("kind"),
            lit("plant"),
            col("amount"),
        ),
    ]
    recommendations = materialize(
        reduce(DataFrame.unionByName, rule_results), "recommendations"
    )
    healthy_plants = plants.join(
        recommendations.select("plant_id").distinct(), "plant_id", "left_anti"
    )
    matched_df = lookup_join(
        recommendations,
        plants.select("plant_id"),
        ["plant_id"],
        "left_semi",
        spread="subject",
    )
    return matched_df.unionByName(
        to_recommendations(healthy_plants, lit("no_issues"), lit("plant"), lit(None))
    )


def in_focus(
    rows: DataFrame,
    subject: str,
    plants: DataFrame,
    inverters: DataFrame,
    *,
    keep_plant_wide: bool = False
) -> DataFrame:
    """Filter to rows of ``plants`` whose inverter is in the plant's ``focus_equipment``, if that list is non-empty.

    ``subject`` is the ID column of the entity that each row describes. With ``keep_plant_wide``, rows with a null
    ``inverter_id`` apply to the whole plant and always pass the equipment filter.
    """
    with_inverter_names = lookup_join(
        rows,
        inverters.select("inverter_id", "inverter_name"),
        ["inverter_id"],
        spread=subject,
    )
    focus_df = plants.select("plant_id", "focus_equipment")
    is_in_focus = ~is_true(array_size("focus_equipment") > 0) | array_contains(
        "focus_equipment", col("inverter_name")
    )
    if keep_plant_wide:
        is_in_focus |= col("inverter_id").isNull()
    return (
        lookup_join(
            with_inverter_names, focus_df, ["plant_id"], "inner", spread=subject
        )
        .filter(is_in_focus)
        .select(*rows.columns)
    )


def build_fault_findings(
    pr_df: DataFrame,
    string_days: DataFrame,
    clipping: DataFrame,
    alarm_losses: DataFrame,
) -> DataFrame:
    """Union ``string`` (fault days), ``clipping`` and ``downtime`` findings with ``find_performance_deviations``."""

    def to_findings(
        rows: DataFrame, kind: str, subject: str, amount_col: str
    ) -> DataFrame:
        return rows.select(
            "plant_id",
            lit(kind).alias("kind"),
            col(subject).alias("subject_id"),
            col(amount_col).cast("double").alias("amount"),
            lit(None).cast("string").alias("severity"),
        )

    findings = [
        to_findings(
            string_days.filter("faulty").groupBy(*STRING_KEYS).count(),
            "string",
            "string_id",
            "count",
        ),
        to_findings(clipping, "clipping", "inverter_id", "clipped_pct"),
        to_findings(alarm_losses, "downtime", "alarm_id", "lost_wh_m2"),
        find_performance_deviations(pr_df, string_days).withColumn(
            "subject_id", col("plant_id")
        ),
    ]
    return reduce(DataFrame.unionByName, findings)
