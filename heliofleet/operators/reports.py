"""Build report tables from analysis results."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    inline,
    lit,
    map_entries,
    map_from_entries,
    median,
    stddev_samp,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from heliofleet.functions.clock import truncate_to_day, timestamp_literal
from heliofleet.workspace import materialize

# The standard title of each report section.
SECTION_TITLES = {
    "performance_ratio": "Performance_Ratio",
    "energy_yield": "Energy_Yield",
    "availability": "Availability",
    "irradiance": "Irradiance_Data",
    "temperature": "Temperature_Data",
    "faults": "Fault_Analysis",
    "string_analysis": "String_Analysis",
    "inverter_analysis": "Inverter_Analysis",
}


def union_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union the sections by name, adding each one's standard title as ``report_section``. Missing columns are null."""
    labeled_dfs = [
        df.withColumn("report_section", lit(SECTION_TITLES.get(key, key)))
        for key, df in sections.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def build_combined_report(
    sections: Mapping[str, DataFrame], report_type: str, exported_at: datetime
) -> DataFrame:
    """Union sections with columns ``plant_id, item, amount``, and add each plant's ``Summary`` and ``Metadata`` sections."""
    body = materialize(union_sections(sections), "report")
    summary = body.groupBy("plant_id", col("report_section").alias("item")).agg(
        count("amount").alias("n_values"),
        avg("amount").alias("mean_value"),
        median("amount").alias("median_value"),
        stddev_samp("amount").alias("std_value"),
        F.min("amount").alias("min_value"),
        F.max("amount").alias("max_value"),
    )
    metadata = body.select("plant_id", lit(report_type).alias("item")).distinct()
    report = body.unionByName(
        union_sections({"Summary": summary, "Metadata": metadata}),
        allowMissingColumns=True,
    )
    leading_cols = ["plant_id", "report_section"]
    other_cols = [name for name in report.columns if name not in leading_cols]
    return report.select(
        *leading_cols,
        *other_cols,
        timestamp_literal(exported_at).alias("export_timestamp"),
    )


def performance_report(
    pr_df: DataFrame,
    availability: DataFrame,
    exported_at: datetime,
    resolution: str = "day",
) -> DataFrame:
    """Build the standard PR, energy and meter availability report from ``plant_pr`` and ``channel_availability``."""
    item = truncate_to_day("period_start").cast("string").alias("item")
    resolution_filter = col("resolution") == resolution
    meter_availability = availability.filter(
        resolution_filter & (col("dataset") == "meter")
    )
    sections = {
        "performance_ratio": pr_df.filter(resolution_filter).select(
            "plant_id", item, col("pr").alias("amount")
        ),
        "energy_yield": pr_df.filter(resolution_filter).select(
            "plant_id", item, col("energy_kwh").alias("amount")
        ),
        "availability": meter_availability.groupBy("plant_id", item).agg(
            avg("availability_pct").alias("amount")
        ),
    }
    return build_combined_report(
        sections, {"day": "daily", "month": "monthly"}[resolution], exported_at
    )


def build_nested_results(statistics: DataFrame, availability: DataFrame) -> DataFrame:
    """Build one nested row per plant, with ``compute_pr_statistics`` by resolution and ``dataset_availability`` by dataset."""

    def collect_map(key: str, value: Column) -> Column:
        return map_from_entries(collect_list(struct(key, value)))

    stats_struct = struct(*statistics.drop("plant_id", "resolution").columns)
    availability_map = collect_map("dataset", col("availability_pct")).alias("overall")
    pr_by_plant = statistics.groupBy("plant_id").agg(
        collect_map("resolution", stats_struct).alias("pr")
    )
    availability_by_plant = availability.groupBy("plant_id").agg(
        struct(F.max("quality_score").alias("quality_score"), availability_map).alias(
            "availability"
        )
    )
    return pr_by_plant.join(availability_by_plant, "plant_id", "full")


def flatten_results(
    results: DataFrame, keys: Sequence[str], amount_type: str = "double"
) -> DataFrame:
    """Flatten arbitrarily nested structs, maps and arrays into one ``metric``, ``amount`` row per leaf value.

    ``metric`` is the leaf's path joined by underscores. A null leaf keeps its row, while a null struct, map or array
    produces no rows. Pass ``amount_type="string"`` if the results contain non-numeric values.
    """
    empty_array = array().cast(f"array<struct<metric: string, amount: {amount_type}>>")

    def flatten_value(value: Column, dtype: DataType, path: Column) -> Column:
        def flatten_child(name: Column, child: Column, child_dtype: DataType) -> Column:
            return flatten_value(
                child, child_dtype, concat_ws("_", path, name.cast("string"))
            )

        if isinstance(dtype, StructType):
            leaves = concat(
                empty_array,
                *[
                    flatten_child(lit(field.name), value[field.name], field.dataType)
                    for field in dtype
                ],
            )
        elif isinstance(dtype, MapType):
            entries = map_entries(value)
            leaves = flatten(
                transform(
                    entries,
                    lambda entry: flatten_child(
                        entry["key"], entry["value"], dtype.valueType
                    ),
                )
            )
        elif isinstance(dtype, ArrayType):
            leaves = flatten(
                transform(
                    value,
                    lambda element, index: flatten_child(
                        index, element, dtype.elementType
                    ),
                )
            )
        else:
            return array(
                struct(path.alias("metric"), value.cast(amount_type).alias("amount"))
            )
        return when(value.isNotNull(), leaves).otherwise(empty_array)

    leaf_arrays = [
        flatten_value(results[field.name], field.dataType, lit(field.name))
        for field in results.drop(*keys).schema
    ]
    return results.select(*keys, inline(concat(empty_array, *leaf_arrays)))


def flatten_columns(results: DataFrame) -> DataFrame:
    """Flatten nested struct fields into ``parent_child`` columns, the wide-format counterpart of ``flatten_results``."""

    def iter_leaf_columns(
        parent: DataFrame | Column, schema: StructType, prefix: str
    ) -> Iterator[Column]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(
                    parent[field.name], field.dataType, f"{prefix}{field.name}_"
                )
            else:
                yield parent[field.name].alias(prefix + field.name)

    return results.select(*iter_leaf_columns(results, results.schema, ""))
