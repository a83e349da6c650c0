"""Diff scenarios against their model's baseline or against an earlier version."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from gridloom.operators.joins import join_lookup
from gridloom.operators.relational import prefix_keys_with_hash
from gridloom.store.documents import COORDINATES, unpack_entries


def compare_scenarios(documents: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Return each scenario's ``added``, ``removed`` or ``changed`` entries versus the baseline.

    Both sides are deduplicated by coordinates, keeping the last entry.
    """
    is_baseline = col("scenario") == baseline
    entries_df = unpack_entries(documents).withColumn("is_old", is_baseline)
    scenarios_df = (
        documents.filter(~is_baseline).select("model_name", "scenario").distinct()
    )
    baseline_df = entries_df.filter("is_old").drop("scenario")
    combined_df = entries_df.filter("NOT is_old").unionByName(
        join_lookup(baseline_df, scenarios_df, ["model_name"], ["doc_id", "place"])
    )
    return _diff_entries(combined_df)


def compare_versions(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Diff the old and new documents of each scenario; see :func:`compare_scenarios`."""
    old_entries = unpack_entries(old_docs).withColumn("is_old", lit(True))
    return _diff_entries(
        old_entries.unionByName(
            unpack_entries(new_docs).withColumn("is_old", lit(False))
        )
    )


def _diff_entries(combined_df: DataFrame) -> DataFrame:
    key_columns = ["model_name", "scenario", "doc_name", *COORDINATES]
    diff_df = combined_df.groupBy(*prefix_keys_with_hash(key_columns)).agg(
        expr("bool_and(is_old) AS only_old"),
        expr("bool_and(NOT is_old) AS only_new"),
        expr("max_by(val, struct(doc_id, place)) FILTER (WHERE is_old) AS old_val"),
        expr("max_by(val, struct(doc_id, place)) FILTER (WHERE NOT is_old) AS new_val"),
    )
    outcome_sql = """CASE WHEN only_new THEN 'added' WHEN only_old THEN 'removed'
                      WHEN old_val IS DISTINCT FROM new_val THEN 'changed' END AS outcome"""
    return diff_df.selectExpr(*key_columns, outcome_sql, "old_val", "new_val").filter(
        "outcome IS NOT NULL"
    )
