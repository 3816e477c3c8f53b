"""Case history across releases. All functions take typed release rows, including duplicates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visadocket.functions import periods
from visadocket.functions.columns import (
    all_not_null,
    null_safe_join_condition,
    stack_rows,
)
from visadocket.functions.text import normalize_text
from visadocket.operators.sequences import fill_gaps, add_previous_row
from visadocket.operators.versions import (
    KEY_TYPES,
    RELEASE_ORDER,
    latest_per_case,
    version_rank,
)
from visadocket.schema import FILING_TYPES


def get_latest_dated_versions(versions: DataFrame) -> DataFrame:
    """Return the latest dated version of each case, with its version count in ``versions``.

    ``differs`` flags cases where the default ranking would select another row. The default prefers
    undated rows, so this happens exactly when a case has both dated and undated versions.
    """
    ranked_version = F.struct(
        version_rank(undated_wins=False).alias("rank"), "case_status"
    )
    is_dated = periods.version_date().isNotNull()
    return (
        versions.select(*KEY_TYPES, *RELEASE_ORDER, "case_status")
        .distinct()
        .groupBy("case_number")
        .agg(
            F.max(ranked_version).alias("chosen"),
            F.count("*").alias("versions"),
            (F.bool_or(is_dated) & F.bool_or(~is_dated)).alias("differs"),
        )
        .select(
            "case_number",
            "chosen.rank.row_id",
            "chosen.rank.release_id",
            "chosen.case_status",
            "chosen.rank.version_date",
            "versions",
            "differs",
        )
    )


def compute_validity_intervals(versions: DataFrame) -> DataFrame:
    """Return each version that was ever current, with ``version_no`` and ``to_release_id``.

    Cases are first deduplicated to one row per release, which keeps window partitions small
    regardless of the number of duplicates.
    """
    case_window = Window.partitionBy("case_number").orderBy("release_id")
    rank = version_rank()
    return (
        latest_per_case(versions, within=["release_id"])
        .withColumn("best_so_far", F.max(rank).over(case_window))
        .filter(rank == F.col("best_so_far"))
        .drop("best_so_far")
        .withColumn("version_no", F.row_number().over(case_window))
        .withColumn("to_release_id", F.lead("release_id").over(case_window))
    )


def build_version_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history over releases for cases with a non-null case number."""
    return compute_validity_intervals(
        versions.filter(all_not_null("case_number"))
    ).select(
        "case_number",
        "version_no",
        "row_id",
        F.col("release_id").alias("from_release_id"),
        "to_release_id",
        F.isnull("to_release_id").alias("is_current"),
        "case_status",
        periods.version_date().alias("version_date"),
        "wage_rate_of_pay_from",
    )


def find_pending_changes(versions: DataFrame, stored_filings: DataFrame) -> DataFrame:
    """Return a column-level diff of the stored filings that merging ``versions`` would update.

    Columns are grouped by whether the merge would fill a null, set a value to null or change a
    value. Updates that leave every value unchanged are excluded.
    """
    rank = version_rank(()).alias("rank")
    filing = F.struct(*FILING_TYPES).alias("filing")
    target = stored_filings.select("case_number", rank, filing).alias("old")
    source = (
        latest_per_case(versions)
        .select("case_number", *RELEASE_ORDER, rank, filing)
        .alias("new")
    )
    update_condition = null_safe_join_condition("old", "new", ["case_number"]) & (
        F.col("new.rank") >= F.col("old.rank")
    )
    old_filing = F.col("old.filing")
    new_filing = F.col("new.filing")
    pairs = {
        name: (old_filing[name], new_filing[name]) for name in sorted(FILING_TYPES)
    }

    def filter_column_names(predicate: Callable[[Column, Column], Column]) -> Column:
        return F.array_compact(
            F.array(*(F.when(predicate(*pairs[name]), name) for name in pairs))
        )

    return source.join(target, update_condition & (old_filing != new_filing)).select(
        "new.case_number",
        *RELEASE_ORDER,
        filter_column_names(lambda old, new: F.isnull(old) & F.isnotnull(new)).alias(
            "filled_columns"
        ),
        filter_column_names(lambda old, new: F.isnotnull(old) & F.isnull(new)).alias(
            "cleared_columns"
        ),
        filter_column_names(lambda old, new: old != new).alias("changed_columns"),
    )


def summarize_status_transitions(versions: DataFrame) -> DataFrame:
    """Return the count, distinct cases and median elapsed days for each status transition.

    The median's aggregation buffer holds one counter per distinct day count.
    """
    dated_versions = versions.select(
        "case_number",
        periods.version_date().alias("version_date"),
        *RELEASE_ORDER,
        normalize_text("case_status").alias("status"),
    ).filter(all_not_null("case_number", "version_date"))
    from_status = F.col("previous.status")
    to_status = F.col("status")
    elapsed_days = periods.days_between("previous.version_date", "version_date")
    return (
        add_previous_row(
            dated_versions.distinct(), ["case_number"], ["version_date", *RELEASE_ORDER]
        )
        .filter(from_status != to_status)
        .groupBy(from_status.alias("from_status"), to_status.alias("to_status"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("case_number").alias("cases"),
            F.median(elapsed_days).alias("median_days"),
        )
    )


def compute_monthly_restatements(versions: DataFrame) -> DataFrame:
    """Return monthly filing counts as of each release, with the change from the previous release.

    Each version contributes +1 to its month when it becomes current and -1 when it is superseded,
    so a single pass over the cases covers every release.
    """
    month = periods.month_label(periods.filing_date()).alias("received_month")
    deltas = stack_rows(("release_id", F.lit(1)), ("to_release_id", F.lit(-1)))
    net_changes = (
        compute_validity_intervals(versions)
        .select(month, deltas.alias("release_id", "move"))
        .filter(all_not_null("received_month", "release_id"))
        .groupBy("received_month", "release_id")
        .agg(F.sum("move").alias("filings_change"))
    )
    release_ids = versions.agg(F.collect_set("release_id")).scalar()
    running_total = F.sum("filings_change").over(
        Window.partitionBy("received_month").orderBy("release_id")
    )
    return (
        fill_gaps(
            net_changes, "received_month", "release_id", "filings_change", release_ids
        )
        .select(
            "release_id",
            "received_month",
            running_total.alias("filings"),
            "filings_change",
        )
        .filter((F.col("filings") != 0) | (F.col("filings_change") != 0))
    )
