"""Row-level diff between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.values import concat_matching_names


def changed_rows(
    before: DataFrame, after: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the change set from ``before`` to ``after``: one row per key that differs, with its new values.

    ``change_kind`` is 'added', 'removed' or 'changed'. For 'changed' rows, ``changed_columns`` lists the columns
    that differ. Comparisons are null-safe, and NaN equals NaN.
    """
    compare_columns = [name for name in after.columns if name not in (key, *ignore)]
    old_df = before.select(key, F.struct(*compare_columns).alias("_old"))
    joined_df = after.withColumn("_present", F.lit(True)).join(old_df, key, "full")
    diff_conditions = {
        name: f"NOT (`{name}` <=> _old.`{name}`)" for name in compare_columns
    }
    diff_df = joined_df.filter(
        " OR ".join(["_old IS NULL", "_present IS NULL", *diff_conditions.values()])
    )
    kind = (
        F.when(F.isnull("_old"), "added")
        .when(F.isnull("_present"), "removed")
        .otherwise("changed")
    )
    changed_columns = concat_matching_names(
        {name: F.expr(condition) for name, condition in diff_conditions.items()}
    )
    return diff_df.select(
        *after.columns,
        kind.alias("change_kind"),
        F.when(kind == "changed", changed_columns).alias("changed_columns"),
    )
