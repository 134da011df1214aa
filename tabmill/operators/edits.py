"""Apply a log of field-level edits to a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from tabmill.functions.columns import col


def build_latest_patches(
    edits_df: DataFrame, key: str, fields: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Aggregate ``(key, field_name, new_value)`` edits into one patch per key, before the target is shuffled.

    A patch has one column per field: null if the field was not edited, otherwise a struct with the ``new_value`` of
    the latest edit according to ``order_by``. The struct distinguishes "set to null" from "unchanged".
    """
    edit = struct(*map(col, order_by), "new_value")
    latest_edits = [
        F.max(when(F.col("field_name") == field, edit)).alias(field) for field in fields
    ]
    return edits_df.groupBy(col(key)).agg(*latest_edits)


def apply_patches(
    target_df: DataFrame,
    patches_df: DataFrame,
    key: str,
    status_col: str = "change_kind",
) -> DataFrame:
    """Upsert patches into a table with unique keys. Unpatched fields of inserted rows are null.

    ``status_col`` changes from ``kept`` to ``updated`` for patched rows and is set to ``inserted`` for new rows.
    Both statuses are final, so applying the same patches is idempotent.
    """
    fields = [name for name in patches_df.columns if name != key]
    patch_structs_df = patches_df.select(
        col(key), struct(*map(col, fields)).alias("_patch")
    )
    patch = F.col("_patch")
    dtypes = dict(target_df.dtypes)
    updates = {
        name: when(
            patch[name].isNotNull(), patch[name]["new_value"].cast(dtypes[name])
        ).otherwise(col(name))
        for name in fields
    }
    updates[status_col] = (
        when(col(status_col).isNull(), "inserted")
        .when(patch.isNotNull() & (col(status_col) == "kept"), "updated")
        .otherwise(col(status_col))
    )
    return (
        target_df.join(patch_structs_df, key, "full")
        .withColumns(updates)
        .select(*map(col, target_df.columns))
    )
