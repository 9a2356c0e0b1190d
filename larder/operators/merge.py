"""Upserts, insert-only loads and change sets between keyed tables.

Both sides must have unique, non-null keys. A column missing from one side is filled with nulls.
An ``update_when`` condition references the matched target and source rows as the structs
``stored`` and ``incoming``; without a condition, every matched row is updated.

A change set has the table's columns plus ``change_type``: ``inserted`` and ``updated`` rows hold
new values, while ``deleted`` rows and ``replaced`` rows (update pre-images) hold the old values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.entities import quoted
from larder.operators.dedup import precedence_key


def differs(columns: Sequence[str], null_safe: bool = True) -> Column:
    """Build an update condition that is true when any of the columns changed.

    If ``null_safe`` is false, changes to or from null are not detected.
    """
    operator = "IS DISTINCT FROM" if null_safe else "<>"
    return F.expr(
        " OR ".join(f"stored.`{name}` {operator} incoming.`{name}`" for name in columns)
    )


def supersedes(
    tie_breakers: Sequence[str], version: str = "batch_id", newest: bool = True
) -> Column:
    """Build an update condition that is true when ``latest_by_key`` would keep the incoming row.

    This makes the result independent of arrival order. If ``newest`` is false, the ordering of
    ``earliest_by_key`` is used instead.
    """
    incoming, stored = (
        precedence_key(version, tie_breakers, newest, side)
        for side in ("incoming", "stored")
    )
    return incoming < stored


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_when: Column | bool = True,
) -> DataFrame:
    """Merge source into target and add ``merge_action``: inserted, updated, unchanged or kept."""
    target, source = _add_missing_columns(target, source), _add_missing_columns(
        source, target
    )
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("incoming"), "kept")
        .when(F.lit(update_when), "updated")
        .otherwise("unchanged")
    )
    joined_df = _join_as_structs(target, source, keys, "full").withColumn(
        "merge_action", action
    )
    merged_row = F.expr("if(merge_action IN ('inserted', 'updated'), incoming, stored)")
    return _unpack_structs(
        joined_df.withColumn("_row", merged_row), target.columns, keys, "merge_action"
    )


def upsert_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_when: Column | bool = True,
    delete_missing: bool = False,
) -> DataFrame:
    """Return the change set of an upsert.

    If ``delete_missing`` is true, target keys that are absent from the source are deleted.
    """

    def build_change(side: str, change_type: str) -> Column:
        return F.expr(f"struct({side} AS _row, '{change_type}' AS change_type)")

    target, source = _add_missing_columns(target, source), _add_missing_columns(
        source, target
    )
    changes = (
        F.when(F.isnull("stored"), F.array(build_change("incoming", "inserted")))
        .when(F.isnull("incoming"), F.array(build_change("stored", "deleted")))
        .when(
            F.lit(update_when),
            F.array(
                build_change("stored", "replaced"), build_change("incoming", "updated")
            ),
        )
    )
    joined_df = _join_as_structs(
        target, source, keys, "full" if delete_missing else "right"
    )
    return _unpack_structs(
        joined_df.select(*keys, F.inline(changes)), target.columns, keys, "change_type"
    )


def diff(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the change set from ``before`` to ``after``, with one row per changed key."""
    change_type = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("incoming"), "deleted")
        .otherwise("updated")
    )
    changed_df = (
        _join_as_structs(before, after, keys, "full")
        .filter("stored IS DISTINCT FROM incoming")
        .withColumns(
            {"_row": F.coalesce("incoming", "stored"), "change_type": change_type}
        )
    )
    return _unpack_structs(changed_df, before.columns, keys, "change_type")


def as_inserts(df: DataFrame) -> DataFrame:
    """Return a change set that marks every row as inserted."""
    return df.withColumn("change_type", F.lit("inserted"))


def is_added() -> Column:
    """Return a predicate matching the inserts and update post-images of a change set."""
    return F.col("change_type").isin("inserted", "updated")


def find_new_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target. The target may have duplicate keys."""
    target_keys_df = target.select(*keys).distinct()
    return source.join(target_keys_df, list(keys), "left_anti").select(
        *map(quoted, source.columns)
    )


def _add_missing_columns(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    missing_fields = [
        field for field in reference_df.schema if field.name not in df.columns
    ]
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_columns) if null_columns else df


def _join_as_structs(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with each side's non-key columns in a struct, null exactly when that side has no row."""
    values = F.struct(*(quoted(name) for name in target.columns if name not in keys))
    return target.select(*keys, values.alias("stored")).join(
        source.select(*keys, values.alias("incoming")), list(keys), how
    )


def _unpack_structs(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], action_column: str
) -> DataFrame:
    projection = (name if name in keys else f"_row.{quoted(name)}" for name in columns)
    return df.select(*projection, action_column)
