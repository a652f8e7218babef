"""Keyed joins and upserts. Key comparisons are null-safe, which keeps merges idempotent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from millwatch.operators.cleaning import keep_latest_per_key


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``."""
    return join_null_safe(left, right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``."""
    return join_null_safe(left, right.select(*keys), keys, "left_anti")


def upsert_evolving(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source``, which must have one row per key, into ``target`` with schema evolution.

    Source values overwrite the target even if they are null or older. New source columns are added
    and are null in unmatched target rows; target-only columns keep their existing values.
    """
    unmatched = anti_join(target, source, keys)
    target_only_cols = [name for name in target.columns if name not in source.columns]
    if target_only_cols:
        # Semi join first to avoid shuffling the whole target when the source is small.
        matched = semi_join(target, source, keys).select(*keys, *target_only_cols)
        source = join_null_safe(source, matched, keys, "left")
    return unmatched.unionByName(source, allowMissingColumns=True)


def upsert_fixed(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert like :func:`upsert_evolving`, but ignore columns outside the target schema."""
    return upsert_evolving(target, source, keys).select(*target.columns)


def upsert_newest(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert keeping the latest row per key, so the result is independent of load order."""
    candidates = semi_join(target, source, keys).unionByName(
        source, allowMissingColumns=True
    )
    return anti_join(target, source, keys).unionByName(
        keep_latest_per_key(candidates, keys), allowMissingColumns=True
    )


def preview_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Dry-run an upsert and report how each source row would affect ``columns``.

    ``outcome`` is inserted, updated or unchanged; ``changed_columns`` lists columns that differ.
    """
    target_row = col("_stored")
    joined = join_null_safe(
        source, target.select(*keys, struct(*columns).alias("_stored")), keys, "left"
    )
    differences = (
        when(~target_row[name].eqNullSafe(col(name)), name) for name in columns
    )
    changed_cols = when(target_row.isNotNull(), concat_ws(",", *differences))
    outcome = when(target_row.isNull(), "inserted").when(
        changed_cols == "", "unchanged"
    )
    return joined.select(
        *keys,
        outcome.otherwise("updated").alias("outcome"),
        changed_cols.alias("changed_columns"),
    )
