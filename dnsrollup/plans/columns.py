"""Optimizer barriers that prevent repeated evaluation of expensive columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def with_optimizer_barrier(df: DataFrame, *col_names: str) -> DataFrame:
    """Make the named columns opaque to the optimizer and move them to the end of the schema.

    The columns pass through a single-row generator, which preserves whole-stage codegen. This
    blocks predicate pushdown on them, while filters on other columns still reach the scan.
    """
    cols_sql = ", ".join(col_names)
    return df.selectExpr(f"* EXCEPT ({cols_sql})", f"inline(array(struct({cols_sql})))")


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however many downstream filters use them.

    With a plain ``withColumns``, Catalyst inlines the whole expression into every predicate that
    references the column, so a line would be split again for each validation rule.
    """
    return with_optimizer_barrier(df.withColumns(columns), *columns)
