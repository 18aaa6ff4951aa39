"""Incremental updates to stored matrices from a feed of cell-level edits."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from fourmill.functions.numeric import is_finite
from fourmill.incremental.deliveries import apply_new_batches
from fourmill.operators.matrix.norms import explode_cells
from fourmill.operators.skew import Measured, join_lookup, materialize_and_measure
from fourmill.sources.store import Change, Dataset, Store
from fourmill.sources.tables import SCHEMAS


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    latest = expr("max(struct(edited_at, edit_id, new_val)) AS latest")
    return (
        edits.groupBy("row_id", "col_no")
        .agg(latest)
        .select("row_id", "col_no", "latest.*")
    )


ORIGINALS = Dataset("originals", f"{SCHEMAS['matrix_rows']}, cell_count int")
EDITS = Dataset(
    "edits",
    "row_id bigint, col_no int, edited_at timestamp, edit_id bigint, new_val double",
    _get_latest_edits,
)
INVALID_EDITS = Dataset("rejected", f"{SCHEMAS['matrix_edits']}, reason string")

# ``old_vals`` is null for a row that was never edited.
MATRICES = Dataset(
    "matrices", f"{SCHEMAS['matrix_rows']}, old_vals array<double>, edited_cells int"
)


def merge_edits(store: Store, matrix_rows: DataFrame, edits: DataFrame) -> None:
    """Merge new edits into ``MATRICES``. ``matrix_rows`` is read only for the initial load.

    Each batch is validated and merged to keep the latest edit per cell, which only requires reading
    the batch and the row lengths. The wide matrix rows are rewritten once, after the last batch.
    """
    if ORIGINALS.name not in store.parts:
        originals_df = matrix_rows.selectExpr(
            "*", "coalesce(array_size(vals), 0) AS cell_count"
        )
        with store.change() as change:
            change.replace(ORIGINALS, originals_df)

    @cache
    def get_row_lengths() -> Measured:
        return materialize_and_measure(
            store.read(ORIGINALS).select("row_id", "cell_count")
        )

    reason = (
        when(expr("cell_count IS NULL"), "no such row")
        .when(expr("col_no NOT BETWEEN 1 AND cell_count"), "no such column")
        .when(~is_finite("new_val"), "the value is not finite")
    )

    def apply_batch(change: Change, batch_df: DataFrame, _: int) -> None:
        validated_df = join_lookup(
            batch_df, get_row_lengths(), "row_id", "left"
        ).withColumn("reason", reason)
        is_valid = isnull("reason")
        change.add(
            {
                EDITS: validated_df.where(is_valid),
                INVALID_EDITS: validated_df.where(~is_valid),
            }
        )

    apply_new_batches(store, edits, apply_batch)
    applied_batches = store.notes.get("deliveries", [])
    if store.notes.get("rewritten_for") != applied_batches:
        with store.change() as change:
            change.replace(
                MATRICES, _apply_edits(store.read(ORIGINALS), store.read(EDITS))
            )
            change.notes["rewritten_for"] = list(applied_batches)


def _apply_edits(matrix_rows: DataFrame, edits: DataFrame) -> DataFrame:
    # There is at most one edit per cell, so the map size is bounded by the row length.
    edits_by_row = edits.groupBy("row_id").agg(
        expr("map_from_entries(collect_list(struct(col_no, new_val))) AS edits")
    )
    return matrix_rows.join(edits_by_row, "row_id", "left").selectExpr(
        "row_id",
        "matrix_name",
        "if(edits IS NULL, vals, transform(vals, (x, i) -> coalesce(edits[i + 1], x))) AS vals",
        "if(edits IS NULL, NULL, vals) AS old_vals",
        "if(edits IS NULL, 0, size(edits)) AS edited_cells",
    )


def compute_drift(store: Store) -> DataFrame:
    """Compute each matrix's Frobenius norm before and after edits, and the norm of the difference.

    Null, NaN and infinite cells are treated as 0.
    """
    cells = explode_cells(store.read(MATRICES), keep_empty=True)
    old = expr("if(old_vals IS NULL, val, old_vals[col_no - 1])")
    new = col("val")
    before, after = (when(is_finite(cell), cell).otherwise(0.0) for cell in (old, new))
    return (
        cells.withColumns({"before": before, "after": after})
        .groupBy("matrix_name")
        .agg(
            expr("sum(if(col_no = 1, edited_cells, 0)) AS edited_cells"),
            expr("sqrt(sum(before * before)) AS norm_before"),
            expr("sqrt(sum(after * after)) AS norm_after"),
            expr("sqrt(sum((after - before) * (after - before))) AS change_norm"),
        )
    )
