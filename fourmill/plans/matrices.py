"""Norms, column statistics and low-rank models of the tall matrices in ``matrix_rows``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from fourmill.functions.numeric import all_finite, is_finite
from fourmill.incremental.matrices import compute_drift, merge_edits
from fourmill.operators.matrix import norms, qr, spectral, summary
from fourmill.plans.outputs import open_output_store, output_path, publish_tables
from fourmill.sources.store import Dataset
from fourmill.sources.tables import SCHEMAS, read_table
from fourmill.streaming.norms import NORMS, track_norms
from fourmill.streaming.replay import replay

WIDTH = 50

# Rows with more missing cells than this are too incomplete to impute.
MAX_MISSING_CELLS = 10

NORMALIZED = Dataset(
    "normalized", "row_id bigint, col_no int, matrix_name string, val double"
)
Q_FACTORS = Dataset("q", NORMALIZED.schema)
R_FACTORS = Dataset("r", "matrix_name string, row_no int, col_no int, val double")
REJECTED_ROWS = Dataset("rejected", SCHEMAS["matrix_rows"])


def _read_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_rows")


def _read_finite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_all_rows(spark, data_dir).where(all_finite("vals"))


def _read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_all_rows(spark, data_dir).where(all_finite("vals", WIDTH))


def _read_imputable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    missing_count = size(F.filter("vals", lambda x: ~is_finite(x)))
    return _read_all_rows(spark, data_dir).where(
        (size("vals") == WIDTH)
        & ~all_finite("vals")
        & (missing_count <= MAX_MISSING_CELLS)
    )


def frobenius_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matrix's Frobenius norm, using only rows whose values are all finite."""
    return norms.frobenius_norm(_read_finite_rows(spark, data_dir), ["matrix_name"])


def row_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's sum of squares, norm and share of its matrix's squared norm."""
    return norms.row_norms(_read_finite_rows(spark, data_dir))


def matrix_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Frobenius, row-sum, column-sum and max norms of each matrix."""
    return norms.matrix_norms(_read_finite_rows(spark, data_dir))


def sampled_frobenius_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each matrix's Frobenius norm from a deterministic 10% sample of its rows."""
    return norms.sampled_norms(_read_finite_rows(spark, data_dir), fraction=0.1)


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each matrix column: invalid cell count, range, mean, standard deviation and norm."""
    return norms.column_statistics(_read_all_rows(spark, data_dir))


def normalize_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each matrix's cells scaled to unit norm and quarantine rows with invalid cells."""
    tables = {
        NORMALIZED: norms.normalize(_read_finite_rows(spark, data_dir)),
        REJECTED_ROWS: _read_all_rows(spark, data_dir).where(~all_finite("vals")),
    }
    return publish_tables(open_output_store(spark, output_dir), tables).read(NORMALIZED)


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upper triangle of the Gram matrix (A^T A) for each matrix."""
    return summary.gram_matrix(_read_complete_rows(spark, data_dir), WIDTH)


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise column correlations for each matrix to identify redundant columns."""
    return spectral.column_correlations(_read_complete_rows(spark, data_dir))


def column_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each matrix's last column on the others and return the coefficients and error."""
    return spectral.regress_last_column(_read_complete_rows(spark, data_dir))


def singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matrix's top 10 singular values and low-rank approximation errors."""
    return spectral.singular_values(_read_complete_rows(spark, data_dir))


def matrix_qr_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each matrix's thin QR decomposition, write both factors and return Q's cells."""
    q, r = qr.qr_decomposition(_read_complete_rows(spark, data_dir))
    factors = {Q_FACTORS: norms.explode_cells(q), R_FACTORS: r}
    return publish_tables(open_output_store(spark, output_dir), factors).read(Q_FACTORS)


def principal_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each matrix's top three principal components and project its rows onto them."""
    rows = _read_complete_rows(spark, data_dir)
    tables = {spectral.DIRECTIONS: spectral.principal_directions(rows)}
    components = publish_tables(open_output_store(spark, output_dir), tables).read(
        spectral.DIRECTIONS
    )
    return spectral.project(rows, components).drop("residual")


def low_rank_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's residual under its matrix's rank-3 model to detect anomalous rows."""
    rows = _read_complete_rows(spark, data_dir)
    projected = spectral.project(rows, spectral.principal_directions(rows))
    return projected.select("row_id", "matrix_name", "residual")


def matrix_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute cells with a rank-3 model in rows missing at most ``MAX_MISSING_CELLS`` values."""
    models = spectral.principal_directions(_read_complete_rows(spark, data_dir))
    return spectral.impute_cells(_read_imputable_rows(spark, data_dir), models)


def completed_frobenius_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matrix's Frobenius norm, imputing eligible rows instead of dropping them."""
    models = spectral.principal_directions(_read_complete_rows(spark, data_dir))
    imputed_rows = spectral.impute_rows(_read_imputable_rows(spark, data_dir), models)
    rows = _read_finite_rows(spark, data_dir).union(
        imputed_rows.select("row_id", "matrix_name", "completed")
    )
    return norms.frobenius_norm(rows, ["matrix_name"])


def merge_matrix_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge cell edits into the stored matrices and compute each matrix's drift."""
    store = open_output_store(spark, output_dir)
    merge_edits(
        store,
        _read_all_rows(spark, data_dir),
        read_table(spark, data_dir, "matrix_edits"),
    )
    return compute_drift(store)


def stream_frobenius_norm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the rows as a stream, maintaining a running Frobenius norm per matrix."""
    store = replay(
        _read_all_rows(spark, data_dir), track_norms, output_path(spark, output_dir)
    )
    return store.read(NORMS).drop("sum_squares")
