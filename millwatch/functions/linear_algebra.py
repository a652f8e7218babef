"""Linear algebra on small matrices of Columns, so that each row can have its own model."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, covar_samp, lit, try_divide, when

# Residual variance below this is rounding error: the variable is collinear with earlier ones.
_NEGLIGIBLE_VARIANCE = 1e-13


def covariance_matrix(cols: Sequence[str]) -> Column:
    """Aggregate the columns into their sample covariance matrix, as an array of arrays."""
    return array(
        *(
            array(*(covar_samp(*sorted([row, column])) for column in cols))
            for row in cols
        )
    )


def inverse_bilinear_form(
    left: Sequence[Column], matrix: Sequence[Sequence[Column]], right: Sequence[Column]
) -> Column:
    """Compute ``left @ inv(matrix) @ right`` for a covariance matrix by Gaussian elimination.

    Variables that depend linearly on earlier ones are skipped, so the matrix may be singular.
    """
    pivot, *covariances = matrix[0]
    inv_pivot = when(pivot > _NEGLIGIBLE_VARIANCE, try_divide(lit(1), pivot)).otherwise(
        0.0
    )
    term = left[0] * right[0] * inv_pivot
    if not covariances:
        return term

    def eliminate(vector: Sequence[Column]) -> list[Column]:
        pairs = zip(vector[1:], covariances, strict=True)
        return [
            value - covariance * inv_pivot * vector[0] for value, covariance in pairs
        ]

    schur_complement = [eliminate(row) for row in matrix[1:]]
    return term + inverse_bilinear_form(
        eliminate(left), schur_complement, eliminate(right)
    )
