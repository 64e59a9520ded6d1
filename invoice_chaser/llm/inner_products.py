"""Integer quantization of embeddings and exact inner products."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import floor, raise_error, transform, when

_FLOAT64_EXACT_LIMIT = 2.0**52
_INT64_SAFE_LIMIT = 2.0**62


def quantize_embedding(embedding: str | Column, scale: float) -> Column:
    """Quantize each finite element x to floor(scale * x). The job fails if a result overflows 64 bits."""

    def quantize_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return when(in_range, floor(scaled)).otherwise(
            raise_error("a scaled component overflows 64 bits")
        )

    return transform(embedding, quantize_element)


def choose_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype in which all inner products between the rows of two integer matrices are exact."""
    max_norms = [
        np.linalg.norm(matrix.astype(np.float64), axis=1).max(initial=0)
        for matrix in (left, right)
    ]
    bound = max_norms[0] * max_norms[1]
    return (
        np.float64
        if bound < _FLOAT64_EXACT_LIMIT
        else np.int64 if bound < _INT64_SAFE_LIMIT else object
    )


def compute_inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the pairwise inner products of rows as int64. Inputs must use the dtype from `choose_exact_dtype`.

    Only entries selected by `mask` are guaranteed correct. Raises `OverflowError` if one of them exceeds 64 bits.
    """
    scores = left @ right.T
    try:
        return (np.where(mask, scores, 0) if scores.dtype == object else scores).astype(
            np.int64
        )
    except OverflowError:
        raise OverflowError("an inner product overflows 64 bits") from None
