"""Krylov solvers, chosen to minimize multiplications by the Gram matrix ``G``, each of which scans the ratings."""

import numpy as np
from pyspark.sql import DataFrame

from reelwise.models.gram import GramMatrix, Panel

MAX_PASSES = 500

# Block Lanczos settings: columns per block, and iterations between restarts.
BLOCK_WIDTH = 20
BLOCKS_KEPT = 20
# Temporary panels used by one iteration of either solver, in addition to those it retains.
WORKING_PANELS = 5


def solve(gram: GramMatrix, rhs: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Solve ``(I - G) solution = value`` by conjugate gradients and return ``(movie_id, solution)``.

    ``rhs`` must have ``(movie_id, value)`` for every movie, and all eigenvalues of ``G`` must be less than 1.
    """
    if gram.n_movies == 0:
        return rhs.selectExpr("movie_id", "value AS solution")

    def weighted_sum(*terms):
        return gram.combine(
            [panel for _, panel in terms], np.array([[weight] for weight, _ in terms])
        )

    residual = direction = gram.panel(
        rhs.selectExpr("movie_id", "array(value) AS vector")
    )
    solution = weighted_sum((0.0, residual))
    residual_sq = initial_residual_sq = gram.inner([residual], residual).item()
    for _ in range(MAX_PASSES):
        if residual_sq <= tolerance**2 * initial_residual_sq:
            return gram.table(solution).selectExpr("movie_id", "vector[0] AS solution")
        product = gram.times(direction)
        direction_sq, quadratic_form = gram.inner(
            [direction, product], direction
        ).ravel()
        step_size = residual_sq / (direction_sq - quadratic_form)
        solution = weighted_sum((1.0, solution), (step_size, direction))
        residual = weighted_sum(
            (1.0, residual), (-step_size, direction), (step_size, product)
        )
        residual_sq, previous_residual_sq = (
            gram.inner([residual], residual).item(),
            residual_sq,
        )
        direction = weighted_sum(
            (1.0, residual), (residual_sq / previous_residual_sq, direction)
        )
    raise ArithmeticError(f"no convergence in {MAX_PASSES} passes")


def compute_top_eigenvalues(
    gram: GramMatrix, start: DataFrame, k: int, tolerance: float = 1e-5
) -> np.ndarray:
    """Compute the ``k`` largest eigenvalues of ``G`` by restarted block Lanczos, in descending order and zero-padded.

    ``start`` must have a random ``vector`` of at least ``k`` elements for every ``movie_id``. ``tolerance`` bounds the
    relative residuals; the eigenvalue error is on the order of its square.
    """
    basis, projected = [_orthonormalize(gram, gram.panel(start))[0]], np.zeros((0, 0))
    for _ in range(MAX_PASSES):
        product = gram.times(basis[-1])
        coeffs = gram.inner(basis, product)
        projected = np.pad(projected, (0, coeffs.shape[1]))
        projected[:, -coeffs.shape[1] :] = coeffs
        eigenvalues, eigenvectors = (
            array[..., ::-1] for array in np.linalg.eigh(projected, UPLO="U")
        )

        # The component of the product orthogonal to the basis gives both the residuals and the next block.
        residual_block = _orthogonalize(
            gram, basis, _orthogonalize(gram, basis, product, coeffs)
        )
        noise_floor = 1e-12 * max(eigenvalues[0], 0.0)
        next_block, r_factor = _orthonormalize(gram, residual_block, noise_floor)
        residual_norms = np.linalg.norm(
            r_factor @ eigenvectors[-coeffs.shape[1] :, :k], axis=0
        )
        if np.all(residual_norms <= tolerance * np.abs(eigenvalues[:k]) + noise_floor):
            top_eigenvalues = np.where(
                eigenvalues[:k] > noise_floor, eigenvalues[:k], 0.0
            )
            return np.pad(top_eigenvalues, (0, k - len(top_eigenvalues)))
        if len(basis) < BLOCKS_KEPT:
            basis.append(next_block)
        else:
            basis, projected = [
                gram.combine(basis, eigenvectors[:, : max(k, BLOCK_WIDTH)])
            ], np.zeros((0, 0))
    raise ArithmeticError(f"no convergence in {MAX_PASSES} passes")


def _orthogonalize(
    gram: GramMatrix[Panel],
    basis: list[Panel],
    panel: Panel,
    coeffs: np.ndarray | None = None,
) -> Panel:
    """Subtract from the panel its projection onto an orthonormal basis."""
    coeffs = gram.inner(basis, panel) if coeffs is None else coeffs
    return gram.combine([*basis, panel], np.vstack([-coeffs, np.eye(coeffs.shape[1])]))


def _orthonormalize(
    gram: GramMatrix[Panel], panel: Panel, noise_floor: float = 0.0
) -> tuple[Panel, np.ndarray]:
    """Factor ``panel`` into ``Q @ R`` with orthonormal ``Q``, dropping directions with norm at most ``noise_floor``.

    The second pass corrects rounding errors from the first, which affect nearly linearly dependent columns.
    """
    r_factor = None
    for threshold in noise_floor**2, 0.0:
        eigenvalues, eigenvectors = np.linalg.eigh(gram.inner([panel], panel))
        is_significant = eigenvalues > max(threshold, 1e-14 * eigenvalues[-1])
        eigenvectors = eigenvectors[:, is_significant]
        norms = np.sqrt(eigenvalues[is_significant])
        r_factor = (
            (eigenvectors * norms).T
            if r_factor is None
            else (eigenvectors * norms).T @ r_factor
        )
        if not is_significant.any():
            break
        panel = gram.combine([panel], eigenvectors / norms)
    return panel, r_factor
