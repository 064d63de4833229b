"""Damped Newton steps for a small L2-regularized logistic regression; runs inside tasks.

Coefficients start with the intercept, which is not penalized.
"""

from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-6
MAX_STEPS = 100


class Search(NamedTuple):
    """The best ``coefficients`` so far, their ``objective``, and the ``step`` to try from them."""

    coefficients: np.ndarray
    objective: float
    step: np.ndarray

    @property
    def converged(self) -> bool:
        """Whether the next step is too small to matter."""
        return bool(np.abs(self.step).max() < TOLERANCE)

    def advance(
        self, loss: float, gradient: np.ndarray, hessian: np.ndarray, c: float
    ) -> "Search":
        """Go on, given the summed log loss and its derivatives at ``coefficients + step``.

        A step that made the objective worse is tried again at half its length.
        """
        trial = self.coefficients + self.step
        penalized = np.arange(len(trial)) > 0
        objective = c * loss + trial[1:] @ trial[1:] / 2
        if objective > self.objective * (1 + 1e-12):
            return self._replace(step=self.step / 2)
        step = np.linalg.solve(
            c * hessian + np.diag(penalized), -c * gradient - trial * penalized
        )
        return Search(trial, objective, step)


def minimize(features: np.ndarray, labels: np.ndarray, c: float) -> Search:
    """Run the search to the optimum on rows that fit in memory; raises if it is not reached."""
    design = np.column_stack([np.ones(len(labels)), features])
    search = Search(np.zeros(design.shape[1]), np.inf, np.zeros(design.shape[1]))
    for _ in range(MAX_STEPS):
        margins = design @ (search.coefficients + search.step)
        normalizers = np.logaddexp(0, margins)
        chances = np.exp(margins - normalizers)
        loss = (normalizers - labels * margins).sum()
        hessian = (design.T * (chances * (1 - chances))) @ design
        search = search.advance(loss, design.T @ (chances - labels), hessian, c)
        if search.converged:
            return search
    raise ArithmeticError(f"the fit did not converge in {MAX_STEPS} steps")
