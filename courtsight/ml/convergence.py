"""Convergence warnings for fits that reach their iteration limit."""

from __future__ import annotations

import warnings


class NotConverged(UserWarning):
    """A fit reached its iteration limit before converging and returned its best model so far."""


def warn_not_converged(model_name: str, limit: int, param_name: str) -> None:
    """Emit a warning naming the parameter to increase. A warnings filter can make it an error."""
    message = f"{model_name} had not converged at {param_name}={limit}"
    warnings.warn(message, NotConverged, stacklevel=3)
