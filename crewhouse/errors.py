"""Exceptions that callers should handle separately from other failures."""


class NotReady(RuntimeError):
    """Raised when an upstream job has not finished. No partial changes were applied, so the job is safe to retry."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm reaches its iteration limit without converging."""
