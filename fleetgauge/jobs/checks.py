"""Row count reconciliation for jobs that move data."""


class RowCountMismatch(RuntimeError):
    """Raised when a job's output row count does not reconcile with its input."""


def require_same_count(label: str, expected: int, actual: int) -> None:
    if actual != expected:
        raise RowCountMismatch(f"{label}: expected {expected} rows, found {actual}")
