"""Warning for iterative fits that stop before meeting their convergence criterion."""


class NotConverged(RuntimeWarning):
    """A fit reached its iteration limit before converging. Its result is usable but may not be optimal."""
