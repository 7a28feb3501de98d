"""Custom exceptions raised by jobs."""


class MissingInputError(FileNotFoundError):
    """A required table, representation or model does not exist."""


class InvalidInputError(ValueError):
    """An input exists but is missing required columns or records."""


class InvalidRunError(ValueError):
    """A run specifies an unknown algorithm, invalid parameters, or an input its algorithm does not support."""


class TooLargeError(ValueError):
    """Data that must fit in a single process, such as a model, exceeds its size limit."""


class ConvergenceError(ArithmeticError):
    """An iterative algorithm did not converge to the required tolerance."""
