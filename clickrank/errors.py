"""Exception type for invalid input."""


class InputError(ValueError):
    """Raised when a file, column, label or setting is missing or invalid. The message names it."""
