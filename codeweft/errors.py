"""Exception types raised by the jobs."""


class CodeweftError(Exception):
    """Base class for all codeweft errors."""


class ManifestError(CodeweftError):
    """A manifest contains a duplicate path or a file that discovery must exclude."""


class InvalidEventError(CodeweftError):
    """An event about to be published fails validation or has a duplicate id."""


class DataLossError(CodeweftError):
    """Records were deleted from a topic before the consumer read them."""


class AuditError(CodeweftError):
    """A store, snapshot or checkpoint failed a consistency check."""


def require_non_blank(**arguments: str) -> None:
    """Raise ``ValueError`` for the first argument that is missing or blank."""
    for name, value in arguments.items():
        if value is None or not value.strip():
            raise ValueError(f"{name} must not be blank")
