"""Custom exceptions raised by jobs."""


class DataError(ValueError):
    """The input data is invalid. The job aborted before publishing any output."""


class CommitConflict(RuntimeError):
    """A concurrent writer modified data this commit depended on. Nothing was published; retry the job."""
