"""Exceptions raised to prevent a job from producing a partial or unsafe result."""


class NotConverged(RuntimeError):
    """Connected components did not converge within the maximum number of passes."""


class RunStopped(RuntimeError):
    """A resumable run was asked to stop. Its progress is saved and nothing is published."""


class ErasureIncomplete(RuntimeError):
    """The cleaned link table still contains an identifier that should have been erased."""


class RowTooLarge(RuntimeError):
    """A group that must fit in a single row exceeds Spark's row size limit."""


class BatchConflict(ValueError):
    """A batch cannot be applied because another batch has its ID or the table is already at a later batch."""
