"""Exceptions that abort a job."""


class JobError(Exception):
    """Base class for expected job failures. The CLI prints the message and exits with status 1."""


class IngestionError(JobError):
    """A ladder entry, request or download that the run depends on is unusable."""


class OutputExistsError(JobError):
    """The output already exists and overwrite was not requested."""


class NoDataError(JobError):
    """An input folder contains no data files."""


class NoValidMatchError(JobError):
    """No document passed validation. ``counts`` holds the record counts by outcome."""

    def __init__(self, counts: dict[str, int]):
        super().__init__(
            f"None of the {counts['raw_matches']} documents holds a valid match."
        )
        self.counts = counts


class DataTestError(JobError):
    """At least one data test found failing rows."""


class AlreadyRunningError(JobError):
    """Another run holds the lease on the same folder."""
