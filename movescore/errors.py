"""Exceptions that fail a job with an actionable error message."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

STORAGE_FAILURES = (PySparkException, Py4JJavaError, OSError)


class JobError(RuntimeError):
    """Base class for job failures that an operator can fix."""


class ConfigError(JobError):
    """The configuration is unreadable or incomplete."""


class InputError(JobError):
    """One or more inputs are missing or lack required columns."""


class TableError(JobError):
    """Reading or writing a table failed."""


class NetworkError(JobError):
    """Reading or writing data for the given supply networks failed."""

    def __init__(self, action: str, networks: Iterable[str]):
        self.networks = sorted(networks)
        network_names = ", ".join(f"network {network!r}" for network in self.networks)
        super().__init__(f"Could not {action} of {network_names or 'all networks'}")


@contextmanager
def naming_networks(action: str, *networks: str) -> Iterator[None]:
    """Re-raise Spark or storage errors from the block as `NetworkError`."""
    try:
        yield
    except STORAGE_FAILURES as error:
        raise NetworkError(action, networks) from error


@contextmanager
def naming_table(action: str, path: str) -> Iterator[None]:
    """Re-raise Spark or storage errors from the block as `TableError`."""
    try:
        yield
    except STORAGE_FAILURES as error:
        raise TableError(f"Could not {action} the table {path}") from error
