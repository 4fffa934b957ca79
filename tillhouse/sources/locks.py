"""Lease-based locks that coordinate concurrent readers and writers of a Parquet table.

A job creates its own lease file before checking for conflicting ones, so if two jobs race, at least
one sees the other. The job renews the file while it holds the lock and deletes it on release.
A killed job stops renewing its lease, which soon expires and is ignored.
"""

import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from enum import StrEnum

from pyspark.sql import SparkSession

from tillhouse.sources import files

WAIT_SECONDS_SETTING = "spark.tillhouse.lockWaitSeconds"
DEFAULT_WAIT_SECONDS = 3600
LEASE_SECONDS_SETTING = "spark.tillhouse.leaseSeconds"
DEFAULT_LEASE_SECONDS = 30


class LockMode(StrEnum):
    READ = "read"
    APPEND = "append"
    REWRITE = "rewrite"


# Appends only add files, so they don't affect a reader that has already listed its input files.
_CONFLICTS = {
    LockMode.READ: {LockMode.REWRITE},
    LockMode.APPEND: {LockMode.APPEND, LockMode.REWRITE},
    LockMode.REWRITE: set(LockMode),
}


class TableLockedError(RuntimeError):
    """The table is locked by another job. Retry later."""


class _Lease:
    def __init__(self, spark: SparkSession, folder: str, mode: LockMode) -> None:
        self.access = mode
        self.seconds = float(
            spark.conf.get(LEASE_SECONDS_SETTING, str(DEFAULT_LEASE_SECONDS))
        )
        self._renewed = time.monotonic()
        self.file = files.ManagedFile(spark, folder, suffix=mode)
        self._ended = threading.Event()
        self._renewer = threading.Thread(target=self._renew, daemon=True)
        self._renewer.start()

    @property
    def has_lapsed(self) -> bool:
        return time.monotonic() - self._renewed > self.seconds

    def end(self) -> None:
        self._ended.set()
        self._renewer.join()
        self.file.delete()

    def _renew(self) -> None:
        while not self._ended.wait(self.seconds / 6) and not self.has_lapsed:
            now = time.monotonic()
            self.file.touch()
            self._renewed = now


class _HeldLeases(threading.local):
    def __init__(self) -> None:
        self.by_folder: dict[str, list[_Lease]] = {}


_held_leases = _HeldLeases()


class TableLock:
    """A reentrant lock on one table. A thread is never blocked by its own leases."""

    def __init__(self, spark: SparkSession, folder: str, table_name: str) -> None:
        self._spark = spark
        self._folder = folder
        self._table_name = table_name

    @contextmanager
    def hold(self, mode: LockMode) -> Iterator[bool]:
        """Acquire the lock once no other lease conflicts, or raise `TableLockedError` on timeout.

        Yields True if the lease is new, meaning others may have written since this thread last did.
        """
        own_leases = _held_leases.by_folder.setdefault(self._folder, [])
        if any(lease.access in (mode, LockMode.REWRITE) for lease in own_leases):
            yield False
            return
        own_leases.append(self._acquire(mode, own_leases))
        try:
            yield True
        finally:
            own_leases.pop().end()

    def confirm(self) -> None:
        """Raise if one of this thread's leases has expired, as another job may now hold the lock."""
        if any(
            lease.has_lapsed for lease in _held_leases.by_folder.get(self._folder, [])
        ):
            raise TableLockedError(f"The lease on {self._table_name} has lapsed.")

    def _acquire(self, mode: LockMode, own_leases: list[_Lease]) -> _Lease:
        timeout = float(
            self._spark.conf.get(WAIT_SECONDS_SETTING, str(DEFAULT_WAIT_SECONDS))
        )
        start_time = time.monotonic()
        while True:
            lease = _Lease(self._spark, self._folder, mode)
            try:
                if not self._has_rival(lease, own_leases):
                    return lease
            except BaseException:
                lease.end()
                raise
            lease.end()
            elapsed = time.monotonic() - start_time
            if elapsed >= timeout:
                raise TableLockedError(
                    f"Can't {mode} {self._table_name}: another job is using it."
                )
            time.sleep(random.uniform(0.02, min(0.2 + elapsed / 10, 5)))

    def _has_rival(self, lease: _Lease, own_leases: list[_Lease]) -> bool:
        mtimes = files.modification_times(self._spark, self._folder)
        # Check expiry against the file system's clock, so clock skew between jobs doesn't matter.
        now = mtimes[lease.file.name]
        own_names = {held.file.name for held in (lease, *own_leases)}
        return any(
            name.rpartition(".")[2] in _CONFLICTS[lease.access]
            and now - mtime <= lease.seconds
            for name, mtime in mtimes.items()
            if name not in own_names
        )
