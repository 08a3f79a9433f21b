"""An exclusive write lock for jobs that share only a file system."""

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from radiolog.sources.files import Location

LEASE_SECONDS = 60.0
PATIENCE_SECONDS = 600.0
_RENEWALS_PER_LEASE = 12
_MAX_BACKOFF_SECONDS = 0.5


class WriterLock:
    """A lease-based lock. A job creates its own claim file and acquires the lock if no other is active.

    If two jobs claim concurrently, at least one sees the other and backs off. The holder renews its
    lease by touching its file, so a killed job's claim expires after `LEASE_SECONDS` and is ignored.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._thread = threading.local()

    @contextmanager
    def held(self) -> Iterator[None]:
        """Acquire the lock, or raise TimeoutError after `PATIENCE_SECONDS`. Reentrant within a thread."""
        if getattr(self._thread, "claim", None):
            yield
            return
        with closing(self._acquire()) as self._thread.claim:
            try:
                yield
            finally:
                self._thread.claim = None

    def confirm(self) -> None:
        """Raise TimeoutError if another job may have acquired the lock. Call right before a commit."""
        if self._thread.claim.has_lapsed():
            raise TimeoutError(
                f"this job stalled and lost its lock on {self.folder.parent}; run it again"
            )

    def _acquire(self) -> "_Claim":
        deadline = time.monotonic() + PATIENCE_SECONDS
        while True:
            claim = _Claim(self.folder / uuid.uuid4().hex)
            if claim.is_alone():
                claim.keep_alive()
                return claim
            claim.close()
            if time.monotonic() >= deadline:
                raise TimeoutError(
                    f"another job is writing to {self.folder.parent}; run this one again later"
                )
            time.sleep(random.uniform(0, _MAX_BACKOFF_SECONDS))


class _Claim:
    def __init__(self, file: Location):
        self._file, self._renewed_at = file, time.time()
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._renew, daemon=True)
        file.touch()

    def is_alone(self) -> bool:
        """Return whether all other claims have expired.

        Ages come from the file system's clock, so clock skew between jobs does not matter.
        """
        mtimes = self._file.parent.modification_times()
        now = mtimes.pop(self._file.name)
        return all(now - mtime > LEASE_SECONDS for mtime in mtimes.values())

    def has_lapsed(self) -> bool:
        return time.time() - self._renewed_at > LEASE_SECONDS / 2

    def keep_alive(self) -> None:
        self._renewer.start()

    def close(self) -> None:
        self._released.set()
        if self._renewer.is_alive():
            self._renewer.join()
        self._file.fs.delete(self._file.path, False)

    def _renew(self) -> None:
        while (
            not self._released.wait(LEASE_SECONDS / _RENEWALS_PER_LEASE)
            and not self.has_lapsed()
        ):
            started_at = time.time()
            self._file.touch()
            if not self.has_lapsed():
                self._renewed_at = started_at
