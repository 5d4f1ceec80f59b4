"""File-based leases for mutual exclusion between processes."""

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from itertools import count
from threading import Event

from varve.sources.locations import Location

_RENEWALS_PER_TTL = 10


@contextmanager
def lease(folder: Location, ttl: timedelta = timedelta(minutes=10)) -> Iterator[bool]:
    """Try to acquire the lease, yielding True on success and False for as long as another caller holds it.

    The holder renews its lock file in the background; a renewal failure is raised when the block exits. A lock file
    not renewed within ``ttl`` is considered stale. It is skipped, and callers compete for the next numbered file.
    """

    def renew_until_stopped() -> None:
        while not stop_event.wait(ttl.total_seconds() / _RENEWALS_PER_TTL):
            lock_file.touch()

    expiry_cutoff = time.time() - ttl.total_seconds()
    stop_event = Event()
    candidates = (folder / f"{number}.lease" for number in count())
    lock_file = next(
        candidate
        for candidate in candidates
        if not candidate.written_before(expiry_cutoff)
    )
    with lock_file.claim() as acquired, ThreadPoolExecutor(1) as pool:
        if not acquired:
            yield False
            return
        renewal_future = pool.submit(renew_until_stopped)
        try:
            yield True
        finally:
            stop_event.set()
        renewal_future.result()
