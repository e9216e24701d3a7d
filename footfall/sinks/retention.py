"""Delete superseded table directories after a retention period that lets readers finish.

Only directories written by this process are deleted. Those from earlier runs are no longer read
once superseded, but must be cleaned up by their owner.
"""

import math
import threading
import time
from collections import defaultdict
from collections.abc import Iterable

from footfall.files import Location

# Table path -> directory written by this process -> time it was superseded (inf while active).
_replaced_at: dict[str, dict[str, float]] = defaultdict(dict)
_lock = threading.Lock()


class RetentionPolicy:
    def __init__(self, table: Location, seconds: float) -> None:
        self._table = table
        self._seconds = seconds

    def wrote(self, folder: str) -> None:
        with _lock:
            _replaced_at[self._table.path][folder] = math.inf

    def replaced(self, folders: Iterable[str]) -> None:
        """Mark ``folders`` as superseded and delete all directories whose retention has expired."""
        now = time.monotonic()
        with _lock:
            tracked = _replaced_at[self._table.path]
            tracked.update(
                {
                    folder: min(tracked[folder], now)
                    for folder in folders
                    if folder in tracked
                }
            )
            expired = [
                folder
                for folder, superseded_at in tracked.items()
                if now - superseded_at >= self._seconds
            ]
        for folder in expired:
            (self._table / folder).remove()
            # Stop tracking only after the delete succeeds, so failed deletes are retried.
            with _lock:
                tracked.pop(folder, None)
