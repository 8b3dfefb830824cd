"""Buffer a Python task's results until its input is fully consumed, to avoid a socket deadlock.

Input and results share one socket. If the buffers in both directions are full and the OS drops a packet, both sides
can block forever and the task hangs without an error. Reading all input before sending large results prevents this.
"""

import pickle
from collections.abc import Iterable, Iterator
from tempfile import SpooledTemporaryFile

HELD_BYTES = 16 << 20


def spool_results(results: Iterable) -> Iterator:
    """Buffer all results before yielding them, spilling to a task-local temporary file above ``HELD_BYTES``."""
    with SpooledTemporaryFile(HELD_BYTES) as spool:
        count = 0
        for result in results:
            pickle.dump(result, spool, pickle.HIGHEST_PROTOCOL)
            count += 1
        spool.seek(0)
        for _ in range(count):
            yield pickle.load(spool)
