"""Fault injection for crashing a job at a chosen write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from fleetgauge.sources.folders import Folder

CRASH_MESSAGE = "made-up crash"


@contextmanager
def crash_after_write(number: int, unfinished: bool = False) -> Iterator[None]:
    """Inject a crash after write ``number`` (1-based) and assert that the block fails with it.

    With ``unfinished``, that write leaves its data files but no ``_SUCCESS`` marker.
    """
    original_write_once = Folder.write_once
    write_counter = count(1)

    def write_then_crash(folder, name, writer, check=None):
        should_crash = next(write_counter) == number
        if should_crash and unfinished:
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            writer.save((folder / name).path)
        else:
            original_write_once(folder, name, writer, check)
        if should_crash:
            raise RuntimeError(CRASH_MESSAGE)

    with patch.object(Folder, "write_once", write_then_crash):
        with pytest.raises(Exception, match=CRASH_MESSAGE):
            yield
