"""Fault injection helpers that simulate a job crash at a chosen point."""

from itertools import count
from unittest.mock import patch

from tunemart.sources.filesystem import FileSystem


class Stopped(Exception):
    """Raised to simulate a job crash."""


def fail_on_nth_move(n: int, involving: str = ""):
    """Fail the n-th file move whose target path contains the given text."""
    move_counter = count(1)
    original_move = FileSystem.move

    def fail_once(fs, source, target):
        if involving in target and next(move_counter) == n:
            raise Stopped(target)
        original_move(fs, source, target)

    return patch.object(FileSystem, "move", fail_once)
