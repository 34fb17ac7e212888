"""Atomic commits to a folder of files, safe against crashes and concurrent reads.

Spark writes the new files to a staging folder, and a single rename commits them. The staged files
are then moved into the target, and only after that are the files they replace retired::

    <parent>/<name>/              live data, for any reader
    <parent>/_staging/<name>/     in-progress writes and the latest commit marker
    <parent>/_retired/<name>/     replaced files, for a retention policy to expire

Only writers move files, and each first finishes any interrupted commit. Readers modify nothing and
need no write permission. They read committed files from their current location.

Concurrency control is optimistic: of the writers that start from the same snapshot, at most one
commits. Writers never block each other, so a killed job leaves no stale lock.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from gasledger.folders import Folder

PATIENCE_SECONDS = 300

_PAUSE_SECONDS = 0.1
_FILES = "files"
_DISPLACED = "displaced.txt"
_CLAIMS = "_claims"
_WHOLE, _DONE = ".whole", ".done"

Result = TypeVar("Result")


class ConcurrentWriteError(RuntimeError):
    """Another job modified the folder concurrently. This job made no changes."""


@dataclass
class StagedChange:
    """A pending change: the staging folder for its new ``files``, and the files they replace.

    ``displaced`` holds paths relative to the target, or ``None`` if the whole target is replaced.
    """

    files: Folder
    displaced: Collection[str] | None = None


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a folder's files, all in ``home`` unless a commit is pending."""

    home: Folder
    arriving: Folder | None = None
    displaced: frozenset[str] = frozenset()

    def files(self) -> dict[str, str]:
        """Map each file's final path, relative to the folder, to its current location."""
        folders = filter(None, (self.home, self.arriving))
        paths = {
            name: (folder / name).path for folder in folders for name in folder.files()
        }
        return {
            name: path for name, path in paths.items() if name not in self.displaced
        }

    def paths(self, include: Callable[[str], bool] = bool) -> list[str]:
        """Return a short list of paths covering the file and partition names ``include`` accepts."""
        if self.arriving:
            return [
                path
                for name, path in self.files().items()
                if include(name.partition("/")[0])
            ]
        names = self.home.names()
        if names and all(map(include, names)):
            return [self.home.path]
        return [(self.home / name).path for name in filter(include, names)]


def _staging(target: Folder) -> Folder:
    return target.parent / "_staging" / target.name


def retired_folder(target: Folder) -> Folder:
    return target.parent / "_retired" / target.name


def staged_names(parent: Folder) -> list[str]:
    """Return the names of the folders in ``parent`` that have ever had a staged write."""
    return (parent / "_staging").names()


def _list_markers(target: Folder) -> list[Folder]:
    """List the commit markers. Each is unique, so an unchanged list means no new commit."""
    staging = _staging(target)
    return [staging / name for name in staging.names()]


def _filter_markers(markers: list[Folder], kind: str) -> list[Folder]:
    return [marker for marker in markers if marker.name.endswith(kind)]


def _read_staged_change(marker: Folder) -> StagedChange:
    manifest = (marker / _DISPLACED).text()
    return StagedChange(
        marker / _FILES, None if manifest is None else manifest.splitlines()
    )


def _get_pending_moves(target: Folder) -> dict[Folder, list[str] | None]:
    """Map each marker to its unmoved files, or ``None`` if it is done or its staged folder is gone."""
    return {
        marker: (
            (marker / _FILES).files()
            if marker.name.endswith(_WHOLE) and (marker / _FILES).exists()
            else None
        )
        for marker in _list_markers(target)
    }


def _resolve_snapshot(
    target: Folder, pending_moves: dict[Folder, list[str] | None]
) -> Snapshot:
    for change in (
        _read_staged_change(marker)
        for marker, files in pending_moves.items()
        if files is not None
    ):
        if change.displaced is None:
            return Snapshot(change.files)
        return Snapshot(target, change.files, frozenset(change.displaced))
    return Snapshot(target)


def read_consistently(target: Folder, read: Callable[[Snapshot], Result]) -> Result:
    """Call ``read`` on a consistent snapshot of the folder and return its result.

    ``read`` is retried if a writer moves files during the call. A DataFrame's file list is fixed
    when it is created, so it fails if those files are moved before it is evaluated.
    """
    deadline = time.monotonic() + PATIENCE_SECONDS
    while True:
        moves_before = _get_pending_moves(target)
        try:
            result = read(_resolve_snapshot(target, moves_before))
        except (Py4JJavaError, PySparkException):
            if _get_pending_moves(target) == moves_before:
                raise
        else:
            if _get_pending_moves(target) == moves_before:
                return result
        if time.monotonic() > deadline:
            raise ConcurrentWriteError(f"{target.path} keeps changing")
        time.sleep(_PAUSE_SECONDS)


def _try_move(source: Folder, target: Folder, source_may_return: bool = False) -> bool:
    """Move ``source`` to ``target``, returning ``False`` if another writer moved it first.

    Set ``source_may_return`` if new files can reuse the source path. In that case, only an existing
    target shows that the move already happened.
    """
    try:
        source.move_to(target)
    except (OSError, Py4JJavaError):
        if source.exists() and not (source_may_return and target.exists()):
            raise
        return False
    return True


def _move_staged_files(source: Folder, target: Folder) -> None:
    """Recursively move staged files into the target, using one rename for each new partition."""
    for name in source.names():
        if (target / name).exists():
            _move_staged_files(source / name, target / name)
        else:
            _try_move(source / name, target / name)


def _apply_commit(marker: Folder, target: Folder, done_markers: list[Folder]) -> None:
    change = _read_staged_change(marker)
    name = marker.name.removesuffix(_WHOLE)
    # Check the target before the staged files, so that target_existed can only refer to old data.
    target_existed = target.exists()
    retired = (retired_folder(target) / name).create()
    if change.displaced is not None:
        _move_staged_files(change.files, target)
        for file in change.displaced:
            if (old_file := target / file).exists():
                _try_move(old_file, retired / file.replace("/", "-"))
    elif change.files.exists():
        if target_existed:
            _try_move(target, retired / target.name, source_may_return=True)
        _try_move(change.files, target)
    for done_marker in done_markers:
        _try_move(done_marker, retired / f"_{done_marker.name}")
    _try_move(marker, marker.parent / f"{name}{_DONE}")


def finish_pending_commit(target: Folder) -> None:
    """Finish the remaining file moves of a committed change. Only writers may call this.

    The original writer may still be running and making the same moves concurrently.
    """
    markers = _list_markers(target)
    for marker in _filter_markers(markers, _WHOLE):
        try:
            _apply_commit(marker, target, _filter_markers(markers, _DONE))
        except Py4JJavaError:
            if marker.exists():
                raise


def _get_settled_markers(target: Folder) -> list[Folder]:
    """Finish all pending commits and return the resulting markers."""
    while _filter_markers(markers := _list_markers(target), _WHOLE):
        finish_pending_commit(target)
    return markers


def _try_commit(name: str, target: Folder, initial_markers: list[Folder]) -> bool:
    """Commit a staged change, returning ``False`` on a conflict with another writer.

    Each writer creates its claim before listing the others, so the later of any two sees the
    earlier. Either it retires the other writer's staging folder, which prevents that commit, or the
    other writer commits first and the changed markers reveal the conflict.
    """
    staging = _staging(target)
    claim = (staging / _CLAIMS / name).create()
    try:
        for other_name in set(claim.parent.names()) - {name}:
            _try_move(
                staging / f"_{other_name}",
                retired_folder(target).create() / f"_{other_name}",
            )
        if _list_markers(target) != initial_markers:
            return False
        return _try_move(staging / f"_{name}", staging / f"{name}{_WHOLE}")
    finally:
        claim.remove()


@contextmanager
def staged(target: Folder) -> Iterator[StagedChange]:
    """Stage a change to ``target`` and commit it if the block succeeds, unless it is a no-op.

    A folder supports one writer at a time. If another writer commits first, the data this one read
    is stale, and its change is rejected with ``ConcurrentWriteError``.
    """
    initial_markers = _get_settled_markers(target)
    name = uuid.uuid4().hex
    folder = _staging(target) / f"_{name}"
    change = StagedChange(folder / _FILES)
    conflict = ConcurrentWriteError(
        f"another job has written {target.path}; run this one again"
    )
    try:
        yield change
        if _list_markers(target) != initial_markers:
            raise conflict
        if change.displaced is not None:
            if not change.displaced and not change.files.names():
                return
            folder.write_bytes(_DISPLACED, "\n".join(change.displaced).encode())
        change.files.create()
        if not _try_commit(name, target, initial_markers):
            raise conflict
    finally:
        folder.remove()
    finish_pending_commit(target)
