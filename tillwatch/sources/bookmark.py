"""Progress tracking for table-to-table streams across restarts, compactions and rebuilds."""

import json
from collections.abc import Callable
from dataclasses import asdict

from tillwatch.sources.commit import Commit
from tillwatch.sources.files import Folder

_BOOKMARK_FILE = "mark.json"


class Bookmark:
    """A stream's read position in its source table.

    Spark's checkpoint tracks processed files, but cannot tell that compacted files contain the
    same rows. A new reader's starting version is therefore saved alongside the checkpoint. The
    bookmark advances after each completed run, and the next run lists only later versions.
    """

    def __init__(self, bookmark_dir: Folder, checkpoint_dir: Folder):
        self._marks = bookmark_dir
        self._planned_batches = checkpoint_dir / "sources"
        self.source_head: Callable[[], Commit | None] = lambda: None

    def open(self, source_head: Callable[[], Commit]) -> tuple[Commit, bool]:
        """Return the source commit to start from and whether its rows have already been read."""
        self.source_head = source_head
        start_commit, is_read = self._mark()
        if not is_read and not self._planned_batches.count("*/[0-9]*"):
            self._save(start_commit := source_head(), is_read=False)
        if start_commit is None:
            raise RuntimeError(
                f"{self._marks.path} is missing, but its stream has made progress"
            )
        return start_commit, is_read

    def advance(self, to: Commit) -> None:
        """Record that all source rows up to and including the given commit have been read."""
        self._save(to, is_read=True)

    def _mark(self) -> tuple[Commit | None, bool]:
        latest_id = self._marks.last_in_series(str, 0)
        if not latest_id:
            return None, False
        bookmark = json.loads((self._marks / str(latest_id)).read_text(_BOOKMARK_FILE))
        return Commit(**bookmark["commit"]), bookmark["is_read"]

    def _save(self, commit: Commit, is_read: bool) -> None:
        if self._mark() != (commit, is_read):
            with self._marks.publishing(
                str(self._marks.last_in_series(str, 0) + 1)
            ) as staging:
                staging.write_text(
                    _BOOKMARK_FILE,
                    json.dumps({"commit": asdict(commit), "is_read": is_read}),
                )
