"""Versioned output folders, with one numbered subfolder per completed write.

A job writes to a hidden draft folder and publishes it by renaming it once complete. Readers see
only published folders, so they never get partial output, and a job can read from the folder it is
writing to. If concurrent writers claim the same unlabeled revision number, only one succeeds.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from gridloom.filesystem import FileSystem, base_name

# Writer options that move files at task commit instead of serially at job commit. Drafts have no
# readers, so it is safe for their output to appear incrementally.
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

_LABEL_PATTERN = r"[A-Za-z0-9_.-]*"
_REVISION_PATTERN = re.compile(rf"rev-(\d+)-?({_LABEL_PATTERN})")


class Revision(NamedTuple):
    """A published version of an output folder."""

    number: int
    label: str
    path: str


class Revisions:
    """Manages the revisions of one output folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)

    def completed(self) -> list[Revision]:
        """Return all published revisions, oldest first."""
        matches = {
            path: _REVISION_PATTERN.fullmatch(base_name(path))
            for path in self.files.children(self.root)
        }
        return sorted(
            Revision(int(match[1]), match[2], path)
            for path, match in matches.items()
            if match
        )

    def next_number(self) -> int:
        return max((revision.number for revision in self.completed()), default=0) + 1

    def publish(
        self, draft_dir: str, label: str = "", number: int | None = None
    ) -> str:
        """Publish a draft as the latest revision and return its path.

        Pass the expected ``number`` if the draft depends on the previous revision. If another
        writer has claimed that number, this raises ``FileExistsError`` and leaves the draft intact.
        """
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label has only letters, digits, '_', '.' and '-', not {label!r}"
            )
        number = number or self.next_number()
        path = f"{self.root}/rev-{number:06d}" + (f"-{label}" if label else "")
        self.files.claim(draft_dir, path)
        return path

    @contextmanager
    def drafting(self, label: str = "") -> Iterator[str]:
        """Yield a new draft path, then publish it on success or delete it on failure."""
        with self.files.temporary_folder(self.root) as draft_dir:
            yield draft_dir
            self.publish(draft_dir, label)

    def archive(self, folder: str) -> None:
        """Move all revisions except the latest to ``folder``, unchanged."""
        self.files.make_folder(folder)
        for revision in self.completed()[:-1]:
            self.files.rename(revision.path, f"{folder}/{base_name(revision.path)}")


def current_folder(spark: SparkSession, root: str) -> str:
    """Return the path of the latest revision, or ``root`` itself if it has no revisions."""
    revisions = Revisions(spark, root).completed()
    return revisions[-1].path if revisions else root
