"""Tables maintained from a CDC feed: mirrors store each key's latest version, histories its validity periods."""

from loadstone.mirror.history import History
from loadstone.mirror.refresh import Mirror, backfill_mirror, refresh_job
from loadstone.mirror.undo import undo_job, undoable

__all__ = [
    "History",
    "Mirror",
    "backfill_mirror",
    "refresh_job",
    "undo_job",
    "undoable",
]
