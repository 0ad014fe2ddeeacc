"""Write targets for job output."""

from loadstone.targets.base import Target
from loadstone.targets.catalog import CatalogTarget
from loadstone.targets.files import LOSSLESS_CSV, FileTarget
from loadstone.targets.mutable import DeltaTarget, MutableTarget

__all__ = [
    "LOSSLESS_CSV",
    "CatalogTarget",
    "DeltaTarget",
    "FileTarget",
    "MutableTarget",
    "Target",
]
