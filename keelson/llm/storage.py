"""Intermediate tables on the storage that all executors share."""

from keelson.sources.storage import stored

__all__ = ["stored"]
