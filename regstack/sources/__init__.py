"""Readers for bronze tables, landed archives and written tables, and the table sink."""

from regstack.sources.bronze import Bronze, latest_reference, read_bronze
from regstack.sources.tables import Lakehouse, checkpoint_dir, run_workspace

__all__ = ["Bronze", "Lakehouse", "checkpoint_dir", "latest_reference", "read_bronze", "run_workspace"]
