"""Maintenance jobs that keep Silver and Gold tables compacted, complete and up to date."""
