"""Data quality audits of landed files, arrival times and cleaned events."""
