"""Table readers, CSV delivery parsing and CSV exports."""
