"""Data sources and sinks: tables, versioned directories, staged files and JSON maps."""
