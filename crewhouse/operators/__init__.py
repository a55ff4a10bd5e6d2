"""Business logic as DataFrame transformations, independent of files, tables and the current time."""
