"""Reading and writing the landed tables, CSV logs, fetch windows and caches."""
