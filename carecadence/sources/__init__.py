"""Raw-source scans, declared schemas and the table store."""
