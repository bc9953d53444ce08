"""Readers and writers: landed tables, rate sheets, registry extracts, workbooks and snapshots."""
