"""Generic DataFrame operators: ordered numbering, carried state, dedupe, checks, snapshots."""
