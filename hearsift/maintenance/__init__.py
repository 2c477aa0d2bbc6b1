"""Jobs that rewrite stored tables: deletion, cleanup and compaction.

Each job first computes its changes from a narrow projection, then scans the full rows once. The
scan needs no shuffle when there are few changes, and is skipped when there are none.
"""
