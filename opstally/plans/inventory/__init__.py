"""Jobs that process stack and resource snapshots."""
