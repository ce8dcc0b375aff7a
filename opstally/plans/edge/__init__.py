"""Jobs that process the inbound request log."""
