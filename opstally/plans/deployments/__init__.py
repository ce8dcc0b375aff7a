"""Jobs that process deployment and build requests."""
