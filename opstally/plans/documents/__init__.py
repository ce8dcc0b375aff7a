"""Jobs that process stored objects: text, manifests and certificates."""
