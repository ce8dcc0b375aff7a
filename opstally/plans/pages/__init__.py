"""Jobs that process saved billing API response pages."""
