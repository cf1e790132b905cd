"""Revenue, product and audience reports built from cleaned events."""
