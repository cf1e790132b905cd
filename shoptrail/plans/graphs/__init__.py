"""Graph analytics on relationships between products and between user IDs."""
