"""Clickstream analyses of shopper behaviour: sessions, funnels, carts and searches."""
