"""Bronze-to-Gold Spark analytics for e-commerce activity events."""

from shoptrail.session import build_session, configure

__all__ = ["build_session", "configure"]
