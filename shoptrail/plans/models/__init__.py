"""Models trained on events: predictions, recommendations, segments and forecasts."""

from datetime import datetime

# Default train/test split: models train on events before this time and are evaluated on the rest.
CUT_OFF = datetime(2025, 12, 23)
