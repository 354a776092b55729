"""Train classifiers on labelled numeric tables and score message streams with them, on Spark."""

import logging

from rowcast.spec import HEALTH_SURVEY, FeatureSpec

__all__ = ["HEALTH_SURVEY", "FeatureSpec"]

logging.getLogger(__name__).addHandler(logging.NullHandler())
