"""tankline: cleaning, resampling, feature building and classification of tank sensor logs on Spark."""

from tankline.spec import DEFAULT_SPEC, SeriesSpec

__all__ = ["DEFAULT_SPEC", "SeriesSpec"]
