"""Column expressions: JVM-side parsing, normalisation and time-grid arithmetic."""

from tankline.functions.text import normalize_label, null_missing, strip_white_space
from tankline.functions.parse import parse_sensor, parse_timestamp
from tankline.functions.timegrid import epoch_micros, floor_to_grid, from_epoch_micros

__all__ = [
    "epoch_micros",
    "floor_to_grid",
    "from_epoch_micros",
    "normalize_label",
    "null_missing",
    "parse_sensor",
    "parse_timestamp",
    "strip_white_space",
]
