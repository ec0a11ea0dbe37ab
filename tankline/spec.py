"""Names and fixed vocabularies shared by every job.

A `SeriesSpec` names the key, time, sensor and label columns of a reading table so
that the operators stay generic; the defaults describe the tank logger files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Cell texts read as missing values: the default missing-value tokens of the common
# CSV readers, matched exactly and case-sensitively.  The empty string is one of them.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Suffixes of the trailing features derived for every sensor, in feature-vector order
# after the sensor itself.
FEATURE_SUFFIXES = ("rm2", "rm4", "rs2", "d2")


@dataclass(frozen=True)
class SeriesSpec:
    """Column roles of a labelled multivariate series table."""

    key: str = "tank_id"
    time: str = "timestamp"
    sensors: tuple[str, ...] = ("ph", "temp_c", "turb_ntu", "ec")
    labels: tuple[str, ...] = ("water_status_label", "algae_label")
    extras: tuple[str, ...] = ("probe_fw", "note")
    order: str = "src_seq"
    missing_tokens: tuple[str, ...] = field(default=MISSING_TOKENS)

    @property
    def required(self) -> tuple[str, ...]:
        """Columns every input file must carry, in declared order."""
        return (self.time, self.key, *self.sensors, *self.labels)

    @property
    def feature_columns(self) -> list[str]:
        """The model's feature vector: per sensor, the raw mean then its trailing features."""
        cols: list[str] = []
        for s in self.sensors:
            cols.append(s)
            cols.extend(f"{s}_{suffix}" for suffix in FEATURE_SUFFIXES)
        return cols

    @property
    def derived_columns(self) -> list[str]:
        """The 16 trailing features, grouped by sensor."""
        return [f"{s}_{suffix}" for s in self.sensors for suffix in FEATURE_SUFFIXES]


DEFAULT_SPEC = SeriesSpec()

# The two classification targets and the names their saved models are stored under.
TARGETS = (
    ("water_status", "water_status_label"),
    ("algae_warning", "algae_label"),
)
