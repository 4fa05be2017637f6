"""Category labels, thresholds and settings for features and reports."""

from dataclasses import dataclass

LOCAL_ZONE = "America/Los_Angeles"

MICROS = 1_000_000
SLOT = 300
HOUR = 3600
DAY = 86400

READINGS, INCIDENTS, WEATHER = FEEDS = ("readings", "incidents", "weather")

# Feed category labels, in the feature vector's one-hot encoding order. Stored models depend on this order.
INCIDENT_TYPES = (
    "CONSTRUCTION",
    "SPECIAL_EVENT",
    "INCIDENT",
    "WEATHER_CONDITION",
    "ROAD_CONDITION",
)
WEATHER_CONDITIONS = (
    "Thunderstorm",
    "Drizzle",
    "Rain",
    "Snow",
    "Mist",
    "Smoke",
    "Haze",
    "Dust",
    "Fog",
    "Sand",
    "Ash",
    "Squall",
    "Tornado",
    "Clear",
    "Clouds",
)

# Incident score multiplier for each severity label.
SEVERITY_WEIGHTS = {"Minor": 1, "Moderate": 2, "Major": 3, "Severe": 4, "Unknown": 1}

# Defaults for missing feed data.
NO_INCIDENT = "None"
DEFAULT_CONDITION = "Clear"
DEFAULT_VISIBILITY = 10000
FREE_FLOW_MPH = 60.0

# Speed thresholds in mph: outliers (at or above), congestion (below), and the lower bounds of the map's colour bands.
OUTLIER_MPH = 100
CONGESTED_MPH = 40
BAND_STARTS_MPH = (30, 40, 50, 60)


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for computing features from feed rows. Durations are in seconds."""

    window_size: int = 900
    window_period: int = 300
    radius_miles: float = 10.0
    age_decay: float = 1800.0
    distance_decay_miles: float = 5.0

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if not value > 0:
                raise ValueError(f"{name} must be positive, not {value}")
        if self.window_period > self.window_size:
            raise ValueError(
                f"a window period of {self.window_period} s is longer than the size of {self.window_size} s"
            )


DEFAULT_SETTINGS = FeatureSettings()
