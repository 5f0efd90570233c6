"""Feature engineering and irradiance forecasting for fleets of photovoltaic sites, on Apache Spark."""

__version__ = "0.1.0"
