"""Configuration, training, scoring and persistence of gradient-boosted tree irradiance models."""
