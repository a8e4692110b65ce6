"""panelcast: Spark-native scoring, neutralization, blending and modelling of
era-grouped prediction panels."""

__version__ = "0.1.0"
