"""Column expressions: inverse normal, tail power, null-safe correlation."""

from panelcast.functions.stats import clip, era_number, nan_to_null, pcorr, ppf, ppf_sql, spow

__all__ = ["clip", "era_number", "nan_to_null", "pcorr", "ppf", "ppf_sql", "spow"]
