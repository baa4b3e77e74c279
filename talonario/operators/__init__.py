"""Relational steps the reports share: lookups, latest versions, sequence ids, child counts."""

from talonario.operators.intervals import daily_cover
from talonario.operators.lookup import band_lookup, code_names, overlapping_bands
from talonario.operators.quantiles import exact_quartiles
from talonario.operators.sequence import with_sequence_ids
from talonario.operators.versions import latest_versions

__all__ = ["band_lookup", "code_names", "daily_cover", "exact_quartiles", "latest_versions",
           "overlapping_bands", "with_sequence_ids"]
