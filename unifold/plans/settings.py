"""Run settings shared by the patient document jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Neutral defaults for the two URIs that name the publishing institution; pass
# your own to reproduce an institution's documents.
DEFAULT_ID_SYSTEM = "https://example.org/identifiers/ipp"
DEFAULT_OPT_OUT_URL = "https://example.org/fhir/StructureDefinition/research-opposition"
DEFAULT_AS_OF = dt.date(2025, 1, 1)


@dataclass(frozen=True)
class DocumentSettings:
    """``as_of`` fixes the activity test so results never depend on the clock."""

    as_of: dt.date = DEFAULT_AS_OF
    id_system: str = DEFAULT_ID_SYSTEM
    opt_out_url: str = DEFAULT_OPT_OUT_URL
