"""Streaming jobs over claim files as they land."""

from carecohort.streaming.claims import (STREAM_CLAIM_TOTALS_BY_DAY_SQL, STREAM_VALIDATE_CLAIMS_SQL,
                                         stream_claim_totals_by_day, stream_validate_claims)

__all__ = ["stream_validate_claims", "stream_claim_totals_by_day", "STREAM_VALIDATE_CLAIMS_SQL",
           "STREAM_CLAIM_TOTALS_BY_DAY_SQL"]
