"""Check a dataset folder: ``python -m carecohort DATA_DIR OUT_DIR`` writes the findings and fails only on errors."""

from __future__ import annotations

import sys

from carecohort.plans.validation import validate_dataset
from carecohort.session import build_session


def main(data_dir: str, out_dir: str) -> int:
    """Exit status of a validation run: 1 if any finding is an error, else 0."""
    findings = validate_dataset(build_session(), data_dir, out_dir)
    findings.show(1000, truncate=False)
    return int(findings.where("check = 'verdict' AND severity = 'error'").count() > 0)


if __name__ == "__main__":
    sys.exit(main(*sys.argv[1:]))
