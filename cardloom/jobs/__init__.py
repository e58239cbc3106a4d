"""Jobs that write data: loads, imports, merges, layouts, published reports and dashboards.

If a job's target directory is optional, omitting it performs a trial run in temporary storage.
"""

import logging

log = logging.getLogger(__name__)


def report(subject: str, **metrics) -> dict:
    """Log job metrics and return them so they can be stored as table metadata."""
    log.info(
        "%s: %s",
        subject,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return metrics
