"""Shared helpers for model training."""

import json
import logging

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtide.storage import Location

TEST_SPLIT_MODULUS = 5

_log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return whether a post is in the test set. The split is by id, so it is stable across runs."""
    return F.col("post_id") % TEST_SPLIT_MODULUS == 0


def report(output_dir: Location, **metrics: float | None) -> None:
    """Log a model's evaluation metrics and write them to ``report.json`` in ``output_dir``."""
    metrics_json = json.dumps(metrics)
    (output_dir / "report.json").write_text(metrics_json)
    _log.info("model in %s: %s", output_dir.path, metrics_json)
