"""Split the offers table into clean rows and quarantined rows with the rule each breaks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stagewise.session import work_root
from stagewise.operators.quality import (
    annotate_offer_violations,
    clean_offers,
    quarantined_offers,
)


@dataclass
class QuarantineOutput:
    clean_path: str
    quarantine_path: str


def quarantine_offers(candidates: DataFrame, offers: DataFrame, out_dir: str) -> QuarantineOutput:
    """Write the clean offers table and the quarantined rows as Parquet under ``out_dir``.

    The checked rows are checkpointed once to the session's checkpoint
    folder, so both outputs come from one scan and one join, and a lost
    executor does not send the second write back to the source.
    """
    work_root(offers.sparkSession)
    annotated = annotate_offer_violations(candidates, offers).checkpoint(eager=True)
    clean_path = f"{out_dir}/clean_offers"
    quarantine_path = f"{out_dir}/quarantined_offers"
    clean_offers(annotated).write.mode("overwrite").parquet(clean_path)
    quarantined_offers(annotated).write.mode("overwrite").parquet(quarantine_path)
    return QuarantineOutput(clean_path, quarantine_path)
