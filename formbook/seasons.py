"""Detect which seasons are affected by a source change, including pedigree changes.

The pedigree is not partitioned by year and changes almost daily, as foals are registered and names
are corrected. Start features and the win model use only the sires of horses that ran, so each
season's fingerprint uses a digest of its runners' sires instead of the whole pedigree. A new foal
then invalidates nothing, and a corrected sire invalidates the seasons from that horse's debut on.
"""

from collections.abc import Collection

from pyspark.sql import SparkSession

from formbook.dataset import RacingData, compute_fingerprint
from formbook.features.cleaning import get_parentage
from formbook.functions.keys import year_partition_value
from formbook.operators.groups import build_lookup_table
from formbook.schemas import HORSE, YEAR
from formbook.sources.digests import compute_partition_digests
from formbook.storage.files import VersionLog
from formbook.storage.tables import find_changed_partitions


class SeasonFingerprints:
    """Fingerprints of each season's start feature inputs, for a folder of stored extracts.

    Sire digests are cached in ``folder``. A digest is recomputed, from two columns of its season's
    results, only when those results or the pedigree have changed.
    """

    def __init__(self, spark: SparkSession, data: RacingData, folder: str):
        self._data = data
        self._versions = VersionLog(spark, folder)

    def cumulative(self) -> dict[str, str]:
        """Map each year partition to a fingerprint of races, results and sires up to that year."""
        yearly = self._data.part_stamps("races", "results")
        sire_digests = self._sires()
        fingerprints, acc = {}, ""
        for part in sorted(yearly):
            fingerprints[part] = acc = compute_fingerprint(
                [acc, part, yearly[part], sire_digests.get(part)]
            )
        return fingerprints

    def through(self, year: int) -> str:
        """Return one fingerprint of all inputs through ``year``, independent of later years."""
        sire_digests = sorted(
            item for item in self._sires().items() if item[0] <= f"{year:04d}"
        )
        return compute_fingerprint(
            [self._data.stamp("races", "results", through=year), sire_digests]
        )

    def _sires(self) -> dict[str, str]:
        pedigree = self._data.stamp("pedigree")
        seasons = self._data.part_stamps("results")
        inputs = {
            part: compute_fingerprint([results, pedigree])
            for part, results in seasons.items()
        }
        latest = self._versions.latest()
        previous_inputs, digests = (
            (latest["inputs"], latest["digests"]) if latest else ({}, {})
        )
        if stale_parts := find_changed_partitions(previous_inputs, inputs):
            digests = {
                part: digest
                for part, digest in digests.items()
                if part not in stale_parts
            }
            digests |= self._digests(stale_parts)
            self._versions.publish({"inputs": inputs, "digests": digests}, after=latest)
        return digests

    def _digests(self, parts: Collection[str]) -> dict[str, str]:
        runners = build_lookup_table(
            self._data.in_parts("results", parts), [YEAR, HORSE]
        )
        sires = get_parentage(self._data.pedigree).select(HORSE, "sire_id").dropna()
        return compute_partition_digests(
            runners.join(sires, HORSE), year_partition_value()
        )
