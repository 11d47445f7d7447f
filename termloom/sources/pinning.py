"""Record and validate the settings used to produce stored results."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.sources.filesystem import Location, PathLike


class SettingsMismatchError(ValueError):
    """Raised when stored results are incompatible with the job resuming from them."""


def record_or_validate_settings(
    spark: SparkSession, folder: PathLike, **settings: object
) -> None:
    """Record a hash of the folder's settings on first use, or raise if they differ from the recorded ones.

    Resuming from stored counts with a different stop word list or tokenizer would silently produce wrong
    results. Each setting is a JSON value or a DataFrame, which is compared by a checksum of its distinct rows.
    """
    digest = hashlib.sha256(
        json.dumps(settings, sort_keys=True, default=_checksum).encode()
    ).hexdigest()
    settings_folder = Location(spark, folder) / "settings"
    stored_digests = settings_folder.child_names()
    if not stored_digests:
        (settings_folder / digest).make_folder()
    elif stored_digests != [digest]:
        raise SettingsMismatchError(
            f"{folder} was made with another value for one of: {', '.join(settings)}"
        )


def _checksum(rows: DataFrame) -> int | None:
    return rows.distinct().agg(F.bit_xor(F.xxhash64(*rows.columns))).first()[0]
