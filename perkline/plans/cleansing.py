"""Bronze to silver: enforce column types, filter to the engaged cohort and clean its hotel stays."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from perkline.operators.audits import count_rows_by_stage
from perkline.operators.cleaning import clean_stays
from perkline.operators.cohort import (
    CAMPAIGN_RULE,
    CohortRule,
    cohort_sessions,
    filter_sessions_in_period,
)
from perkline.operators.extraction import SignUpWindow
from perkline.operators.joins import semi_join
from perkline.runtime import run_in_parallel
from perkline.schemas import ID_COLUMNS, TravelTables
from perkline.sources.bronze import BronzeLayer
from perkline.sources.silver import SilverLayer

logger = logging.getLogger(__name__)


def write_silver(
    source: TravelTables,
    silver: SilverLayer,
    rule: CohortRule = CAMPAIGN_RULE,
    **source_metadata: str | None,
) -> TravelTables:
    """Overwrite silver with ``source`` filtered to the cohort, and return the tables read back from storage.

    Sessions are written first because the other tables are filtered by their user and trip IDs. The
    completion marker records the rule, ``source_metadata`` and row counts.
    """
    if source.hotels is not None:
        source = replace(source, hotels=clean_stays(source.hotels))
    pending_tables = source.present()
    sessions = silver.write_table(
        "sessions", cohort_sessions(pending_tables.pop("sessions"), rule)
    )

    def write_cohort_table(name: str) -> DataFrame:
        return silver.write_table(
            name, semi_join(pending_tables[name], sessions, ID_COLUMNS[name][0])
        )

    silver_tables = TravelTables(
        sessions=sessions,
        **run_in_parallel(silver.spark, write_cohort_table, pending_tables),
    )
    in_period = filter_sessions_in_period(source.sessions, rule)
    counts = dict(
        count_rows_by_stage(
            {"sessions_in_period": in_period, "cohort_users": silver_tables.users}
        ).collect()
    )
    silver.seal(
        list(silver_tables.present()), {"rule": repr(rule), **source_metadata, **counts}
    )
    logger.info("wrote silver to %s: %s", silver.folder, counts)
    return silver_tables


def build_silver(
    bronze: BronzeLayer,
    silver: SilverLayer,
    rule: CohortRule = CAMPAIGN_RULE,
    window: SignUpWindow | None = None,
) -> TravelTables:
    """Rebuild silver from the latest exports. Invalid lines are quarantined under ``silver/intake``.

    ``window`` is the sign-up window used to extract the exports, if known.
    """
    bronze_tables = bronze.load(f"{silver.folder}/intake").tables
    return write_silver(
        bronze_tables,
        silver,
        rule,
        dialect=_serialize_dialect(bronze),
        window=window and repr(window),
    )


def is_reusable(
    bronze: BronzeLayer,
    silver: SilverLayer,
    rule: CohortRule,
    window: SignUpWindow | None = None,
) -> bool:
    """Return whether silver is complete and was built with the same rule, dialect and, if given, window.

    A layer that was not loaded from exports is compatible with any dialect.
    """
    metadata = silver.details()
    return (
        silver.is_complete()
        and metadata.get("rule") == repr(rule)
        and metadata.get("dialect", _serialize_dialect(bronze))
        == _serialize_dialect(bronze)
        and (window is None or metadata.get("window") == repr(window))
    )


def ensure_silver(
    bronze: BronzeLayer,
    silver: SilverLayer,
    rule: CohortRule = CAMPAIGN_RULE,
    rebuild: bool = False,
) -> tuple[TravelTables, bool]:
    """Return the silver tables, building them if needed, and whether they were reused.

    A layer that passes ``is_reusable`` is returned without reading bronze, unless ``rebuild`` is set.
    """
    if rebuild or not is_reusable(bronze, silver, rule):
        return build_silver(bronze, silver, rule), False
    logger.info("reusing the silver layer in %s", silver.folder)
    return silver.read(), True


def _serialize_dialect(bronze: BronzeLayer) -> str:
    return json.dumps(asdict(bronze.dialect), sort_keys=True)
