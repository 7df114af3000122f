"""Navigational-status vocabularies and the two status-correction rules.

Report texts are the short codes of the status dictionary (Engine, Moored,
Anchor, ...). The rules correct a reported status using the vessel's speed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that mean the vessel is not under way.
STATIONARY = ["Moored", "Anchor"]
# Statuses that mean the vessel is under way (the voyage rules' moving set).
MOVING = ["Engine", "Sailing", "No command", "Restricted", "Constrained", "Reserved",
          "Reserved (HSC)", "Reserved (WIG)", "Fishing", "Power-driven pushing"]
# Vague statuses whose meaning the rules settle by speed.
VAGUE = ["No command", "Restricted", "Constrained", "Reserved", "Reserved (HSC)",
         "Reserved (WIG)", "Fishing"]
# Under way by the vessel's own means.
UNDER_WAY = ["Engine", "Sailing"]
UNKNOWN = "unknown"


def status_by_speed(status: Column, speed: Column, threshold: float = 0.5) -> Column:
    """First rule set: speed overrides the report.

    Moving or unknown reports become Engine above the threshold and Anchor at
    or below it; a stop report is kept only while the speed agrees. A null
    speed, or any other status, gives ``unknown``.
    """
    fast = speed > threshold
    return (F.when(speed.isNull(), F.lit(UNKNOWN))
            .when(status.isin(*UNDER_WAY, *VAGUE, UNKNOWN), F.when(fast, "Engine").otherwise("Anchor"))
            .when(status.isin(*STATIONARY), F.when(fast, F.lit(UNKNOWN)).otherwise(status))
            .otherwise(F.lit(UNKNOWN)))


def status_by_report(status: Column, speed: Column, threshold: float = 0.2) -> Column:
    """Second rule set: clear reports are trusted, speed settles vague ones.

    Engine and Sailing give Engine; Moored and Anchor stay; vague statuses
    become Engine above the threshold, Anchor at or below it, ``unknown``
    without a speed; anything else gives ``unknown``.
    """
    return (F.when(status.isin(*UNDER_WAY), F.lit("Engine"))
            .when(status.isin(*STATIONARY), status)
            .when(status.isin(*VAGUE), F.when(speed.isNull(), F.lit(UNKNOWN))
                  .when(speed > threshold, "Engine").otherwise("Anchor"))
            .otherwise(F.lit(UNKNOWN)))


def register_sql_functions(spark) -> None:
    """Expose both rules as SQL functions ``validate_status_by_speed(status, speed)``
    and ``validate_status_by_report(status, speed)``."""
    def q(values):
        return ", ".join("'" + v.replace("'", "''") + "'" for v in values)

    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION validate_status_by_speed(s STRING, v DOUBLE, t DOUBLE DEFAULT 0.5)
        RETURNS STRING RETURN CASE
          WHEN v IS NULL THEN 'unknown'
          WHEN s IN ({q(UNDER_WAY + VAGUE + [UNKNOWN])}) THEN CASE WHEN v > t THEN 'Engine' ELSE 'Anchor' END
          WHEN s IN ({q(STATIONARY)}) THEN CASE WHEN v > t THEN 'unknown' ELSE s END
          ELSE 'unknown' END""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION validate_status_by_report(s STRING, v DOUBLE, t DOUBLE DEFAULT 0.2)
        RETURNS STRING RETURN CASE
          WHEN s IN ({q(UNDER_WAY)}) THEN 'Engine'
          WHEN s IN ({q(STATIONARY)}) THEN s
          WHEN s IN ({q(VAGUE)}) THEN CASE WHEN v IS NULL THEN 'unknown' WHEN v > t THEN 'Engine' ELSE 'Anchor' END
          ELSE 'unknown' END""")
