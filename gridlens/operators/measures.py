"""Per-row energy arithmetic: power balance, period energy, cost, scaling.

Meters report kW and kWh; inverters report W and Wh, hence the factors of
1000. Gas volume converts to energy at 11.6 kWh per cubic metre (11.2 in the
year history, as its report always used).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAS_KWH_PER_M3 = 11.6
HISTORY_GAS_KWH_PER_M3 = 11.2


def clip_negative(c: Column) -> Column:
    """0 for negative values; null stays null (``greatest`` would turn it into 0)."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def power_balance(df: DataFrame) -> DataFrame:
    """PV, grid and consumer power (kW) and cumulative grid energy (kWh)."""
    return df.select(
        "*",
        (F.col("actual_elec_delivered") / 1000).alias("from_PV"),
        (F.col("total_elec_delivered") / 1000).alias("from_PV_cum"),
        F.col("actual_elec_used").alias("from_grid"),
        F.col("actual_elec_returned").alias("to_grid"),
    ).withColumns({
        "to_consumers": F.col("from_PV") + F.col("from_grid") - F.col("to_grid"),
        "from_grid_cum": F.col("elec_used_t1") + F.col("elec_used_t2"),
        "to_grid_cum": F.col("elec_returned_t1") + F.col("elec_returned_t2"),
    })


def period_energy(df: DataFrame) -> DataFrame:
    """Energy per period from block deltas: PV clipped at 0, grid unclipped."""
    return df.withColumns({
        "from_PV_cum": clip_negative(F.col("total_elec_delivered") / 1000),
        "from_grid_cum": F.col("elec_used_t1") + F.col("elec_used_t2"),
        "to_grid_cum": F.col("elec_returned_t1") + F.col("elec_returned_t2"),
    })


def energy_cost(import_kwh: Column, export_kwh: Column, price_import: Column,
                price_export: Column) -> Column:
    """Electricity cost; terms are added, so a feed-in credit is a negative price."""
    return import_kwh * F.coalesce(price_import, F.lit(0.0)) + export_kwh * F.coalesce(price_export, F.lit(0.0))


def gas_cost(gas_kwh: Column, price_gas: Column) -> Column:
    return gas_kwh * F.coalesce(price_gas, F.lit(0.0))


def pv_savings(pv_kwh: Column, export_kwh: Column, import_kwh: Column, price_import: Column,
               elec_cost: Column) -> Column:
    """What the electricity would have cost without PV, minus what it cost."""
    return (pv_kwh - export_kwh + import_kwh) * F.coalesce(price_import, F.lit(0.0)) - elec_cost


def scale_measures(df: DataFrame, columns: list[str], factor: float) -> DataFrame:
    """Multiply every named measure by ``factor`` (such as m3 to kWh)."""
    return df.withColumns({c: F.col(c) * F.lit(factor) for c in columns})


def select_measures(df: DataFrame, keep: list[str], measures: list[str] | None = None,
                    drop_incomplete: bool = False) -> DataFrame:
    """Keep key columns and measures; measures default to every numeric column."""
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint", "decimal")
    if measures is None:
        measures = [n for n, t in df.dtypes if n not in keep and t.split("(")[0] in numeric]
    out = df.select(*keep, *measures)
    return out.na.drop(subset=measures) if drop_incomplete else out
