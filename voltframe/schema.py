"""Column names and fixed vocabularies shared by every job."""

from __future__ import annotations

MARKET = "market_id"
METRIC = "metric_code"
VARIANT = "variant"
ENTITY = "entity_code"
DATE = "Date"
LOADED_AT = "loaded_at"

# A raw series row is identified by this key; several loads of one key are versions.
SERIES_KEY = [MARKET, METRIC, VARIANT, ENTITY, DATE]

# Entity code of system-level (whole market) rows.
SYSTEM_ENTITY = "SYS"

HOUR_PREFIX = "Values_Hour"
HOURS_PER_DAY = 24


def hour_columns(prefix: str = HOUR_PREFIX, slots: int = HOURS_PER_DAY) -> list[str]:
    """Names of the hour-slot columns: ``Values_Hour01`` .. ``Values_Hour24``."""
    return [f"{prefix}{h:02d}" for h in range(1, slots + 1)]


HOUR_COLUMNS = hour_columns()

# The fourteen model inputs, in the order the scoring service receives them.
FEATURES = [
    "generacion_sistema_daily",
    "generacion_ideal_sistema_daily",
    "perdidas_sistema_daily",
    "volumen_util_energia_sistema_daily",
    "emisiones_sistema_daily",
    "aportes_energia_sistema_daily",
    "aportes_energia_mediaHist_sistema_daily",
    "capacidad_util_energia_sistema_daily",
    "demanda_real_sistema_daily",
    "exportaciones_sistema_daily",
    "importaciones_sistema_daily",
    "precio_escasez_sistema_daily",
    "comsumo_combustible_daily",
    "disponibilidad_real_daily",
]

# The daily spot price, the model's label.
TARGET = "precio_bolsa_sistema_daily"

# Feature-table value columns in stored order (the target sits before the scarcity price).
FEATURE_TABLE_VALUES = [
    "generacion_sistema_daily",
    "generacion_ideal_sistema_daily",
    "perdidas_sistema_daily",
    "volumen_util_energia_sistema_daily",
    "emisiones_sistema_daily",
    "aportes_energia_sistema_daily",
    "aportes_energia_mediaHist_sistema_daily",
    "capacidad_util_energia_sistema_daily",
    "demanda_real_sistema_daily",
    "exportaciones_sistema_daily",
    "importaciones_sistema_daily",
    "precio_bolsa_sistema_daily",
    "precio_escasez_sistema_daily",
    "comsumo_combustible_daily",
    "disponibilidad_real_daily",
]

FEATURE_TABLE_COLUMNS = [MARKET, DATE, *FEATURE_TABLE_VALUES]

PREDICTION = "predicted_precio_bolsa_sistema_daily"
