"""Parquet tables of labelled examples, addressed by folder and table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column roles of the example tables this library works on.
OCCUPANCY_FEATURES = ("temperature", "humidity", "light", "co2", "humidity_ratio")
WINE_FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
COLLISION_FEATURES = (
    "lepton_1_pt",
    "lepton_1_eta",
    "lepton_1_phi",
    "lepton_2_pt",
    "lepton_2_eta",
    "lepton_2_phi",
    "missing_energy_magnitude",
    "missing_energy_phi",
    "met_rel",
    "axial_met",
    "m_r",
    "m_tr_2",
    "r",
    "mt2",
    "s_r",
    "m_delta_r",
    "dphi_r_b",
    "cos_theta_r1",
)
WEATHER_ATTRIBUTES = ("sky", "wind", "humidity", "temperature")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))
