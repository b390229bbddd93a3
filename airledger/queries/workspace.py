"""Scratch lakes for individual query runs."""

import uuid

from pyspark.sql import SparkSession

from airledger.plans import bronze, layers
from airledger.runtime import create_scratch_dir
from airledger.sources.dataset import get_table_path
from airledger.sources.lake import Lake

PREFIX_SETTING = "spark.airledger.namespacePrefix"


def create_scratch_lake(
    spark: SparkSession, data_dir: str | None = None, usual_names: bool = False
) -> Lake:
    """Create a scratch lake in the shared directory.

    If ``data_dir`` is given, its tables are mounted as Bronze without being copied.

    The lake gets unique namespaces by default. With ``usual_names``, it uses the standard Bronze, Silver and Gold
    namespaces (e.g. ``flights_bronze``) instead, provided they are empty or contain only scratch tables.
    """
    mounts = (
        {table: get_table_path(data_dir, name) for name, table in bronze.TABLES.items()}
        if data_dir
        else None
    )
    lake = Lake(
        spark,
        create_scratch_dir(spark, "lake"),
        spark.conf.get(PREFIX_SETTING, "flights"),
        mounts,
        scratch=True,
    )
    if usual_names and all(
        entry.is_scratch for layer in layers.LAYERS for entry in lake.entries(layer)
    ):
        return lake
    return Lake(
        spark,
        lake.root,
        f"{lake.prefix}_scratch_{uuid.uuid4().hex[:12]}",
        mounts,
        scratch=True,
    )
