"""CRM sheet exports: clinic and doctor sheets, all text, in sheet order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citaflow.session import prepare
from citaflow.sources import schemas
from citaflow.sources.tables import table_path


def _all_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_crm(spark: SparkSession, location: str, fmt: str = "parquet",
             clinics: str | None = None, doctors: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(clinic sheet, doctor sheet) with every cell as text and ``sheet_row``
    as the sheet order.  CSV exports are read with a header, multi-line
    cells and '"' escapes."""
    prepare(spark)
    clinics = clinics or table_path(location, "crm_clinic_sheet")
    doctors = doctors or table_path(location, "crm_doctor_sheet")
    if fmt == "csv":
        def load(path, schema):
            raw = (spark.read.schema(_all_text(schema)).option("header", True)
                   .option("multiLine", True).option("escape", '"').csv(path))
            return raw.withColumn("sheet_row", F.col("sheet_row").cast("bigint"))
    else:
        def load(path, schema):
            return spark.read.schema(schema).parquet(path)
    return load(clinics, schemas.CRM_CLINIC_SHEET), load(doctors, schemas.CRM_DOCTOR_SHEET)
