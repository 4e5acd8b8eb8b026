"""A de-identified table of the patients who may be included in research."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifold.plans.document_jobs import consolidated_documents, current_home, may_enter_research
from unifold.session import cut_lineage, scratch_path

TRAITS = ("gender", "birth_decade", "postal_area")


def deidentified(docs: DataFrame, secret: str, k: int) -> DataFrame:
    """One row per eligible patient under a pseudonym, with traits that at least ``k`` of them share.

    Patients with a rarer combination of gender, birth decade and postal area are withheld.
    The pseudonym stays the same as long as ``secret`` does.
    """
    year = F.year(F.col("birthDate").cast("date"))
    rows = cut_lineage(
        docs.filter(may_enter_research()).select(
            F.sha2(F.concat(F.lit(secret), "canonical_ipp"), 256).alias("pseudonym"),
            "gender",
            (year - year % 10).alias("birth_decade"),
            F.substring(current_home()["postalCode"], 1, 2).alias("postal_area"),
        )
    )
    common = rows.groupBy(*TRAITS).count().filter(F.col("count") >= k).alias("common")
    same = reduce(and_, (F.col(f"rows.{trait}").eqNullSafe(F.col(f"common.{trait}")) for trait in TRAITS))
    return rows.alias("rows").join(common, same, "left_semi")


def write_research_extract(docs: DataFrame, path: str, secret: str, k: int) -> DataFrame:
    """Write the extract to ``path`` in place of the earlier one, and return what it holds."""
    deidentified(docs, secret, k).write.mode("overwrite").parquet(path)
    return docs.sparkSession.read.parquet(path)


def research_extract(spark: SparkSession, root: str, secret: str = "example-secret", k: int = 5) -> DataFrame:
    """Write the extract of all consolidated patients. Pass a secret of your own for real use."""
    return write_research_extract(consolidated_documents(spark, root), scratch_path(spark, "research-extract"), secret, k)
