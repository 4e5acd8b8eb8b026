"""Research opt-out jobs: current status, history, conflicts and arrival delays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifold.functions.codes import recode_opposition
from unifold.functions.dates import parse_mixed_date
from unifold.operators.identity import crosswalk
from unifold.plans.patients import extension_entry, opposition_answers, opposition_status
from unifold.plans.settings import DEFAULT_OPT_OUT_URL
from unifold.sources.tables import OPPOSITION, REGISTRY, read_table
from unifold.functions import reference_sql as _r

DEFAULT_STATUS_DAY = dt.date(2024, 6, 30)
LATE_AFTER_DAYS = 30


def _answers(spark: SparkSession, root: str) -> DataFrame:
    return opposition_answers(read_table(spark, root, OPPOSITION), crosswalk(read_table(spark, root, REGISTRY)))


def current_opposition(spark: SparkSession, root: str) -> DataFrame:
    """Each canonical id's current research answer and its collection date."""
    return opposition_status(_answers(spark, root))


def opposition_extensions(spark: SparkSession, root: str, opt_out_url: str = DEFAULT_OPT_OUT_URL) -> DataFrame:
    """The document extension carrying each canonical id's known answer (null when unknown)."""
    status = opposition_status(_answers(spark, root))
    return status.select("canonical_ipp", extension_entry(opt_out_url).alias("extension"))


def opposition_known_on(spark: SparkSession, root: str, day=DEFAULT_STATUS_DAY) -> DataFrame:
    """Each canonical id's answer as known at the end of ``day``.

    Only answers collected by ``day`` and landed before the next midnight count,
    so answers that arrive late never rewrite an earlier day.
    """
    day_col = F.lit(day).cast("date")
    answers = _answers(spark, root).filter(
        (F.col("collection_date") <= day_col)
        & (F.col("loaded_at") < F.date_add(day_col, 1).cast("timestamp_ntz"))
    )
    return opposition_status(answers)


def _daily_answers(spark: SparkSession, root: str) -> DataFrame:
    """One known answer per canonical id and collection day; opting out wins the day."""
    return (
        _answers(spark, root)
        .filter(F.col("research_opposition").isNotNull() & F.col("collection_date").isNotNull())
        .groupBy("canonical_ipp", "collection_date")
        .agg(F.bool_or("research_opposition").alias("answer"))
    )


def opposition_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every day on which a patient's known answer differs from their previous answer day.

    Answers are reduced to one per id and day first, so the per-id window holds
    at most one row per calendar day.
    """
    daily = _daily_answers(spark, root)
    previous = F.lag("answer").over(Window.partitionBy("canonical_ipp").orderBy("collection_date"))
    return (
        daily.withColumn("from_value", previous)
        .filter(F.col("from_value").isNotNull() & (F.col("from_value") != F.col("answer")))
        .select(
            "canonical_ipp",
            F.col("collection_date").alias("change_date"),
            "from_value",
            F.col("answer").alias("to_value"),
        )
    )


def opposition_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Canonical ids that answered both yes and no on the same collection day."""
    answers = _answers(spark, root).filter(F.col("collection_date").isNotNull())
    return (
        answers.groupBy("canonical_ipp", "collection_date")
        .agg(
            F.count_if(F.col("research_opposition")).alias("n_true"),
            F.count_if(~F.col("research_opposition")).alias("n_false"),
        )
        .filter((F.col("n_true") > 0) & (F.col("n_false") > 0))
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How many days answers take to land, by collection month."""
    rows = read_table(spark, root, OPPOSITION).select(
        parse_mixed_date("date_recueil").alias("collection_date"), "loaded_at"
    ).filter(F.col("collection_date").isNotNull())
    delay = F.datediff(F.to_date(F.col("loaded_at")), F.col("collection_date"))
    return (
        rows.withColumn("delay_days", delay)
        .groupBy(F.trunc(F.col("collection_date"), "month").alias("collection_month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay_days") > LATE_AFTER_DAYS).alias("late_rows"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
        )
    )


def answers_per_day(answers: DataFrame, grace_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Answer rows counted per collection day and answer, dropping rows landed too late.

    A row counts when it landed before midnight ``grace_days + 1`` days after its
    collection day. ``answers``: ``opposition, date_recueil, loaded_at`` raw columns.
    """
    typed = answers.select(
        recode_opposition("opposition").alias("answer"),
        parse_mixed_date("date_recueil").alias("collection_date"),
        "loaded_at",
    )
    on_time = typed.filter(
        F.col("collection_date").isNotNull()
        & (F.col("loaded_at") < F.date_add(F.col("collection_date"), grace_days + 1).cast("timestamp_ntz"))
    )
    return on_time.groupBy("collection_date", "answer").agg(F.count(F.lit(1)).alias("n"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_ANSWERS_CTE = f"""{_r.crosswalk_cte()},
{_r.rekeyed('research_opposition', 'o')},
a AS (SELECT canonical_ipp, {_r.answer('opposition')} AS research_opposition,
             {_r.date('date_recueil')} AS collection_date, loaded_at FROM o)"""

_STATUS_ORDER = "(research_opposition IS NOT NULL) DESC, collection_date DESC NULLS LAST, research_opposition DESC NULLS LAST"

OPPOSITION_STATUS_SQL = f"""WITH {_ANSWERS_CTE}
SELECT canonical_ipp, research_opposition, collection_date FROM (
  SELECT *, row_number() OVER (PARTITION BY canonical_ipp ORDER BY {_STATUS_ORDER}) AS rn FROM a) WHERE rn = 1"""

OPPOSITION_KNOWN_ON_SQL = f"""WITH {_ANSWERS_CTE}
SELECT canonical_ipp, research_opposition, collection_date FROM (
  SELECT *, row_number() OVER (PARTITION BY canonical_ipp ORDER BY {_STATUS_ORDER}) AS rn FROM a
  WHERE collection_date <= DATE '{DEFAULT_STATUS_DAY.isoformat()}'
    AND loaded_at < DATE '{DEFAULT_STATUS_DAY.isoformat()}' + INTERVAL 1 DAY) WHERE rn = 1"""

OPPOSITION_CONFLICTS_SQL = f"""WITH {_ANSWERS_CTE}
SELECT canonical_ipp, collection_date,
       count(*) FILTER (WHERE research_opposition) AS n_true,
       count(*) FILTER (WHERE NOT research_opposition) AS n_false
FROM a WHERE collection_date IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE research_opposition) > 0 AND count(*) FILTER (WHERE NOT research_opposition) > 0"""

OPPOSITION_CHANGES_SQL = f"""WITH {_ANSWERS_CTE},
d AS (SELECT canonical_ipp, collection_date, bool_or(research_opposition) AS answer FROM a
      WHERE research_opposition IS NOT NULL AND collection_date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(answer) OVER (PARTITION BY canonical_ipp ORDER BY collection_date) AS from_value FROM d)
SELECT canonical_ipp, collection_date AS change_date, from_value, answer AS to_value FROM l
WHERE from_value IS NOT NULL AND from_value <> answer"""

LATE_ARRIVAL_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS collection_month, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - d > {LATE_AFTER_DAYS}) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - d) AS INTEGER) AS max_delay_days
FROM (SELECT {_r.date('date_recueil')} AS d, loaded_at FROM research_opposition) WHERE d IS NOT NULL GROUP BY 1"""

DAILY_ANSWER_COUNTS_SQL = f"""
SELECT d AS collection_date, answer, count(*) AS n FROM (
  SELECT {_r.answer('opposition')} AS answer, {_r.date('date_recueil')} AS d, loaded_at FROM research_opposition)
WHERE d IS NOT NULL AND loaded_at < d + INTERVAL {LATE_AFTER_DAYS + 1} DAY GROUP BY 1, 2"""

EXTENSIONS_SQL = f"""SELECT canonical_ipp,
  CASE WHEN research_opposition IS NOT NULL
       THEN [{{'url': '{DEFAULT_OPT_OUT_URL}', 'valueBoolean': research_opposition}}] END AS extension
FROM ({OPPOSITION_STATUS_SQL})"""
