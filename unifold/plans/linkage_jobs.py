"""Duplicate-patient linkage: review log, candidate rule evaluation and a learned match model."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unifold.functions.text import blank_to_null
from unifold.operators.identity import crosswalk
from unifold.operators.similarity import jaccard, similar_pairs, trigram_set
from unifold.plans.patient_jobs import DUPLICATE_CANDIDATES_SQL, duplicate_candidates_from
from unifold.plans.patients import clean_patients, survivor_records
from unifold.plans.reviews import canonical_decisions, current_decisions, ordered_pair
from unifold.session import stored
from unifold.sources.tables import PATIENTS, REGISTRY, REVIEWS, read_table
from unifold.functions import reference_sql as _r

CONCLUSIVE = ("match", "non_match")


def current_review_decisions(spark: SparkSession, root: str) -> DataFrame:
    """The current decision per unordered pair of reviewed ids."""
    return current_decisions(read_table(spark, root, REVIEWS)).select(
        "ipp_a", "ipp_b", "decision", "reviewer", "reviewed_at", "reviews"
    )


def reviewer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: reviews, reviews superseded by a later one, and superseded ones overturned."""
    reviews = read_table(spark, root, REVIEWS)
    current = current_decisions(reviews).select(
        "ipp_a", "ipp_b", F.col("pair_id").alias("current_id"), F.col("decision").alias("current_decision")
    )
    lo, hi = ordered_pair(blank_to_null(F.col("ipp_a")), blank_to_null(F.col("ipp_b")))
    keyed = reviews.select(lo.alias("ipp_a"), hi.alias("ipp_b"), "pair_id", "decision", "reviewer")
    joined = keyed.join(
        current,
        keyed["ipp_a"].eqNullSafe(current["ipp_a"]) & keyed["ipp_b"].eqNullSafe(current["ipp_b"]),
    )
    superseded = F.col("pair_id") != F.col("current_id")
    return joined.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(superseded).alias("superseded"),
        F.count_if(superseded & ~F.col("decision").eqNullSafe(F.col("current_decision"))).alias("overturned"),
    )


def _survivors_and_xwalk(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    xwalk = crosswalk(read_table(spark, root, REGISTRY))
    surv = survivor_records(clean_patients(read_table(spark, root, PATIENTS), xwalk))
    return surv, xwalk


def review_queue_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Candidate duplicate pairs still waiting for a conclusive review."""
    surv, xwalk = _survivors_and_xwalk(spark, root)
    candidates = duplicate_candidates_from(surv).select("canonical_a", "canonical_b")
    decisions = canonical_decisions(current_decisions(read_table(spark, root, REVIEWS)), xwalk)
    joined = candidates.join(decisions, ["canonical_a", "canonical_b"], "left")
    status = F.when(F.col("decision").isNull(), "unreviewed").when(F.col("decision") == "unsure", "unsure")
    return joined.select("canonical_a", "canonical_b", status.alias("status")).filter(F.col("status").isNotNull())


def labelled_pairs(spark: SparkSession, root: str, xwalk: DataFrame) -> DataFrame:
    """Conclusive current decisions on canonical pairs: ``canonical_a, canonical_b, is_match``."""
    conclusive = current_decisions(read_table(spark, root, REVIEWS)).filter(F.col("decision").isin(*CONCLUSIVE))
    return canonical_decisions(conclusive, xwalk).select(
        "canonical_a", "canonical_b", (F.col("decision") == "match").alias("is_match")
    )


def linkage_rule_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the duplicate candidate rule with conclusive clerical decisions.

    The rule is applied to the labelled pairs only, not to the whole population.
    """
    surv, xwalk = _survivors_and_xwalk(spark, root)
    person = F.struct("birth_date", "gender", "family_name", F.try_element_at("given_names", F.lit(1)).alias("first_given"))
    labelled = labelled_pairs(spark, root, xwalk)
    for side in "ab":
        labelled = labelled.join(surv.select(F.col("canonical_ipp").alias(f"canonical_{side}"), person.alias(side)), f"canonical_{side}", "left")

    def same(field: str) -> Column:
        return F.coalesce(F.col(f"a.{field}") == F.col(f"b.{field}"), F.lit(False))

    known = F.coalesce(F.col("a.gender") != "unknown", F.lit(False))
    hit = known & same("gender") & same("birth_date") & (same("family_name") | same("first_given"))
    counts = labelled.agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(hit & F.col("is_match")).alias("true_pos"),
        F.count_if(hit & ~F.col("is_match")).alias("false_pos"),
        F.count_if(~hit & F.col("is_match")).alias("false_neg"),
    )

    def ratio(num: str, other: str) -> Column:
        den = F.col(num) + F.col(other)
        return F.when(den > 0, F.col(num) / den).cast("double")

    return counts.select(
        "labelled",
        "true_pos",
        "false_pos",
        "false_neg",
        ratio("true_pos", "false_pos").alias("precision"),
        ratio("true_pos", "false_neg").alias("recall"),
    )


# --------------------------------------------------------------------------- match model

FEATURES = (
    "same_birth_date",
    "birth_year_gap",
    "same_gender",
    "known_gender_conflict",
    "family_similarity",
    "same_family",
    "same_first_given",
    "given_overlap",
    "usual_matches_family",
)


def comparison_features(pairs: DataFrame, surv: DataFrame) -> DataFrame:
    """Attribute comparisons of the two survivor records of each canonical pair."""
    side = surv.select(
        "canonical_ipp", "family_name", "usual_name", "given_names", "birth_date", "gender",
        trigram_set(F.coalesce(F.col("family_name"), F.lit(""))).alias("grams"),
    )
    a = side.select([F.col(c).alias(f"a_{c}") for c in side.columns])
    b = side.select([F.col(c).alias(f"b_{c}") for c in side.columns])
    joined = pairs.join(a, pairs["canonical_a"] == a["a_canonical_ipp"]).join(
        b, pairs["canonical_b"] == b["b_canonical_ipp"]
    )

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False)).cast("double")

    given_a = F.coalesce(F.col("a_given_names"), F.array().cast("array<string>"))
    given_b = F.coalesce(F.col("b_given_names"), F.array().cast("array<string>"))
    union_size = F.size(F.array_union(given_a, given_b))
    return joined.select(
        *[c for c in pairs.columns],
        flag(F.col("a_birth_date") == F.col("b_birth_date")).alias("same_birth_date"),
        F.coalesce(
            F.abs(F.year("a_birth_date") - F.year("b_birth_date")).cast("double"), F.lit(99.0)
        ).alias("birth_year_gap"),
        flag(F.col("a_gender") == F.col("b_gender")).alias("same_gender"),
        flag(
            (F.col("a_gender") != F.col("b_gender"))
            & (F.col("a_gender") != "unknown")
            & (F.col("b_gender") != "unknown")
        ).alias("known_gender_conflict"),
        F.coalesce(jaccard(F.col("a_grams"), F.col("b_grams")), F.lit(0.0)).alias("family_similarity"),
        flag(F.col("a_family_name") == F.col("b_family_name")).alias("same_family"),
        flag(F.try_element_at(given_a, F.lit(1)) == F.try_element_at(given_b, F.lit(1))).alias("same_first_given"),
        F.when(union_size > 0, F.size(F.array_intersect(given_a, given_b)) / union_size)
        .otherwise(0.0)
        .cast("double")
        .alias("given_overlap"),
        flag(
            (F.col("a_usual_name") == F.col("b_family_name")) | (F.col("b_usual_name") == F.col("a_family_name"))
        ).alias("usual_matches_family"),
    )


def train_match_model(training: DataFrame, label_col: str = "label"):
    """Fit a logistic regression on the comparison features (distributed with Spark ML)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label_col, maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(training)


def _training_set(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    surv, xwalk = _survivors_and_xwalk(spark, root)
    surv = stored(surv, "survivors")
    labels = labelled_pairs(spark, root, xwalk)
    training = comparison_features(labels, surv).withColumn("label", F.col("is_match").cast("double"))
    return stored(training, "training-pairs"), surv


def match_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Learn feature weights from conclusive clerical decisions; one row per model term.

    Each row holds the term's weight and the model's training accuracy and size,
    so the fitted model can be inspected and tracked from run to run.
    """
    training, _ = _training_set(spark, root)
    model = train_match_model(training)
    lr = model.stages[-1]
    summary = lr.summary
    terms = [("intercept", float(lr.intercept))] + list(zip(FEATURES, [float(w) for w in lr.coefficients]))
    rows = [(term, weight, int(summary.totalIterations), float(summary.accuracy)) for term, weight in terms]
    return spark.createDataFrame(rows, "term string, weight double, iterations int, training_accuracy double")


def scoring_candidates(surv: DataFrame) -> DataFrame:
    """Candidate pairs to score: the duplicate rule's pairs and similar-name pairs, same birth day."""
    rule = duplicate_candidates_from(surv).select("canonical_a", "canonical_b")
    named = surv.filter(
        F.col("canonical_ipp").isNotNull() & F.col("birth_date").isNotNull() & F.col("family_name").isNotNull()
    )
    similar = similar_pairs(named, "canonical_ipp", "birth_date", "family_name", 0.5).select(
        F.col("id_a").alias("canonical_a"), F.col("id_b").alias("canonical_b")
    )
    return rule.unionByName(similar).distinct()


def match_scoring(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Score candidate pairs with the learned model and keep those at or above ``threshold``."""
    training, surv = _training_set(spark, root)
    model = train_match_model(training)
    features = comparison_features(scoring_candidates(surv), surv)
    scored = model.transform(features)
    p_match = vector_to_array(F.col("probability"))[1]
    return scored.select("canonical_a", "canonical_b", p_match.alias("match_probability")).filter(
        F.col("match_probability") >= threshold
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_ORDERED_REVIEWS = f"""r AS (
  SELECT CASE WHEN a IS NULL OR (b IS NOT NULL AND a <= b) THEN a ELSE b END AS ipp_a,
         CASE WHEN a IS NULL OR (b IS NOT NULL AND a <= b) THEN b ELSE a END AS ipp_b,
         pair_id, decision, reviewer, reviewed_at
  FROM (SELECT {_r.clean('ipp_a')} AS a, {_r.clean('ipp_b')} AS b, * FROM review_pairs)),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ipp_a, ipp_b ORDER BY reviewed_at DESC, pair_id DESC) AS rn,
                        count(*) OVER (PARTITION BY ipp_a, ipp_b) AS reviews FROM r) WHERE rn = 1)"""

CURRENT_REVIEW_DECISIONS_SQL = f"""WITH {_ORDERED_REVIEWS}
SELECT ipp_a, ipp_b, decision, reviewer, reviewed_at, reviews FROM cur"""

REVIEWER_AGREEMENT_SQL = f"""WITH {_ORDERED_REVIEWS}
SELECT r.reviewer, count(*) AS reviews,
       count(*) FILTER (WHERE r.pair_id <> c.pair_id) AS superseded,
       count(*) FILTER (WHERE r.pair_id <> c.pair_id AND r.decision IS DISTINCT FROM c.decision) AS overturned
FROM r JOIN cur c ON r.ipp_a IS NOT DISTINCT FROM c.ipp_a AND r.ipp_b IS NOT DISTINCT FROM c.ipp_b
GROUP BY r.reviewer"""


def _canonical_decisions_sql(where: str) -> str:
    """CTEs ``r``, ``cur``, ``xwalk``, ``mapped`` and ``canon``: current decisions (filtered by
    ``where``) on canonical pairs, the latest review winning per canonical pair."""
    return f"""{_ORDERED_REVIEWS}, {_r.crosswalk_cte()},
mapped AS (
  SELECT CASE WHEN ca IS NULL OR (cb IS NOT NULL AND ca <= cb) THEN ca ELSE cb END AS canonical_a,
         CASE WHEN ca IS NULL OR (cb IS NOT NULL AND ca <= cb) THEN cb ELSE ca END AS canonical_b,
         decision, reviewed_at, pair_id
  FROM (SELECT coalesce(xa.canonical_ipp, c.ipp_a) AS ca, coalesce(xb.canonical_ipp, c.ipp_b) AS cb,
               c.decision, c.reviewed_at, c.pair_id
        FROM cur c LEFT JOIN xwalk xa ON xa.ipp = c.ipp_a LEFT JOIN xwalk xb ON xb.ipp = c.ipp_b
        WHERE {where})),
canon AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY canonical_a, canonical_b
                                              ORDER BY reviewed_at DESC, pair_id DESC) AS rn
                 FROM mapped WHERE canonical_a IS NOT NULL AND canonical_b IS NOT NULL AND canonical_a <> canonical_b)
  WHERE rn = 1)"""


REVIEW_QUEUE_SQL = f"""WITH {_canonical_decisions_sql('true')},
cand AS (SELECT canonical_a, canonical_b FROM ({DUPLICATE_CANDIDATES_SQL}))
SELECT cand.canonical_a, cand.canonical_b,
       CASE WHEN canon.decision IS NULL THEN 'unreviewed' ELSE 'unsure' END AS status
FROM cand LEFT JOIN canon ON canon.canonical_a = cand.canonical_a AND canon.canonical_b = cand.canonical_b
WHERE canon.decision IS NULL OR canon.decision = 'unsure'"""

RULE_EVALUATION_SQL = f"""WITH {_canonical_decisions_sql("c.decision IN ('match', 'non_match')")},
cand AS (SELECT canonical_a, canonical_b FROM ({DUPLICATE_CANDIDATES_SQL})),
labelled AS (
  SELECT canon.decision = 'match' AS is_match, cand.canonical_a IS NOT NULL AS predicted
  FROM canon LEFT JOIN cand ON cand.canonical_a = canon.canonical_a AND cand.canonical_b = canon.canonical_b),
counts AS (
  SELECT count(*) AS labelled,
         count(*) FILTER (WHERE predicted AND is_match) AS true_pos,
         count(*) FILTER (WHERE predicted AND NOT is_match) AS false_pos,
         count(*) FILTER (WHERE NOT predicted AND is_match) AS false_neg
  FROM labelled)
SELECT labelled, true_pos, false_pos, false_neg,
       CASE WHEN true_pos + false_pos > 0 THEN true_pos / (true_pos + false_pos) END AS precision,
       CASE WHEN true_pos + false_neg > 0 THEN true_pos / (true_pos + false_neg) END AS recall
FROM counts"""
