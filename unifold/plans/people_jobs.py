"""Who is who: scoring, judging and grouping of ids that may belong to one person.

These jobs also read ``linkage_records`` and ``linkage_reviews``, records and reviews of
people whose identity was hard to settle, as further patient records and reviews.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifold.operators.graph import connected_components
from unifold.operators.identity import crosswalk
from unifold.operators.neighbours import neighbours
from unifold.plans.linkage_jobs import CONCLUSIVE, comparison_features, train_match_model
from unifold.plans.patient_jobs import duplicate_candidates_from
from unifold.plans.patients import clean_patients, survivor_records
from unifold.plans.reviews import canonical_decisions, current_decisions
from unifold.session import scratch_path, stored
from unifold.sources.tables import PATIENTS, REGISTRY, REVIEWS, ntz_literal, read_table

HARD_RECORDS, HARD_REVIEWS = "linkage_records", "linkage_reviews"


@dataclass(frozen=True)
class People:
    """One record per canonical id, all reviews, and the map from ids to canonical ids."""

    records: DataFrame
    reviews: DataFrame
    crosswalk: DataFrame

    def labelled(self, reviews: DataFrame | None = None) -> DataFrame:
        """Canonical pairs with their latest conclusive decision: ``canonical_a, canonical_b, is_match, reviewed_at``."""
        current = current_decisions(self.reviews if reviews is None else reviews).filter(F.col("decision").isin(*CONCLUSIVE))
        decided = canonical_decisions(current, self.crosswalk)
        return decided.select("canonical_a", "canonical_b", (F.col("decision") == "match").alias("is_match"), "reviewed_at")


def read_people(spark: SparkSession, root: str) -> People:
    xwalk = stored(crosswalk(read_table(spark, root, REGISTRY)), "crosswalk")
    records = read_table(spark, root, PATIENTS).unionByName(read_table(spark, root, HARD_RECORDS))
    reviews = read_table(spark, root, REVIEWS).unionByName(read_table(spark, root, HARD_REVIEWS))
    survivors = survivor_records(clean_patients(records, xwalk)).filter("canonical_ipp is not null")
    return People(stored(survivors, "people"), reviews, xwalk)


# --------------------------------------------------------------------------- weights without decisions

FIELDS = ("family", "given", "birth", "gender")


def agreement_levels(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """How far the two records of each pair agree on family name, given names, birth date and gender."""
    details = F.struct(
        "family_name", "usual_name", "gender", F.col("birth_date").cast("string").alias("born"),
        F.array_distinct(F.array_compact(F.coalesce("given_names", F.array().cast("array<string>")))).alias("given"),
    )
    for side in "ab":
        pairs = pairs.join(records.select(F.col("canonical_ipp").alias(f"canonical_{side}"), details.alias(side)), f"canonical_{side}")

    def either(condition: str) -> Column:
        return F.expr(condition.replace("@", "a.")) | F.expr(condition.replace("@", "b."))

    family, other = F.col("a.family_name"), F.col("b.family_name")
    renamed = F.coalesce(family == F.col("b.usual_name"), F.lit(False)) | F.coalesce(other == F.col("a.usual_name"), F.lit(False))
    given, others = F.col("a.given"), F.col("b.given")
    shared = F.size(F.array_intersect(given, others))
    close = F.exists(given, lambda x: F.exists(others, lambda y: F.levenshtein(x, y) <= 1))
    return pairs.select(
        "canonical_a", "canonical_b",
        F.when(either("@family_name is null"), "missing").when(family == other, "same").when(F.levenshtein(family, other) <= 2, "near")
        .when(renamed, "renamed").otherwise("other").alias("family"),
        F.when(either("size(@given) = 0"), "missing").when((shared == F.size(given)) & (shared == F.size(others)), "same")
        .when(shared == F.least(F.size(given), F.size(others)), "part").when(shared > 0, "shared").when(close, "near").otherwise("other").alias("given"),
        F.when(either("@born is null"), "missing").when(F.col("a.born") == F.col("b.born"), "same")
        .when(F.levenshtein("a.born", "b.born") <= 2, "near").otherwise("other").alias("birth"),
        F.when(either("@gender = 'unknown'"), "missing").when(F.col("a.gender") == F.col("b.gender"), "same").otherwise("other").alias("gender"),
    )


def expected_weights(patterns: pd.DataFrame, rounds: int = 300) -> tuple[pd.DataFrame, float]:
    """Learn from ``patterns`` (the fields and ``n``) how likely each level is for one person and for two.

    Expectation-maximisation: the share of each pattern that is one person, first guessed from
    the number of agreeing fields, gives the chances of each level, and these give the shares.
    Returns (field, level, one_person, two_people, weight), and the share of pairs that are one person.
    """
    n = patterns["n"].to_numpy(float)
    codes = [pd.factorize(patterns[field], sort=True) for field in FIELDS]
    same = np.mean([patterns[field] == "same" for field in FIELDS], axis=0)
    shares = np.stack([same, 1 - same]) * 0.9 + 0.05
    for _ in range(rounds):
        sizes = (shares * n).sum(1) / n.sum()
        chances = [np.stack([np.bincount(code, own * n, len(levels)) for own in shares]) + 0.5 for code, levels in codes]
        chances = [own / own.sum(1, keepdims=True) for own in chances]
        logs = np.log(np.maximum(sizes, 1e-12))[:, None] + sum(np.log(own[:, code]) for own, (code, _) in zip(chances, codes))
        shares = np.exp(logs - np.logaddexp(*logs))
    rows = [(field, level, *own[:, k].tolist(), float(np.log2(own[0, k] / own[1, k]))) for field, own, (_, levels) in zip(FIELDS, chances, codes) for k, level in enumerate(levels)]
    return pd.DataFrame(rows, columns=["field", "level", "one_person", "two_people", "weight"]), float(sizes[0])


def match_weights_unsupervised(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each reviewed pair of ids is one person, learned without any decision.

    Only counts of agreement patterns, of which there are a few hundred at most, reach the
    driver. The learned weights (log2 of how much likelier a level is for one person) are
    stored as a table before they are applied.
    """
    people = read_people(spark, root)
    pairs = canonical_decisions(current_decisions(people.reviews), people.crosswalk).select("canonical_a", "canonical_b")
    path = scratch_path(spark, "match-weights")
    agreement_levels(pairs, people.records).write.parquet(f"{path}/pairs")
    compared = spark.read.parquet(f"{path}/pairs")
    patterns = compared.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n")).orderBy(*FIELDS).toPandas()
    if patterns.empty:
        return compared.select("canonical_a", "canonical_b", F.lit(None).cast("double").alias("probability"))
    weights, share = expected_weights(patterns)
    spark.createDataFrame(weights).withColumn("prior", F.lit(share)).coalesce(1).write.parquet(f"{path}/weights")
    stored = spark.read.parquet(f"{path}/weights").collect()
    total = F.lit(float(np.log2(max(share, 1e-12) / max(1 - share, 1e-12))))
    for field in FIELDS:
        known = [F.lit(x) for row in stored if row["field"] == field for x in (row["level"], row["weight"])]
        total += F.element_at(F.create_map(*known), F.col(field))
    return compared.select("canonical_a", "canonical_b", (1 / (1 + F.pow(F.lit(2.0), -total))).alias("probability"))


# --------------------------------------------------------------------------- held-out judgement

SPLIT_AT = dt.datetime(2025, 7, 1)


def match_model_evaluation(spark: SparkSession, root: str, split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Precision and recall of the match model and of the candidate rule on reviews from ``split_at`` on.

    The model learns from earlier reviews, and from none of a pair that is held out.
    """
    people = read_people(spark, root)
    late = F.col("reviewed_at") >= ntz_literal(split_at)
    path = scratch_path(spark, "held-out-pairs")
    people.labelled().filter(late).write.parquet(path)
    held_out = spark.read.parquet(path)
    both = ["canonical_a", "canonical_b"]
    earlier = people.labelled(people.reviews.filter(~late)).join(held_out.select(both), both, "left_anti")
    compared = comparison_features(earlier.drop("reviewed_at"), people.records)
    training = stored(compared.withColumn("label", F.col("is_match").cast("double")), "training-pairs")

    reviewed = held_out.select(F.explode(F.array(*both)).alias("canonical_ipp")).distinct()
    by_rule = duplicate_candidates_from(people.records.join(reviewed, "canonical_ipp", "left_semi")).select(*both, F.lit(True).alias("rule"))
    judged = held_out.join(by_rule, both, "left")
    if training.select("label").distinct().count() == 2:
        scored = train_match_model(training).transform(comparison_features(held_out.select(both), people.records))
        judged = judged.join(scored.select(*both, (vector_to_array("probability")[1] >= 0.5).alias("model")), both, "left")
    else:
        judged = judged.withColumn("model", F.lit(False))
    counts = [F.count(F.lit(1)).alias("labelled"), F.count_if("is_match").alias("matches")]
    for judge in ("rule", "model"):
        found = F.coalesce(judge, F.lit(False))
        counts += [F.count_if(found & F.col("is_match")).alias(f"{judge}_true_pos"), F.count_if(found & ~F.col("is_match")).alias(f"{judge}_false_pos")]
    columns: list[Column | str] = ["labelled", "matches"]
    for judge in ("rule", "model"):
        right, wrong = F.col(f"{judge}_true_pos"), F.col(f"{judge}_false_pos")
        columns += [right, wrong, F.try_divide(right, right + wrong).alias(f"{judge}_precision"), F.try_divide(right, F.col("matches")).alias(f"{judge}_recall")]
    return judged.agg(*counts).select(columns)


# --------------------------------------------------------------------------- people from evidence

DECIDED = {True: 2, False: -3}
_KINDS = ["born", "gender", "family", "first"]


#: Nodes that one call searches, about; most parts have two or three.
SEARCHED = 1000


def best_groups(kinds: np.ndarray, ids: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Group nodes so that no move of one, and no union of two groups, raises the total of pair values.

    Each node stands for ``weight`` ids alike. ``labels`` lists (other id, value) of decided pairs;
    other pairs are worth 1 if birth date, gender and both names agree, -1 with one name, else -3.
    ``kinds`` has one row for each of these four, with equal numbers where nodes agree.
    """
    born, gender, family, first = kinds
    place = {own: k for k, own in enumerate(ids) if own is not None}
    group = np.arange(len(ids))

    def values(k: int) -> np.ndarray:
        alike = (born == born[k]) & (gender == gender[k])
        names = (family == family[k]).astype(np.int64) + (first == first[k])
        own = np.where(alike, np.array([-3, -1, 1])[names], -3)
        for label in labels[k]:
            if label["other"] in place:
                own[place[label["other"]]] = label["value"]
        own[k] = 0
        return own * weight

    def sums(own: np.ndarray) -> np.ndarray:
        total = np.zeros(len(ids), np.int64)
        np.add.at(total, group, own)
        return total

    changed = True
    while changed:
        changed = False
        for k in range(len(ids)):
            gains = sums(values(k))
            alone = np.flatnonzero(np.bincount(group, minlength=len(ids)) == 0)
            best = int(gains.argmax())
            if gains[best] > max(0, gains[group[k]]):
                group[k], changed = best, True
            elif gains[group[k]] < 0:
                group[k], changed = alone[0], True
        for one in np.unique(group):
            gains = sums(sum((values(k) * weight[k] for k in np.flatnonzero(group == one)), np.zeros(len(ids), np.int64)))
            gains[one] = 0
            if gains.max() > 0:
                group[group == one], changed = int(gains.argmax()), True
    return group


def _grouped(nodes: pd.DataFrame) -> pd.DataFrame:
    """The groups of every connected part among ``nodes``."""
    nodes = nodes.sort_values(["component", "id", "kind"], na_position="last", ignore_index=True)
    codes = np.stack([pd.factorize(nodes[kind])[0] for kind in _KINDS])
    kinds = np.where(codes < 0, -1 - np.arange(len(nodes)), codes)
    ids, labels, weight = nodes["id"].to_numpy(object), nodes["labels"].to_numpy(object), nodes["n"].to_numpy(np.int64)
    starts = np.flatnonzero(nodes["component"] != nodes["component"].shift())
    found = [best_groups(kinds[:, a:b], ids[a:b], labels[a:b], weight[a:b]) for a, b in zip(starts, [*starts[1:], len(nodes)])]
    group = nodes["component"] + "/" + pd.Series(np.concatenate(found)).astype(str)
    return pd.DataFrame({"id": nodes["id"], "kind": nodes["kind"], "person": group})


def people_from_evidence(records: DataFrame, labelled: DataFrame) -> DataFrame:
    """(canonical_ipp, person_ipp, group_size): ids in groups that no single change improves.

    A group can only grow along decided matches and along records that agree on birth date,
    gender and both names. Undecided ids that agree on all four count as one weighted node, so
    what one task searches are the reviewed ids of a connected part, however many records
    one name and birth date have.
    """
    spark = records.sparkSession
    path = scratch_path(spark, "people")
    complete = F.expr("birth_date is not null and gender <> 'unknown' and family_name is not null and get(given_names, 0) is not null")
    first = F.try_element_at("given_names", F.lit(1))
    known = F.col("gender") != "unknown"
    described = records.select(
        F.col("canonical_ipp").alias("id"), F.col("birth_date").cast("string").alias("born"), F.when(known, F.col("gender")).alias("gender"),
        F.col("family_name").alias("family"), first.alias("first"), F.when(complete, F.to_json(F.struct("birth_date", "gender", "family_name", first.alias("first")))).alias("kind"),
    )
    value = F.when(F.col("is_match"), DECIDED[True]).otherwise(DECIDED[False]).alias("value")
    sides = [labelled.select(F.col(f"canonical_{a}").alias("id"), F.struct(F.col(f"canonical_{b}").alias("other"), value).alias("label")) for a, b in ("ab", "ba")]
    labels = sides[0].unionByName(sides[1]).groupBy("id").agg(F.collect_list("label").alias("labels"))
    described.join(labels, "id", "left").write.parquet(f"{path}/records")
    everyone = spark.read.parquet(f"{path}/records")

    reviewed, others = everyone.filter("labels is not null"), everyone.filter("labels is null")
    here = reviewed.select("id")
    matches = labelled.filter("is_match").select(F.col("canonical_a").alias("src"), F.col("canonical_b").alias("dst"))
    matches = matches.join(here.withColumnRenamed("id", "src"), "src", "left_semi").join(here.withColumnRenamed("id", "dst"), "dst", "left_semi")
    agreeing = reviewed.filter("kind is not null").select(F.col("id").alias("src"), F.col("kind").alias("dst"))
    parts = connected_components(matches.select("src", "dst").unionByName(agreeing), here.withColumnRenamed("id", "node")).select("node", "component")
    columns = ["id", "kind", *_KINDS, "labels", "n"]
    blocks = others.filter("kind is not null").groupBy("kind", *_KINDS).agg(F.count(F.lit(1)).alias("n"))
    blocks = blocks.withColumns({"id": F.lit(None).cast("string"), "labels": F.array().cast("array<struct<other:string,value:int>>")}).select(columns)
    nodes = reviewed.withColumn("n", F.lit(1).cast("long")).select(columns).join(parts.withColumnRenamed("node", "id"), "id").select(*columns, "component")
    nodes = nodes.unionByName(blocks.join(parts.withColumnRenamed("node", "kind"), "kind").select(*columns, "component"))
    # Most parts are one node, which needs no search.
    nodes.withColumn("nodes", F.count(F.lit(1)).over(Window.partitionBy("component"))).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    linked = nodes.filter("nodes > 1").drop("nodes")
    together = F.pmod(F.xxhash64("component"), F.lit(linked.count() // SEARCHED + 1))
    searched = linked.groupBy(together).applyInPandas(_grouped, "id string, kind string, person string")
    alone = nodes.filter("nodes = 1").select("id", "kind", F.concat("component", F.lit("/0")).alias("person"))
    searched.unionByName(alone).write.parquet(f"{path}/groups")
    grouped = spark.read.parquet(f"{path}/groups")

    single = grouped.filter("id is not null").select("id", "person")
    shared = grouped.filter("id is null").select("kind", "person")
    rest = others.join(shared, "kind", "left").select("id", F.coalesce("person", "kind", F.concat(F.lit("id "), F.col("id"))).alias("person"))
    members = single.unionByName(rest)
    people = members.groupBy("person").agg(F.min("id").alias("person_ipp"), F.count(F.lit(1)).alias("group_size"))
    return members.join(people, "person").select(F.col("id").alias("canonical_ipp"), "person_ipp", "group_size")


def identity_cluster_splits(spark: SparkSession, root: str) -> DataFrame:
    """Ids grouped into people by the evidence for and against each pair."""
    people = read_people(spark, root)
    return people_from_evidence(people.records, stored(people.labelled(), "labelled-pairs"))


# --------------------------------------------------------------------------- neighbours in sorted order


def neighbourhood_candidates(spark: SparkSession, root: str, places: int = 5) -> DataFrame:
    """Pairs of records at most ``places`` apart when sorted by name, or by given name and birth date.

    A misspelt surname or a mistyped date leaves a record near its twin in at least one order.
    """
    records = read_people(spark, root).records.select(
        "canonical_ipp", "family_name", F.try_element_at("given_names", F.lit(1)).alias("first"), "birth_date"
    )
    orders = {"name_distance": ["family_name", "first", "birth_date"], "birth_distance": ["first", "birth_date", "family_name"]}
    found = []
    for distance, order in orders.items():
        near = neighbours(records, "canonical_ipp", [*order, "canonical_ipp"], places)
        found.append(near.select(
            F.least("a", "b").alias("canonical_a"), F.greatest("a", "b").alias("canonical_b"),
            *(F.col("distance").alias(name) if name == distance else F.lit(None).cast("int").alias(name) for name in orders),
        ))
    return found[0].unionByName(found[1]).groupBy("canonical_a", "canonical_b").agg(*(F.max(name).alias(name) for name in orders))
