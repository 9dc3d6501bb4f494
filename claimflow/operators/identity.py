"""Master patient index: which patient ids belong to one person?

1. *Candidates*: ids are compared only if they agree on one of several blocking keys. A
   block is sorted, and each id meets the ``NEIGHBOURS`` that follow it, so pairs grow
   with the ids and not with the square of a block.
2. *Weights*: each field of a pair is equal, similar, different or unknown. How often
   unrelated people agree is counted on random pairs. How often one person's records agree
   is estimated from the candidates by expectation maximisation, on counts per pattern.
3. *Persons*: pairs that are a match with high probability are links, and linked ids form
   a person.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.parse import ISO_DATE
from claimflow.operators.networks import connected_components
from claimflow.session import checkpoint_root
from claimflow.sources.fhir import current_patients

NEIGHBOURS = 8
#: Least probability that two ids are one person.
LEAST_PROBABILITY = 0.95
UNKNOWN, DIFFERENT, SIMILAR, EQUAL = range(4)
FIELDS = ["family", "given", "born", "gender", "postal_code", "city", "phone"]
_LEVELS = 4


def _letters(text: str | Column) -> Column:
    """Upper-case letters only; NULL if there is none."""
    return F.nullif(F.upper(F.regexp_replace(text, r"[^\p{L}]", "")), F.lit(""))


def identities(patient_records: DataFrame, messages: DataFrame) -> DataFrame:
    """What is known of each patient id: its current record, or without one its latest
    HL7 message (``messages`` parsed)."""
    recorded = current_patients(patient_records).where("patient_id IS NOT NULL").select(
        "patient_id", "family_name", F.get("given_names", 0).alias("given_name"), "birth_date", "gender", "postal_code",
        "city", "phone", F.lit(True).alias("has_record"))
    told = messages.where("patient_id IS NOT NULL").groupBy("patient_id").agg(F.max(F.struct(
        "event_ts", "control_id", "family_name", "given_name", "birth_date", "gender", "city")).alias("_last"))
    told = told.join(recorded.select("patient_id"), "patient_id", "left_anti").select(
        "patient_id", "_last.family_name", "_last.given_name", F.date_format("_last.birth_date", "yyyy-MM-dd").alias("birth_date"),
        "_last.gender", F.lit(None).cast("string").alias("postal_code"), "_last.city", F.lit(None).cast("string").alias("phone"),
        F.lit(False).alias("has_record"))
    gender = F.substring(F.upper("gender"), 1, 1)
    return recorded.unionByName(told).select(
        "patient_id", "has_record", _letters("family_name").alias("family"), _letters("given_name").alias("given"),
        F.when(F.col("birth_date").rlike(ISO_DATE), F.col("birth_date")).alias("born"),
        F.when(gender.isin("F", "M"), gender).alias("gender"),
        F.nullif(F.trim("postal_code"), F.lit("")).alias("postal_code"), _letters("city").alias("city"),
        F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")).alias("phone"))


def _blocking_keys() -> list[Column]:
    """Keys that survive different errors; a NULL part gives no block."""
    keys = [("phone",), ("born", F.soundex("family")), ("born", F.soundex("given")), ("family", "given"),
            ("born", "postal_code"), ("family", "postal_code")]
    return [F.concat(F.lit(f"{number}|"), *[part for name in key for part in (
        F.col(name) if isinstance(name, str) else name, F.lit("|"))]) for number, key in enumerate(keys)]


def candidate_pairs(people: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``people`` that are near each other in a block."""
    person = F.struct("patient_id", *FIELDS)
    blocks = people.select(person.alias("a"), F.explode(F.array_compact(F.array(*_blocking_keys()))).alias("block"))
    order = Window.partitionBy("block").orderBy(*[f"a.{c}" for c in ("family", "given", "born", "patient_id")])
    following = F.collect_list("a").over(order.rowsBetween(1, NEIGHBOURS))
    pairs = blocks.select("a", following.alias("_following")).select("a", F.explode("_following").alias("b"))
    swapped = F.col("a.patient_id") > F.col("b.patient_id")
    return pairs.select(F.when(swapped, F.col("b")).otherwise(F.col("a")).alias("a"),
                        F.when(swapped, F.col("a")).otherwise(F.col("b")).alias("b")).distinct()


def random_pairs(people: DataFrame, count: int, deals: int = 5) -> DataFrame:
    """Somewhat more random pairs than there are people, dealt by hashes of the id."""
    person = F.struct("patient_id", *FIELDS)
    seats = people.select(person.alias("person"), F.explode(F.sequence(F.lit(1), F.lit(deals))).alias("deal"))
    seat = F.pmod(F.xxhash64("person.patient_id", "deal"), F.lit(max(1, count // 2)))
    dealt = seats.groupBy("deal", seat).agg(F.min("person").alias("a"), F.max("person").alias("b"))
    return dealt.where("a.patient_id < b.patient_id").select("a", "b")


def agreement(pairs: DataFrame) -> DataFrame:
    """``pattern``: for each of ``FIELDS`` how well a pair agrees."""

    def level(name: str) -> Column:
        a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
        known = F.when(a.isNull() | b.isNull(), UNKNOWN).when(a == b, EQUAL)
        if name in ("family", "given", "born", "phone"):
            known = known.when(F.levenshtein(a, b) <= (2 if name == "born" else 1), SIMILAR)
        return known.otherwise(DIFFERENT)

    return pairs.select(F.col("a.patient_id").alias("src"), F.col("b.patient_id").alias("dst"),
                        F.array(*[level(name) for name in FIELDS]).alias("pattern"))


def _counts(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how many pairs have each; there are at most 4 ** fields."""
    rows = pairs.groupBy("pattern").count().collect()
    return np.array([r["pattern"] for r in rows], dtype=int).reshape(-1, len(FIELDS)), np.array([r["count"] for r in rows], dtype=float)


def _shares(patterns: np.ndarray, weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Share of each level per field among pairs where the field is known."""
    held = np.array([np.bincount(patterns[:, f], weights, minlength=_LEVELS) for f in range(len(FIELDS))]) + prior
    held[:, UNKNOWN] = 0
    return held / held.sum(axis=1, keepdims=True)


def match_probabilities(candidates: tuple[np.ndarray, np.ndarray], random: tuple[np.ndarray, np.ndarray],
                        people: int) -> np.ndarray:
    """The probability of each candidate pattern to be one person.

    All pairs outside the candidates count as different people, so the share of matches
    is one among all pairs of ``people``. A random pair may happen to be one person too,
    and then counts less as an example of different people.
    """
    fields = np.arange(len(FIELDS))
    same, by_chance = np.tile([0, .1, .1, .8], (len(FIELDS), 1)), _shares(*random, prior=np.array([0, 1, .01, .01]))
    share = 1 / max(people, 2)

    def probability(patterns: np.ndarray) -> np.ndarray:
        ratio = np.where(patterns == UNKNOWN, 1.0, same[fields, patterns] / np.maximum(by_chance[fields, patterns], 1e-12))
        odds = share / (1 - share) * ratio.prod(axis=1)
        return odds / (1 + odds)

    patterns, counts = candidates
    for _ in range(100):
        matches = counts * probability(patterns)
        others = random[1] * (1 - probability(random[0]))
        same = _shares(patterns, matches, prior=np.array([0, 1, 1, 8]))
        by_chance = _shares(random[0], others, prior=np.array([0, 1, .01, .01]))
        share = max(matches.sum(), .5) / (people * (people - 1) / 2 + 1)
    return probability(patterns)


def match_people(people: DataFrame) -> DataFrame:
    """Persons among ``people`` (see ``identities``): patient_id and person_id, the
    smallest id of the same person. An id that matches no other is a person of its own."""
    checkpoint_root(people.sparkSession)
    people = people.checkpoint(eager=True)
    count = people.count()
    compared = agreement(candidate_pairs(people)).checkpoint(eager=True)
    patterns, pairs = _counts(compared)
    probability = match_probabilities((patterns, pairs), _counts(agreement(random_pairs(people, count))), count)
    accepted = [p.tolist() for p, likely in zip(patterns, probability) if likely >= LEAST_PROBABILITY]
    spark = people.sparkSession
    links = compared.join(F.broadcast(spark.createDataFrame([(p,) for p in accepted], "pattern array<int>")), "pattern", "left_semi")
    return connected_components(people.select(F.col("patient_id").alias("node")), links).select(
        F.col("node").alias("patient_id"), F.col("component").alias("person_id"))


def patient_index(patient_records: DataFrame, messages: DataFrame, claims: DataFrame) -> DataFrame:
    """Every patient id of the records, messages and claims with its person, whether it has
    a record, and its messages and claims. Ids known from claims alone have nothing to be
    matched by."""
    people = identities(patient_records, messages)
    told = messages.where("patient_id IS NOT NULL").groupBy("patient_id").agg(F.count_distinct("control_id").alias("messages"))
    billed = claims.where("patient_id IS NOT NULL").groupBy("patient_id").agg(F.count(F.lit(1)).alias("claims"))
    index = match_people(people).join(people.select("patient_id", "has_record"), "patient_id").join(
        told, "patient_id", "full").join(billed, "patient_id", "full").select(
        "patient_id", F.coalesce("person_id", "patient_id").alias("person_id"), F.coalesce("has_record", F.lit(False)).alias("has_record"),
        F.coalesce("messages", F.lit(0)).alias("messages"), F.coalesce("claims", F.lit(0)).alias("claims"))
    sizes = index.groupBy("person_id").agg(F.count(F.lit(1)).alias("patient_ids"))
    return index.join(sizes, "person_id").select("patient_id", "person_id", "patient_ids", "has_record", "messages", "claims")
