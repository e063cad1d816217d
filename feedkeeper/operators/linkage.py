"""Customer ids that seem to belong to one person, by how surprising it is that their fields agree.

Two customers who agree in an email are more likely one person than two who agree
in a country, because few others share the email. How often fields agree by chance
is counted from all customers; how often they agree for one person is learned from
the pairs themselves. No pair needs to be labelled.
"""

from __future__ import annotations

from math import log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.operators.components import components
from feedkeeper.session import stored

NAMES = ("first_name", "last_name")  # May be shortened: one then begins with the other.
FIELDS = (*NAMES, "email", "gender", "Country", "Date", "ip_address")
LARGE = 50  # Customers with one key from which on a key must agree in more.
SURE = 0.9

SAME, BEGINS, OTHER = "same", "begins", "other"


def customers_of(rows: DataFrame) -> DataFrame:
    """One row per id, with one known value of each field."""
    return rows.where("id is not null").groupBy("id").agg(*[F.max(field).alias(field) for field in FIELDS])


def candidate_pairs(customers: DataFrame) -> DataFrame:
    """Pairs (a, b) of customers that agree in enough to be worth a look.

    That is an email, an address and first name, or a date and the beginnings of
    both names. Where many share one of these, such as the address of an office,
    they must agree in more, so that a common value doesn't pair all who have it.
    """
    start, initial = F.substring("last_name", 1, 3), F.substring("first_name", 1, 1)
    rest = F.concat_ws("\0", *[F.coalesce(F.col(c), F.lit("")) for c in ("Country", "gender", "Date")], start, initial)
    keys = F.array(F.concat(F.lit("email\0"), "email"), F.concat(F.lit("address\0"), "ip_address", F.lit("\0"), "first_name"),
                   F.concat(F.lit("names\0"), "Date", F.lit("\0"), start, F.lit("\0"), initial))
    listed = customers.select("id", rest.alias("rest"), F.explode(keys).alias("key")).where("key is not null")
    crowded = listed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > LARGE).select("key", F.lit(True).alias("crowded"))
    blocks = listed.join(crowded, "key", "left").select(
        "id", F.when(F.col("crowded"), F.concat_ws("\0", "key", "rest")).otherwise(F.col("key")).alias("key"))
    others = blocks.select(F.col("id").alias("b"), "key")
    return blocks.withColumnRenamed("id", "a").join(others, "key").where("a < b").select("a", "b").distinct()


def agreement(field: str, a: str, b: str) -> Column:
    """How two customers' values of a field compare; null if either is missing."""
    x, y = F.col(f"{a}.{field}"), F.col(f"{b}.{field}")
    level = F.when(x == y, SAME)
    if field in NAMES:
        level = level.when(x.startswith(y) | y.startswith(x), BEGINS)
    return F.when(x.isNotNull() & y.isNotNull(), level.otherwise(OTHER))


def chance_agreement(customers: DataFrame) -> dict[str, dict[str, float]]:
    """For each field, how likely two different customers are to compare in each way, counted exactly."""
    found = {}
    for field in FIELDS:
        counts = customers.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("value")).agg(F.count("*").alias("n"))
        known, same = counts.agg(F.sum("n"), F.sum(F.col("n").cast("double") * (F.col("n") - 1))).first()
        begins = 0.0
        if field in NAMES:
            lengths = F.sequence(F.lit(1), F.length("value") - 1)
            shorter = counts.where(F.length("value") > 1).select(
                F.col("n").alias("m"), F.explode(F.transform(lengths, lambda n: F.substring(F.col("value"), F.lit(1), n))).alias("value"))
            begins = 2 * (shorter.join(counts, "value").agg(F.sum(F.col("n").cast("double") * F.col("m"))).first()[0] or 0.0)
        pairs = max(1.0, float(known or 0) * ((known or 0) - 1))
        # One pair more than counted: what never happened is still possible.
        found[field] = {SAME: ((same or 0.0) + 1) / (pairs + 3), BEGINS: (begins + 1) / (pairs + 3)}
        found[field][OTHER] = max(1e-9, 1 - sum(found[field].values()))
    return found


def learn(patterns: list[tuple[tuple, int]], chance: dict[str, dict[str, float]], all_pairs: float, rounds: int = 50):
    """From how often candidate pairs compare in each way, what share of all pairs is one person, and how their fields compare.

    Expectation maximisation: how likely each pattern is one person, then what that says about one person's fields.
    """
    same = {field: {SAME: 0.85, BEGINS: 0.05, OTHER: 0.1} for field in FIELDS}
    share = 1 / max(2.0, all_pairs) ** 0.5
    for _ in range(rounds):
        likely = [(pattern, n * probability(pattern, same, chance, share)) for pattern, n in patterns]
        share = min(0.5, max(sum(weight for _, weight in likely), 1e-3) / max(2.0, all_pairs))
        for i, field in enumerate(FIELDS):
            weights = {level: 0.1 + sum(w for pattern, w in likely if pattern[i] == level) for level in (SAME, BEGINS, OTHER)}
            same[field] = {level: weight / sum(weights.values()) for level, weight in weights.items()}
    return same, share


def probability(pattern: tuple, same: dict, chance: dict, share: float) -> float:
    """How likely a pair that compares like ``pattern`` is one person."""
    odds = share / (1 - share) * prod(same[f][level] / chance[f][level] for f, level in zip(FIELDS, pattern) if level)
    return odds / (1 + odds)


def same_person(rows: DataFrame, sure: float = SURE) -> DataFrame:
    """(id, person) for every id that seems to share its person with another; ``person`` is the smallest such id.

    ``rows`` has ``id`` and the curated fields. Rows that repeat an id are one
    customer. Null values are no evidence for or against. What the ids look like
    plays no part.
    """
    customers = stored(customers_of(rows))
    pairs = candidate_pairs(customers)
    a, b = (customers.select(F.col("id").alias(side), F.struct(*FIELDS).alias(f"of_{side}")) for side in ("a", "b"))
    compared = stored(pairs.join(a, "a").join(b, "b").select(
        "a", "b", *[agreement(field, "of_a", "of_b").alias(field) for field in FIELDS]))
    # At most one row for each way in which the fields can compare: a few thousand, whatever the input.
    patterns = [(tuple(row[:-1]), row[-1]) for row in compared.groupBy(*FIELDS).count().collect()]
    chance, number = chance_agreement(customers), customers.count()
    same, share = learn(patterns, chance, number * (number - 1) / 2)
    weight = sum((F.coalesce(*[F.when(F.col(field) == level, log(same[field][level] / chance[field][level]))
                               for level in (SAME, BEGINS, OTHER)], F.lit(0.0)) for field in FIELDS), F.lit(log(share / (1 - share))))
    links = compared.where(weight > log(sure / (1 - sure))).select("a", "b")
    return components(links).select(F.col("node").alias("id"), F.col("root").alias("person"))
